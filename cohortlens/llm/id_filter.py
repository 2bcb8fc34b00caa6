"""A fixed-size Bloom filter that drops non-matching rows before a join's shuffle.

The filter is a 4 MB table of bitmaps. All bits for an id are in the same bitmap, so a lookup takes
one broadcast join. The theoretical false positive rate is 0.02% with one million ids and 4% with
five million. More ids make the filter less selective but never cause false negatives.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

NUM_BITMAPS = 1024

# The size of Spark's bitmaps.
_BITMAP_BITS = 32_768
_BITS_PER_ID = 4


def prefilter_by_ids(
    df: DataFrame, ids: DataFrame, id_col: str, num_bitmaps: int = NUM_BITMAPS
) -> DataFrame:
    """Return all rows whose id is in ``ids``, plus some false positives, without shuffling ``df``.

    Rows with a null id are dropped. Duplicate rows and all columns are preserved. The two id
    columns may have different types. At most ``num_bitmaps`` rows of 4 KB each are broadcast.
    """
    common_type = df.select(id_col).union(ids.select(id_col)).schema[0].dataType

    def hash_positions(table: DataFrame) -> list[Column]:
        """Return an id's bitmap index, followed by its bit positions within that bitmap."""
        key = table[id_col].cast(common_type)
        sizes = [num_bitmaps, *[_BITMAP_BITS] * _BITS_PER_ID]
        return [pmod(xxhash64(key, lit(seed)), size) for seed, size in enumerate(sizes)]

    block, *bits = hash_positions(ids)
    set_bits = ids.select(block.alias("block"), explode(array(*bits)).alias("bit"))
    bloom = set_bits.groupBy("block").agg(bitmap_construct_agg("bit").alias("bits"))
    block, *bits = hash_positions(df)
    condition = reduce(
        and_, (_is_bit_set(bloom["bits"], bit) for bit in bits), bloom["block"] == block
    )
    return df.filter(df[id_col].isNotNull()).join(broadcast(bloom), condition, "semi")


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
