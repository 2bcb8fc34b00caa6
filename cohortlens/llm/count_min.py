"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table and sized to the data.

A fixed-size sketch saturates on a large corpus, and a sufficiently large one is too big to
broadcast. This sketch is split into blocks, with all counters for a key in the same block, so a
lookup takes a single join. Each task sketches its own partition, and the results are merged by tile.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import getbit, shiftright, shiftrightunsigned

from cohortlens.llm.buffers import coalesce_batches
from cohortlens.llm.workers import map_batches
from cohortlens.operators.joins import join_lookup

DEPTH = 3
# A block has 64 counters per row. At this load, about 0.3% of unique keys are false positives.
KEYS_PER_BLOCK = 8
BLOCKS_PER_TILE = 1 << 14

_COLUMN_BITS = 6
_WIDTH = 1 << _COLUMN_BITS
_KEYS_PER_SKETCH = 500_000
_SKETCH_SCHEMA = "block long, " + ", ".join(f"row_{row} long" for row in range(DEPTH))


def filter_probable_duplicates(
    df: DataFrame,
    key_col: str,
    keys_per_block: int = KEYS_PER_BLOCK,
    blocks_per_tile: int = BLOCKS_PER_TILE,
) -> DataFrame:
    """Return rows whose key has an estimated count of at least two. The sketch never undercounts.

    Keys must be well-mixed 64-bit hashes: the low bits select a counter in each sketch row, and the
    remaining bits select the block. ``df`` is counted and then scanned twice.
    """
    blocks = df.count() // keys_per_block + 1
    sketch_fn = partial(
        _build_partition_sketches, blocks=blocks, blocks_per_tile=blocks_per_tile
    )
    sketches = map_batches(
        df.select(key_col),
        sketch_fn,
        "tile long, counters array<int>, counts array<tinyint>",
    )
    merged = sketches.groupBy("tile").applyInArrow(
        lambda t: _merge(t, blocks_per_tile), _SKETCH_SCHEMA
    )

    key = F.col(key_col)
    block = shiftrightunsigned(key, DEPTH * _COLUMN_BITS) % blocks
    columns = (
        shiftright(key, row * _COLUMN_BITS).bitwiseAND(_WIDTH - 1)
        for row in range(DEPTH)
    )
    bit_checks = (
        getbit(f"row_{row}", col.cast("int")) == 1 for row, col in enumerate(columns)
    )
    joined = join_lookup(df.withColumn("block", block), merged, ["block"], "inner")
    return joined.filter(reduce(and_, bit_checks)).select(*df.columns)


def _build_partition_sketches(
    batches: Iterator[pa.RecordBatch], blocks: int, blocks_per_tile: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero counters by tile, capped at two (enough to flag duplicates)."""
    rows = np.arange(DEPTH)[:, None]
    for table in coalesce_batches(batches, _KEYS_PER_SKETCH):
        keys = table.column(0).to_numpy()
        block = (keys.view(np.uint64) >> np.uint64(DEPTH * _COLUMN_BITS)).astype(
            np.int64
        ) % blocks
        indices = (block * DEPTH + rows) * _WIDTH + (
            keys >> (rows * _COLUMN_BITS)
        ) % _WIDTH
        counters, counts = np.unique(indices, return_counts=True)
        tiles, counters = np.divmod(counters, blocks_per_tile * DEPTH * _WIDTH)
        tiles, tile_starts = np.unique(tiles, return_index=True)
        offsets = np.append(tile_starts, len(counters)).astype(np.int32)
        yield pa.record_batch(
            {
                "tile": tiles,
                "counters": pa.ListArray.from_arrays(
                    offsets, counters.astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, np.minimum(counts, 2).astype(np.int8)
                ),
            }
        )


def _merge(sketches: pa.Table, blocks_per_tile: int) -> pa.Table:
    """Sum a tile's partial sketches into one bit per counter, set if the count is at least two."""
    counters, counts = (
        sketches[col].combine_chunks().flatten() for col in ("counters", "counts")
    )
    totals = np.bincount(counters, counts, minlength=blocks_per_tile * DEPTH * _WIDTH)
    bits = np.packbits(totals >= 2, bitorder="little").view("<i8").reshape(-1, DEPTH)
    active = np.flatnonzero(bits.all(axis=1))
    columns = {f"row_{row}": bits[active, row] for row in range(DEPTH)}
    return pa.table(
        {"block": sketches["tile"][0].as_py() * blocks_per_tile + active, **columns}
    )
