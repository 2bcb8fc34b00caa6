"""Exact distinct counts of small integers, using 64-bit bitsets.

Unlike ``count_distinct``, a bitset has a fixed width and merges with ``bit_or``, so it supports
partial aggregation before the shuffle, whole-stage codegen and streaming aggregations.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from cohortlens.functions.numeric import sum_columns

WORD_BITS = 64
_BYTE_BITS = 8


def bitset_agg(position: Column) -> Column:
    """Aggregate positions in 0..63 into a bitset, or null if there are none."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), position))


def bitset_size(bitset: Column) -> Column:
    """Return the number of set bits, or 0 for null."""
    return coalesce(bit_count(bitset), lit(0)).cast("bigint")


def decode_bitset(bitset: Column, names: Sequence[str]) -> Column:
    """Return the ``names`` whose bits are set, in order, or an empty array for null.

    Uses a lookup table per byte, because ``filter`` would disable whole-stage codegen for the step.
    """
    decoded_bytes = []
    for offset in range(0, len(names) or 1, _BYTE_BITS):
        subsets = [[]]
        for name in names[offset : offset + _BYTE_BITS]:
            subsets += [[*subset, name] for subset in subsets]
        lookup_table = from_json(lit(json.dumps(subsets)), "array<array<string>>")
        byte = shiftright(zeroifnull(bitset), offset).bitwiseAND(len(subsets) - 1)
        decoded_bytes.append(get(lookup_table, byte.cast("int")))
    return concat(*decoded_bytes)


def count_distinct_below(value: Column, limit: int) -> Column:
    """Count the distinct values in a group. All values must be in ``0..limit - 1``."""
    return sum_columns(
        bitset_size(
            bitset_agg(when(value.between(start, start + WORD_BITS - 1), value - start))
        )
        for start in range(0, limit, WORD_BITS)
    )
