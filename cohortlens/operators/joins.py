"""Join and union helpers that tolerate key skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest, lit

from cohortlens.runtime.scratch import materialize

# Maximum size (rows times columns) of a summary table that can be broadcast.
MAX_BROADCAST_VALUES = 1_000_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` many-to-one to a ``lookup`` table that has one row per join key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits
    skewed partitions, but only when both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. Recomputing the join key before and after the join ensures
    both conditions in any session.
    """
    recomputed_keys = {name: greatest(name, name) for name in on}
    return rows.join(lookup.withColumns(recomputed_keys), list(on), how).withColumns(
        recomputed_keys
    )


def compute_per_distinct_key(
    rows: DataFrame, key: Sequence[str], compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add expensive columns that depend only on ``key``, computing them once per distinct key.

    The key columns must not be null. ``rows`` is read twice.
    """
    return join_lookup(rows, compute(rows.select(*key).distinct()), key)


def materialize_summary(summary: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a table of scalar columns and return it with its row count.

    It is held in memory if it is small enough to broadcast, and on shared storage otherwise.
    """
    max_rows = MAX_BROADCAST_VALUES // len(summary.columns)
    head = summary.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows:
        return summary.sparkSession.createDataFrame(head, summary.schema), head.num_rows
    materialized = materialize(summary)
    return materialized, materialized.count()


def broadcast_if_small(table: DataFrame, values: int) -> DataFrame:
    """Add a broadcast hint if ``values`` (rows times columns) is within the broadcast limit."""
    return broadcast(table) if values <= MAX_BROADCAST_VALUES else table


def join_summary(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's summary, or add the global summary as literals if ``by`` is empty.

    The summary is evaluated eagerly. Spark estimates an aggregate to be about as large as its
    input, and would otherwise shuffle all of ``rows`` on a few hot keys before learning its size.
    """
    if by:
        summary, row_count = materialize_summary(summary)
        return join_lookup(
            rows, broadcast_if_small(summary, row_count * len(summary.columns)), by
        )
    summary_row = summary.first()
    return rows.withColumns(
        {
            name: lit(summary_row[name] if summary_row else None).cast(dtype)
            for name, dtype in summary.dtypes
        }
    )


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
    )
