"""Cumulative sums over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from cohortlens.operators.joins import join_summary
from cohortlens.runtime.scratch import materialize


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_col: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum ``<col>_so_far`` and group sum ``<col>_total`` per value column.

    ``order_col`` must be unique within a group. A plain window would sort a whole group in one
    task. Instead, rows are range-partitioned, and each partition's running sum is offset by the
    group's total in the preceding partitions. Range boundaries are sampled, so the partitioned
    data is materialized to keep them consistent across both steps.
    """
    partitioned_df = df.repartitionByRange(*by, order_col).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums_df = partitioned_df.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = range_sums_df.select(
        *by,
        "_range",
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )

    running_window = Window.partitionBy(*by, "_range").orderBy(order_col)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total_cols = {
        f"{name}_so_far": F.sum(name).over(running_window)
        + coalesce(f"_{name}_before", lit(0))
        for name in value_cols
    }
    totals_df = join_summary(partitioned_df, offsets_df, [*by, "_range"]).withColumns(
        running_total_cols
    )
    return totals_df.drop("_range", *[f"_{name}_before" for name in value_cols])
