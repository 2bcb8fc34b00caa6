"""Distributed quantiles for groups too large for a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log,
    percentile_approx,
    posexplode,
    signum,
    struct,
    when,
)

from cohortlens.operators.joins import broadcast_if_small, materialize_summary

# The initial histogram has this many bins per unit of log(1 + |value|), which covers all doubles
# with fewer than 50,000 bins. Each refinement splits a single bin into FINE_BINS.
COARSE_BINS_PER_UNIT = 32
FINE_BINS = 2**20


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    levels: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group, with ``<column>_<level name>`` for each column and quantile level.

    The q-quantile of n values lies at the 0-based position ``q * (n - 1)`` and is linearly
    interpolated between the adjacent values. If ``interpolate`` is false, it is the value at the
    1-based rank ``ceil(q * n)``. Nulls are ignored.

    Spark's ``percentile`` collects all of a group's values in one task. This function instead uses
    a histogram to find the bin containing each target rank, then refines that bin until it has one
    distinct value. This usually takes two passes over the data, and only bin counts are shuffled.
    """
    group_key = [*by, "column_no"]
    search_key = [*group_key, "level", "side"]
    value_array = array(*columns).cast("array<double>")
    values = rows.select(
        *by, posexplode(value_array).alias("column_no", "value")
    ).dropna()
    value = col("value")
    bin_min = col("least")
    bin_max = col("greatest")

    signed_log = signum(value) * log(1 + F.abs(value))
    coarse_bins = _build_histogram(
        values, group_key, floor(signed_log * COARSE_BINS_PER_UNIT)
    )
    bins_with_ranks = _with_target_ranks(coarse_bins, group_key, levels, interpolate)
    target_bins, bin_count = materialize_summary(
        _find_rank_bins(bins_with_ranks, search_key)
    )
    while not (unresolved_bins := target_bins.filter(bin_min < bin_max)).isEmpty():
        bounds = broadcast_if_small(
            unresolved_bins, bin_count * len(target_bins.columns)
        )
        values_in_bins = values.join(bounds, group_key).filter(
            value.between(bin_min, bin_max)
        )
        fine_bin_no = floor((value - bin_min) / (bin_max - bin_min) * FINE_BINS)
        refined_bins = _find_rank_bins(
            _build_histogram(
                values_in_bins, [*search_key, "fraction", "rank"], fine_bin_no
            ),
            search_key,
        )
        target_bins, _ = materialize_summary(
            target_bins.filter(bin_min == bin_max).unionByName(refined_bins)
        )

    def build_quantile_expr(column_no: int, level: str) -> Column:
        is_target = (col("column_no") == column_no) & (col("level") == level)
        lower = F.min(when(is_target, bin_min))
        upper = F.max(when(is_target, bin_min))
        return lower + (upper - lower) * F.max(when(is_target, col("fraction")))

    return target_bins.groupBy(*by).agg(
        *[
            build_quantile_expr(column_no, level).alias(f"{name}_{level}")
            for column_no, name in enumerate(columns)
            for level in levels
        ]
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = 4e-4,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` with mergeable sketches, and add ``<column>_count``.

    Each estimate is a value whose rank is within ``rank_error * n`` of the target rank.
    """
    agg_exprs = []
    for name in columns:
        estimates = percentile_approx(name, list(levels.values()), int(1 / rank_error))
        agg_exprs.append(count(name).alias(f"{name}_count"))
        agg_exprs += [
            estimates[index].alias(f"{name}_{label}")
            for index, label in enumerate(levels)
        ]
    return rows.groupBy(*by).agg(*agg_exprs)


def _build_histogram(
    values: DataFrame, key: Sequence[str], bin_no: Column
) -> DataFrame:
    """Compute the min, max, row count and total count of preceding bins for each key and bin."""
    bins = values.groupBy(*key, bin_no.alias("bin_no")).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        count("*").alias("size"),
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*key).orderBy("bin_no"))
    return bins.withColumn("before", cumulative_count - col("size"))


def _with_target_ranks(
    bins: DataFrame,
    group_key: Sequence[str],
    levels: Mapping[str, float],
    interpolate: bool,
) -> DataFrame:
    """Explode each bin into a row for the lower and upper ``rank`` of each quantile of its group."""
    targets = []
    for name, level in levels.items():
        position = (col("total") - 1) * level
        if not interpolate:
            numerator, denominator = (
                Fraction(level).limit_denominator().as_integer_ratio()
            )
            position = expr(
                f"greatest(total * {numerator} - 1, 0) div {denominator}"
            ).cast("double")
        targets += [
            struct(
                lit(name).alias("level"),
                lit(side).alias("side"),
                (position - floor(position)).alias("fraction"),
                rank.alias("rank"),
            )
            for side, rank in [("below", floor(position)), ("above", ceil(position))]
        ]
    bins_with_totals = bins.withColumn(
        "total", F.sum("size").over(Window.partitionBy(*group_key))
    )
    return bins_with_totals.select("*", inline(array(*targets)))


def _find_rank_bins(bins: DataFrame, search_key: Sequence[str]) -> DataFrame:
    """Return the bin containing each search key's target rank, with the rank relative to the bin."""
    rank_in_bin = col("rank") - col("before")
    target_bins = bins.filter(rank_in_bin.between(0, col("size") - 1))
    return target_bins.select(
        *search_key, "fraction", rank_in_bin.alias("rank"), "least", "greatest"
    )
