"""Feature scaling with z-scores and quantiles.

Cohorts are few and large, so their statistics are aggregated and joined back. A window partitioned
by cohort would send all of its rows to one task. Each function scans its input twice, so
materialize inputs that are expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from cohortlens.functions import moments
from cohortlens.functions.numeric import clip
from cohortlens.operators.joins import join_summary
from cohortlens.operators.quantiles import approximate_quantiles, exact_quantiles

# Relative tolerance below which differences are treated as floating-point noise.
_SPREAD_TOLERANCE = 1e-13


def cohort_zscore(
    rows: DataFrame, columns: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Add z-scores within each cohort; ``columns`` maps input to output column names.

    Uses the sample standard deviation and ignores nulls. A cohort with a single value yields
    null, and one whose values are all equal yields exactly 0.
    """
    return _zscore(rows, columns, by, stddev_samp)


def zscore_by_moments(
    rows: DataFrame,
    moments_df: DataFrame,
    columns: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Add z-scores like :func:`cohort_zscore`, using one row of precomputed moments per cohort."""
    stat_cols = []
    for name in columns:
        moments_col = col(name)
        mean = moments.mean(moments_col)
        stddev = moments.sample_stddev(moments_col)
        stat_cols += _mean_and_spread(
            name, mean, stddev, moments_col["least"], moments_col["greatest"]
        )
    return _with_zscores(rows, moments_df.select(*by, *stat_cols), columns, by)


def standardize(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add global z-scores using the population standard deviation. Constant columns yield 0."""
    return _zscore(rows, columns, [], stddev_pop)


def quantile_scale(
    rows: DataFrame,
    columns: Mapping[str, str],
    by: Sequence[str],
    low: float = 0.01,
    high: float = 0.99,
    exact: bool = True,
) -> DataFrame:
    """Add columns scaled to [0, 1] between two per-group quantiles, clipping outliers.

    Null values, and groups whose two quantiles are equal, default to the neutral value 0.5.
    """
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    bounds_df = quantile_fn(rows, list(columns), by, {"low": low, "high": high})

    def scale_column(name: str) -> Column:
        lower_bound = col(f"{name}_low")
        upper_bound = col(f"{name}_high")
        scaled = try_divide(col(name) - lower_bound, upper_bound - lower_bound)
        return clip(coalesce(scaled, lit(0.5)), 0.0, 1.0)

    return join_summary(rows, bounds_df, by).select(
        *rows.columns,
        *[
            scale_column(name).alias(output_name)
            for name, output_name in columns.items()
        ],
    )


def _zscore(
    rows: DataFrame,
    columns: Mapping[str, str],
    by: Sequence[str],
    stddev_fn: Callable[[str], Column],
) -> DataFrame:
    stat_cols = []
    for name in columns:
        stat_cols += _mean_and_spread(
            name, avg(name), stddev_fn(name), F.min(name), F.max(name)
        )
    return _with_zscores(rows, rows.groupBy(*by).agg(*stat_cols), columns, by)


def _mean_and_spread(
    name: str, mean: Column, stddev: Column, min_value: Column, max_value: Column
) -> list[Column]:
    # Merging partial aggregates can give a constant column a tiny non-zero standard deviation.
    min_value = min_value.cast("double")
    max_value = max_value.cast("double")
    has_variance = max_value - min_value > F.abs(max_value) * _SPREAD_TOLERANCE
    return [
        mean.alias(f"{name}_mean"),
        (stddev * has_variance.cast("int")).alias(f"{name}_spread"),
    ]


def _with_zscores(
    rows: DataFrame, stats_df: DataFrame, columns: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    zscore_cols = []
    for name, output_name in columns.items():
        stddev = col(f"{name}_spread")
        deviation = col(name) - col(f"{name}_mean")
        is_constant = (stddev == 0) & isnotnull(name)
        zscore = when(is_constant, 0.0).otherwise(try_divide(deviation, stddev))
        zscore_cols.append(zscore.alias(output_name))
    return join_summary(rows, stats_df, by).select(*rows.columns, *zscore_cols)
