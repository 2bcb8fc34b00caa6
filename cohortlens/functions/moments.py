"""Mergeable column statistics: count, sum, sum of squared deviations, min and max.

Deviations are relative to each partial aggregate's own mean, which avoids the catastrophic
cancellation of a naive sum of squares (Chan, Golub and LeVeque, 1979).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def aggregate_moments(col_name: str) -> Column:
    """Aggregate a column's non-null values into a moments struct, or null if there are none."""
    value = col(col_name).cast("double")
    count = F.count(value)
    m2 = var_pop(value) * F.count(value)
    return when(
        count > 0, _moments_struct(count, F.sum(value), m2, F.min(value), F.max(value))
    )


def merge_moments(one: Column, other: Column) -> Column:
    """Merge two moments structs. If either is null, return the other."""
    count = one["count"] + other["count"]
    delta = mean(one) - mean(other)
    merged = _moments_struct(
        count,
        one["sum"] + other["sum"],
        one["squares"]
        + other["squares"]
        + delta * delta * one["count"] * other["count"] / count,
        least(one["least"], other["least"]),
        greatest(one["greatest"], other["greatest"]),
    )
    return when(one.isNull(), other).when(other.isNull(), one).otherwise(merged)


def pooled_moments(col_name: str) -> Column:
    """Aggregate a small group of moments structs, such as a module's courses, in sorted order."""
    null_moments = when(
        lit(False), _moments_struct(lit(0).cast("bigint"), *[lit(0.0)] * 4)
    )
    return aggregate(sort_array(collect_list(col_name)), null_moments, merge_moments)


def mean(moments: Column) -> Column:
    """Compute the mean from a moments struct."""
    return moments["sum"] / moments["count"]


def sample_stddev(moments: Column) -> Column:
    """Compute the sample standard deviation from a moments struct, or null for a single value."""
    return sqrt(try_divide(moments["squares"], moments["count"] - 1))


def _moments_struct(*stats: Column) -> Column:
    field_names = ("count", "sum", "squares", "least", "greatest")
    return struct(
        *(stat.alias(name) for stat, name in zip(stats, field_names, strict=True))
    )
