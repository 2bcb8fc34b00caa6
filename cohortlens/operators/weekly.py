"""Weekly activity features for each enrolment.

All metrics come from a single aggregation with fixed-size state per enrolment and week. Rows are
therefore partially aggregated before the only shuffle, however active one account is. Weeks
without clicks have no features.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    count,
    getbit,
    greatest,
    isnotnull,
    lit,
)

from cohortlens.domain import DAYS_PER_WEEK, ENROLMENT_WEEK_KEY, LAST_WEEK
from cohortlens.functions.bitsets import bitset_agg, bitset_size
from cohortlens.functions.numeric import sum_columns, ratio_or_zero
from cohortlens.functions.weeks import day_in_week, in_course_weeks, week_of
from cohortlens.operators.activity import course_submissions, with_activity_types
from cohortlens.operators.joins import union_by_name

# The seven behavioural features that make up the engagement score.
WEEKLY_FEATURES = [
    "total_clicks",
    "active_days",
    "activity_diversity",
    "recency_score",
    "click_trend_slope",
    "assessment_submissions",
    "avg_submission_lead_time",
]


def aggregate_weekly_activity(
    clicks: DataFrame, sites: DataFrame, last_week: int = LAST_WEEK
) -> DataFrame:
    """Aggregate weekly clicks, active days, activity diversity, last active day and recency."""
    totals_df = aggregate_weekly_totals(clicks_by_week(clicks, last_week), sites)
    return totals_df.select(*ENROLMENT_WEEK_KEY, *activity_columns(), recency_score())


def compute_weekly_click_slope(
    clicks: DataFrame, last_week: int = LAST_WEEK
) -> DataFrame:
    """Compute the least-squares slope of daily clicks over each week's active days.

    Inactive days are excluded rather than counted as zeros. A single active day yields 0.
    """
    totals_df = (
        clicks_by_week(clicks, last_week)
        .groupBy(*ENROLMENT_WEEK_KEY)
        .agg(*_click_aggregates())
    )
    return totals_df.select(*ENROLMENT_WEEK_KEY, _active_days(), _click_trend_slope())


def aggregate_weekly_submissions(
    submissions: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Aggregate submission count and mean days before the deadline by submission week."""
    grouped = _submissions_by_week(submissions, assessments).groupBy(
        *ENROLMENT_WEEK_KEY
    )
    return grouped.agg(
        count("*").alias("assessment_submissions"),
        avg("lead_time").alias("avg_submission_lead_time"),
    )


def build_weekly_features(
    clicks: DataFrame,
    sites: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    last_week: int = LAST_WEEK,
) -> DataFrame:
    """Build the seven non-null behavioural features for each enrolment and week with clicks."""
    events_df = union_weekly_events(clicks, submissions, assessments, last_week)
    return features_from_totals(aggregate_weekly_totals(events_df, sites))


def clicks_by_week(clicks: DataFrame, last_week: int = LAST_WEEK) -> DataFrame:
    """Filter clicks to day 0 through the end of ``last_week`` and add a ``week`` column."""
    in_course_df = clicks.filter(in_course_weeks("date_clicked", last_week))
    return in_course_df.withColumn("week", week_of("date_clicked"))


def union_weekly_events(
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    last_week: int = LAST_WEEK,
) -> DataFrame:
    """Union clicks and submissions so they can be aggregated without joining the two."""
    clicks_with_week_df = clicks_by_week(clicks, last_week)
    return union_by_name(
        [clicks_with_week_df, _submissions_by_week(submissions, assessments)]
    )


def aggregate_weekly_totals(
    events_df: DataFrame, sites: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate clicks, or all weekly events, into the sums and sets used by the weekly metrics.

    Use :func:`merge_totals` to merge totals, including ``extra_aggs``, across deliveries.
    """
    typed_events = with_activity_types(events_df, sites)
    submission_aggs = [
        count("date_submitted").alias("assessment_submissions"),
        count("lead_time").alias("deadlines"),
        F.sum("lead_time").alias("lead_days"),
    ]
    return typed_events.rows.groupBy(*ENROLMENT_WEEK_KEY).agg(
        *_click_aggregates(),
        typed_events.type_count.alias("activity_diversity"),
        typed_events.type_names.alias("activity_types"),
        *(submission_aggs if "date_submitted" in events_df.columns else []),
        *extra_aggs,
    )


def merge_totals(name: str, left: Column, right: Column) -> Column:
    """Merge the field ``name`` from two structs of partial aggregates."""
    if name == "activity_diversity":
        return array_size(merge_totals("activity_types", left, right)).cast("bigint")
    merge_fns = {
        "weekdays": lambda left_bits, right_bits: left_bits.bitwiseOR(right_bits),
        "activity_types": array_union,
        "last_active_day": greatest,
        "last_delivery": greatest,
    }
    merged = merge_fns.get(name, operator.add)(left[name], right[name])
    return coalesce(merged, left[name], right[name])


def activity_columns() -> list[Column | str]:
    """Return the click activity columns to select from weekly totals."""
    return ["total_clicks", _active_days(), "activity_diversity", "last_active_day"]


def features_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive the seven features from weekly totals, ignoring submissions in weeks with no clicks."""
    return totals_df.filter(isnotnull("last_active_day")).select(
        *ENROLMENT_WEEK_KEY,
        "total_clicks",
        _active_days(),
        "activity_diversity",
        _click_trend_slope(),
        recency_score(),
        "assessment_submissions",
        ratio_or_zero("lead_days", "deadlines").alias("avg_submission_lead_time"),
    )


def recency_score() -> Column:
    """Score ``last_active_day`` by its position in the week, from 0 (first day) to 6/7 (last)."""
    return (day_in_week("last_active_day") / DAYS_PER_WEEK).alias("recency_score")


def _submissions_by_week(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    submitted_df = course_submissions(
        submissions.dropna(subset="date_submitted"), assessments
    )
    submissions_with_week_df = submitted_df.withColumn(
        "week", week_of("date_submitted")
    )
    return submissions_with_week_df.select(
        *ENROLMENT_WEEK_KEY, "date_submitted", "lead_time"
    )


def _click_aggregates() -> list[Column]:
    """Return click aggregates. The slope's sums are linear, so no daily aggregation is needed."""
    weekday = day_in_week("date_clicked")
    return [
        F.sum("sum_click").alias("total_clicks"),
        F.sum(weekday.cast("bigint") * col("sum_click")).alias("day_clicks"),
        bitset_agg(weekday).alias("weekdays"),
        F.max("date_clicked").alias("last_active_day"),
    ]


def _active_days() -> Column:
    return bitset_size(col("weekdays")).alias("active_days")


def _click_trend_slope() -> Column:
    active_bits = {day: getbit("weekdays", lit(day)) for day in range(1, DAYS_PER_WEEK)}
    num_days = _active_days()
    day_sum = sum_columns(bit * day for day, bit in active_bits.items())
    day_squared_sum = sum_columns(bit * day**2 for day, bit in active_bits.items())
    numerator = num_days * col("day_clicks") - day_sum * col("total_clicks")
    denominator = num_days * day_squared_sum - day_sum * day_sum
    return ratio_or_zero(numerator, denominator).alias("click_trend_slope")
