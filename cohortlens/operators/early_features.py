"""Enrolment features as of the cutoff day, used as inputs to the risk models.

Column names end in ``_w6``, for the default six-week cutoff, regardless of the cutoff passed, so
that saved models and downstream tables keep a stable schema.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    stddev_samp,
    struct,
    when,
)

from cohortlens.domain import CUTOFF_DAY, DAYS_PER_WEEK, ENROLMENT_KEY
from cohortlens.functions import encoding
from cohortlens.functions.bitsets import (
    WORD_BITS,
    bitset_agg,
    count_distinct_below,
    bitset_size,
)
from cohortlens.functions.numeric import sum_columns
from cohortlens.functions.weeks import week_of
from cohortlens.operators.activity import course_submissions, with_activity_types
from cohortlens.operators.joins import union_by_name
from cohortlens.operators.scaling import cohort_zscore
from cohortlens.runtime.scratch import materialize

EARLY_WEEKS = range(1, 7)
EARLY_REGISTRATION_DAY = -30

DEMOGRAPHIC_FEATURES = [
    "gender",
    "num_of_prev_attempts",
    "studied_credits",
    "disability",
    "education_level",
    "age_numeric",
    "imd_numeric",
]
ACTIVITY_FEATURES = [
    "total_clicks_w6",
    "active_days_w6",
    "activity_diversity_w6",
    "num_sessions_w6",
    "last_active_day_w6",
    "first_active_day_w6",
    "mean_daily_clicks",
    "std_daily_clicks",
    "active_span",
    "recency_from_w6",
]
WEEKLY_CLICK_FEATURES = [
    *[f"clicks_week_{week}" for week in EARLY_WEEKS],
    "click_trend_w6",
]
ASSESSMENT_FEATURES = [
    "num_submissions_w6",
    "mean_score_w6",
    "std_score_w6",
    "mean_lead_time_w6",
    "late_submissions_w6",
    "tma_count",
    "cma_count",
]
REGISTRATION_FEATURES = ["registered_early", "days_before_start"]

# Metrics standardized against the module's other enrolments, mapped to their z-score columns.
_CLICK_PEER_ZSCORES = {
    "total_clicks_w6": "total_clicks_w6_peer_z",
    "active_days_w6": "active_days_w6_peer_z",
    "last_active_day_w6": "last_active_day_w6_peer_z",
    "mean_daily_clicks": "mean_daily_clicks_peer_z",
}
PEER_ZSCORES = {**_CLICK_PEER_ZSCORES, "mean_score_w6": "score_peer_z"}

RISK_FEATURES = [
    *DEMOGRAPHIC_FEATURES,
    *ACTIVITY_FEATURES,
    *WEEKLY_CLICK_FEATURES,
    *_CLICK_PEER_ZSCORES.values(),
    *ASSESSMENT_FEATURES,
    "score_peer_z",
    *REGISTRATION_FEATURES,
]


def filter_early_clicks(clicks: DataFrame, cutoff_day: int = CUTOFF_DAY) -> DataFrame:
    """Return the clicks from day 0 to the cutoff day, inclusive."""
    return clicks.filter(col("date_clicked").between(0, cutoff_day))


def filter_early_submissions(
    submissions: DataFrame, assessments: DataFrame, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Return submissions up to the cutoff day by enrolment, including work banked before day 0."""
    return course_submissions(
        submissions.filter(col("date_submitted") <= cutoff_day), assessments
    )


def aggregate_early_activity(
    clicks: DataFrame, sites: DataFrame, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Aggregate the volume, diversity and timing of each enrolment's early clicks.

    ``num_sessions_w6`` counts distinct sites. ``mean_daily_clicks`` and ``std_daily_clicks``
    are computed over click records, not daily totals.
    """
    events, aggregates = _build_activity_events(clicks, sites, cutoff_day)
    return (
        events.groupBy(*ENROLMENT_KEY)
        .agg(*aggregates)
        .select(*ENROLMENT_KEY, *ACTIVITY_FEATURES)
    )


def aggregate_early_weekly_clicks(
    clicks: DataFrame, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Compute clicks in each of the first six weeks and their trend; inactive weeks count as zero.

    Day 42 is within the cutoff but in week 7, so it yields an enrolment row but adds to no total.
    """
    return (
        filter_early_clicks(clicks, cutoff_day)
        .groupBy(*ENROLMENT_KEY)
        .agg(*_weekly_click_aggregates())
    )


def aggregate_early_assessments(
    submissions: DataFrame, assessments: DataFrame, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Aggregate the counts, scores and timeliness of each enrolment's early submissions."""
    early_submissions = filter_early_submissions(submissions, assessments, cutoff_day)
    return early_submissions.groupBy(*ENROLMENT_KEY).agg(*_assessment_aggregates())


def aggregate_early_totals(
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    cutoff_day: int = CUTOFF_DAY,
) -> DataFrame:
    """Compute :func:`aggregate_early_behaviour` metrics that do not depend on sites or weeks."""
    early_submissions = filter_early_submissions(submissions, assessments, cutoff_day)
    events = union_by_name([filter_early_clicks(clicks, cutoff_day), early_submissions])
    return events.groupBy(*ENROLMENT_KEY).agg(
        *_click_aggregates(cutoff_day), *_assessment_aggregates()
    )


def aggregate_early_behaviour(
    clicks: DataFrame,
    sites: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    cutoff_day: int = CUTOFF_DAY,
) -> DataFrame:
    """Compute all click and assessment metrics per active enrolment in a single aggregation.

    Metrics used for peer z-scores are null where the enrolment has no clicks or no scores.
    """
    events, aggregates = _build_activity_events(clicks, sites, cutoff_day)
    events = union_by_name(
        [events, filter_early_submissions(submissions, assessments, cutoff_day)]
    )
    return events.groupBy(*ENROLMENT_KEY).agg(
        *aggregates, *_weekly_click_aggregates(), *_assessment_aggregates()
    )


def add_peer_zscores(behaviour: DataFrame) -> DataFrame:
    """Add z-scores relative to all enrolments in the module with a non-null metric.

    Peers are pooled across presentations, so later cohorts affect the features of earlier ones.
    """
    return cohort_zscore(materialize(behaviour), PEER_ZSCORES, ["code_module"])


def encode_demographics(enrolments: DataFrame) -> DataFrame:
    """Replace categorical demographic columns with numeric encodings, keeping other columns."""
    encoded = enrolments.withColumns(
        {
            "gender": encoding.gender_flag(),
            "disability": encoding.disability_flag(),
            "education_level": encoding.education_level(),
            "age_numeric": encoding.age_level(),
            "imd_numeric": encoding.deprivation_share(),
        }
    )
    return encoded.drop("region", "highest_education", "age_band", "imd_band")


def build_registration_features(registrations: DataFrame) -> DataFrame:
    """Build registration timing features. The withdrawal date is unused as it leaks the target."""
    day = col("date_registration")
    return registrations.select(
        *ENROLMENT_KEY,
        encoding.encode_flag(day < EARLY_REGISTRATION_DAY).alias("registered_early"),
        when(day < 0, -day).otherwise(0).alias("days_before_start"),
    )


def build_risk_features(
    enrolments: DataFrame, registrations: DataFrame, behaviour: DataFrame
) -> DataFrame:
    """Build the 38 features and at-risk ``target`` per enrolment, filling missing features with 0.

    ``behaviour`` comes from :func:`aggregate_early_behaviour`. All of its rows count as peers, so
    passing a subset of ``enrolments`` does not change their features.
    """
    return assemble_features(enrolments, registrations, add_peer_zscores(behaviour))


def assemble_features(
    enrolments: DataFrame, registrations: DataFrame, behaviour_with_zscores: DataFrame
) -> DataFrame:
    """Like :func:`build_risk_features`, but for behaviour that already has peer z-scores."""
    joined = (
        encode_demographics(enrolments)
        .join(behaviour_with_zscores, ENROLMENT_KEY, "left")
        .join(build_registration_features(registrations), ENROLMENT_KEY, "left")
    )
    target = encoding.encode_flag(encoding.is_at_risk()).alias("target")
    return joined.select(*ENROLMENT_KEY, *RISK_FEATURES, target).fillna(
        0, RISK_FEATURES
    )


def build_feature_snapshots(
    enrolments: DataFrame,
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    cutoff_days: Sequence[int] = range(DAYS_PER_WEEK, CUTOFF_DAY + 1, DAYS_PER_WEEK),
) -> DataFrame:
    """Compute the main risk indicators for every enrolment as of each cutoff day.

    All cutoffs are aggregated in one pass and exploded at the end, to avoid replicating clicks.
    """

    def build_snapshot(day: int) -> Column:
        clicked_by_cutoff = col("date_clicked") <= day
        click_day = when(clicked_by_cutoff, col("date_clicked"))
        submitted_by_cutoff = col("date_submitted") <= day
        return struct(
            lit(day).alias("cutoff_day"),
            F.sum(when(clicked_by_cutoff, col("sum_click")).otherwise(0)).alias(
                "total_clicks"
            ),
            count_distinct_below(click_day, day + 1).alias("active_days"),
            (day - F.max(click_day)).alias("days_since_active"),
            count_if(submitted_by_cutoff).alias("submissions"),
            count_if(submitted_by_cutoff & (col("assessment_type") == "TMA")).alias(
                "tma_count"
            ),
            avg(when(submitted_by_cutoff, col("score"))).alias("mean_score"),
        )

    events = union_by_name(
        [
            enrolments.select(*ENROLMENT_KEY, lit(True).alias("enrolled")),
            filter_early_clicks(clicks, max(cutoff_days)),
            filter_early_submissions(submissions, assessments, max(cutoff_days)),
        ]
    )
    snapshots = events.groupBy(*ENROLMENT_KEY).agg(
        bool_or("enrolled").alias("enrolled"),
        array(*[build_snapshot(day) for day in cutoff_days]).alias("snapshots"),
    )
    return snapshots.filter("enrolled").select(*ENROLMENT_KEY, inline("snapshots"))


def weekly_click_totals() -> dict[int, Column]:
    """Return aggregate expressions for the total clicks in each early week."""
    click_week = week_of("date_clicked")
    clicks = col("sum_click")
    return {
        week: F.sum(when(click_week == week, clicks).otherwise(0))
        for week in EARLY_WEEKS
    }


def click_trend(totals: Mapping[int, Column]) -> Column:
    """Return the least-squares slope of the weekly click totals."""
    mean_week = sum(totals) / len(totals)
    sum_of_squares = sum((week - mean_week) ** 2 for week in totals)
    return (
        sum_columns(total * (week - mean_week) for week, total in totals.items())
        / sum_of_squares
    )


def submission_counts() -> dict[str, Column]:
    """Return aggregates that count all, late, tutor-marked and computer-marked submissions."""
    return {
        "num_submissions_w6": count("date_submitted"),
        "late_submissions_w6": count_if(col("lead_time") < 0),
        "tma_count": count_if(col("assessment_type") == "TMA"),
        "cma_count": count_if(col("assessment_type") == "CMA"),
    }


def _build_activity_events(
    clicks: DataFrame, sites: DataFrame, cutoff_day: int
) -> tuple[DataFrame, list[Column]]:
    """Return the events to group by enrolment and the aggregates for the activity features.

    Distinct sites are counted via extra rows, so no account's sites have to fit in a single set.
    """
    early_clicks = filter_early_clicks(clicks, cutoff_day)
    typed_clicks = with_activity_types(early_clicks, sites)
    return union_by_name([typed_clicks.rows, _count_visited_sites(early_clicks)]), [
        *_click_aggregates(cutoff_day),
        typed_clicks.type_count.alias("activity_diversity_w6"),
        coalesce(F.sum("visited_sites"), lit(0)).alias("num_sessions_w6"),
    ]


def _count_visited_sites(clicks: DataFrame) -> DataFrame:
    """Count distinct ``visited_sites`` per enrolment and bucket of 64 consecutive site ids."""
    bit_index = pmod("id_site", lit(WORD_BITS))
    site_buckets = clicks.groupBy(*ENROLMENT_KEY, col("id_site") - bit_index)
    site_count = bitset_size(bitset_agg(bit_index.cast("int"))).alias("visited_sites")
    return site_buckets.agg(site_count).select(*ENROLMENT_KEY, "visited_sites")


def _click_aggregates(cutoff_day: int) -> list[Column]:
    first_day = F.min("date_clicked")
    last_day = F.max("date_clicked")
    return [
        F.sum("sum_click").alias("total_clicks_w6"),
        _count_active_days(cutoff_day).alias("active_days_w6"),
        last_day.alias("last_active_day_w6"),
        first_day.alias("first_active_day_w6"),
        avg("sum_click").alias("mean_daily_clicks"),
        coalesce(stddev_samp("sum_click"), lit(0.0)).alias("std_daily_clicks"),
        (last_day - first_day).alias("active_span"),
        (cutoff_day - last_day).alias("recency_from_w6"),
    ]


def _count_active_days(cutoff_day: int) -> Column:
    """Count distinct click days. Null if there are none, so inactive enrolments are not peers."""
    active_days = count_distinct_below(col("date_clicked"), cutoff_day + 1)
    return when(active_days > 0, active_days)


def _weekly_click_aggregates() -> list[Column]:
    totals = weekly_click_totals()
    return [
        *[total.alias(f"clicks_week_{week}") for week, total in totals.items()],
        click_trend(totals).alias("click_trend_w6"),
    ]


def _assessment_aggregates() -> list[Column]:
    aggregates = {
        **submission_counts(),
        "mean_score_w6": avg("score"),
        "std_score_w6": coalesce(stddev_samp("score"), lit(0.0)),
        "mean_lead_time_w6": avg("lead_time"),
    }
    return [aggregates[name].alias(name) for name in ASSESSMENT_FEATURES]
