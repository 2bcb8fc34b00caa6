"""Supporting evidence and lead-time metrics for early-warning alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from cohortlens.domain import COURSE_KEY, CUTOFF_DAY, ENROLMENT_KEY
from cohortlens.operators.early_features import filter_early_clicks
from cohortlens.operators.joins import join_summary, join_lookup
from cohortlens.operators.quantiles import exact_quantiles
from cohortlens.runtime.scratch import materialize


def build_alert_evidence(
    enrolments: DataFrame,
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
    cutoff_day: int = CUTOFF_DAY,
) -> DataFrame:
    """Summarise each enrolment's assessments and click activity as of the cutoff day.

    Reports assessments due, submitted and missed, days inactive, and clicks versus the module mean.
    A submitted assessment counts once, even if late, banked, unscored or resubmitted. Assessments
    without a deadline are never due. The module mean covers all its enrolments with clicks.
    """
    due_assessments = assessments.filter(col("date_due") <= cutoff_day).select(
        "id_assessment", *COURSE_KEY
    )
    due_counts = due_assessments.groupBy(*COURSE_KEY).agg(
        count("*").alias("assessments_due")
    )
    submissions_by_cutoff = submissions.filter(col("date_submitted") <= cutoff_day)
    submitted_counts = (
        join_lookup(submissions_by_cutoff, due_assessments, ["id_assessment"], "inner")
        .groupBy(*ENROLMENT_KEY)
        .agg(count_distinct("id_assessment").alias("assessments_submitted"))
    )
    activity = materialize(
        filter_early_clicks(clicks, cutoff_day)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            (cutoff_day - F.max("date_clicked")).alias("days_since_click"),
            F.sum("sum_click").alias("total_clicks_w6"),
        )
    )
    total_clicks = col("total_clicks_w6")
    mean_column = "module_mean_clicks"
    module_means = activity.groupBy("code_module").agg(
        avg(total_clicks).alias(mean_column)
    )

    evidence = enrolments.join(submitted_counts, ENROLMENT_KEY, "left").join(
        activity, ENROLMENT_KEY, "left"
    )
    evidence = join_summary(
        join_summary(evidence, due_counts, COURSE_KEY), module_means, ["code_module"]
    )
    return evidence.fillna(
        0, ["assessments_due", "assessments_submitted", "total_clicks_w6"]
    ).select(
        *ENROLMENT_KEY,
        "assessments_due",
        "assessments_submitted",
        (col("assessments_due") - col("assessments_submitted")).alias(
            "assessments_missed"
        ),
        "days_since_click",
        total_clicks,
        mean_column,
        (100 * (try_divide(total_clicks, mean_column) - 1)).alias("click_gap_percent"),
    )


def compute_withdrawal_warning_time(
    enrolments: DataFrame,
    registrations: DataFrame,
    clicks: DataFrame,
    cutoff_day: int = CUTOFF_DAY,
) -> DataFrame:
    """Summarise early withdrawals and pre-withdrawal inactivity for each course.

    Withdrawals on or before the cutoff day are too early for an alert to help. Inactivity
    (``silence``) is measured from the last click on or before the withdrawal day. Withdrawals
    without such a click, or without a withdrawal day, are counted but have null inactivity.
    """
    withdrawal_day = col("date_unregistration")
    inactive_days = col("silence")
    withdrawals = materialize(
        enrolments.filter(col("final_result") == "Withdrawn")
        .join(registrations, ENROLMENT_KEY, "left")
        .select(*ENROLMENT_KEY, withdrawal_day)
    )
    click_days = clicks.select(*ENROLMENT_KEY, "date_clicked").distinct()
    inactivity = materialize(
        click_days.join(withdrawals, ENROLMENT_KEY)
        .filter(col("date_clicked") <= withdrawal_day)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(withdrawal_day.cast("bigint") - col("date_clicked")).alias("silence")
        )
    )
    course_stats = (
        withdrawals.join(inactivity, ENROLMENT_KEY, "left")
        .groupBy(*COURSE_KEY)
        .agg(
            count("*").alias("leavers"),
            count(withdrawal_day).alias("dated_leavers"),
            count_if(withdrawal_day <= cutoff_day).alias("left_by_cutoff"),
            (count(withdrawal_day) - count(inactive_days)).alias("left_without_click"),
            avg(inactive_days).alias("mean_silence_days"),
        )
    )
    medians = exact_quantiles(inactivity, ["silence"], COURSE_KEY, {"median": 0.5})
    medians = medians.withColumnRenamed("silence_median", "median_silence_days")
    return course_stats.join(medians, COURSE_KEY, "left")
