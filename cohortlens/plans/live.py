"""Queries that backfill a streaming job from the stored tables and return its result."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.early_warning import train_model
from cohortlens.runtime.scratch import create_scratch_dir
from cohortlens.sources.tables import Tables
from cohortlens.streaming import early_warning, engagement, recommendation
from cohortlens.streaming.base import LiveJob
from cohortlens.streaming.replay import backfill


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly activity from the click stream."""
    return _run_backfill(engagement.LiveWeeklyActivity, spark, data_dir)


def stream_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the seven weekly features from the click and submission streams."""
    return _run_backfill(engagement.LiveWeeklyFeatures, spark, data_dir)


def stream_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly engagement scores, rescoring each week affected by new activity."""
    return _run_backfill(engagement.LiveEngagementScores, spark, data_dir)


def stream_closed_course_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly course totals, counting late records for closed weeks separately."""
    return _run_backfill(engagement.LiveCourseWeeks, spark, data_dir)


def stream_early_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the activity features for days 0 to 42 from the click stream."""
    return _run_backfill(early_warning.LiveEarlyActivity, spark, data_dir)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update risk scores and tiers for ongoing enrolments using a saved model."""
    model_dir = train_model(spark, data_dir, create_scratch_dir(spark, "model"))
    return _run_backfill(early_warning.LiveRiskScores, spark, data_dir, model_dir)


def stream_alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification whenever an ongoing enrolment escalates to the alert or critical tier."""
    model_dir = train_model(spark, data_dir, create_scratch_dir(spark, "model"))
    job = _create_job(early_warning.LiveEscalations, spark, data_dir, model_dir)
    return backfill(job, days_back=(14, 6))


def stream_request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate content-based recommendations once for each request in the stream."""
    return _run_backfill(recommendation.LiveRecommendations, spark, data_dir)


def _run_backfill(
    job_cls: type[LiveJob], spark: SparkSession, data_dir: str, *args: str
) -> DataFrame:
    return backfill(_create_job(job_cls, spark, data_dir, *args))


def _create_job(
    job_cls: type[LiveJob], spark: SparkSession, data_dir: str, *args: str
) -> LiveJob:
    scratch_dir = create_scratch_dir(spark, "stream")
    return job_cls(
        Tables(spark, data_dir), f"{scratch_dir}/inbox", f"{scratch_dir}/output", *args
    )
