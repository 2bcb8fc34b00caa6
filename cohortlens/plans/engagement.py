"""Queries on weekly behaviour, engagement scores and archetypes."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import ENROLMENT_KEY, ENROLMENT_WEEK_KEY
from cohortlens.operators import archetypes, engagement, weekly
from cohortlens.operators import engagement_reports as reports
from cohortlens.runtime.scratch import materialize
from cohortlens.sources.tables import Tables


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, active days, activity diversity and recency per enrolment and week."""
    tables = Tables(spark, data_dir)
    return weekly.aggregate_weekly_activity(tables.clicks, tables.sites)


def weekly_click_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of daily clicks per enrolment and week."""
    return weekly.compute_weekly_click_slope(Tables(spark, data_dir).clicks)


def weekly_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the submission count and mean deadline lead time per enrolment and week."""
    tables = Tables(spark, data_dir)
    return weekly.aggregate_weekly_submissions(tables.submissions, tables.assessments)


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven behavioural features for each enrolment and week with clicks."""
    tables = Tables(spark, data_dir)
    inputs = tables.require("student_vle", "vle", "student_assessment", "assessments")
    return weekly.build_weekly_features(*inputs.values())


def cohort_adjusted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the weekly features to z-scores within each module and week."""
    adjusted = engagement.adjust_for_cohort(weekly_features(spark, data_dir))
    return adjusted.select(*ENROLMENT_WEEK_KEY, *engagement.ADJUSTED_COLUMNS)


def standardized_enrolment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for the feature weights, with one labelled row per enrolment."""
    adjusted = cohort_adjusted_features(spark, data_dir)
    return engagement.build_weight_training_table(
        adjusted, Tables(spark, data_dir).enrolments
    )


def engagement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature weights of the engagement score, using pass outcomes as labels."""
    training_df = standardized_enrolment_features(spark, data_dir)
    return engagement.build_weight_report(
        spark, engagement.fit_success_coefficients(training_df)
    )


def weekly_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the cohort-adjusted features to [0, 1] within each week."""
    scaled = engagement.scale_within_week(cohort_adjusted_features(spark, data_dir))
    return scaled.select(*ENROLMENT_WEEK_KEY, *engagement.SCALED_COLUMNS)


def approx_weekly_scaling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's feature scaling bounds using approximate percentiles."""
    return engagement.approximate_scaling_bounds(
        cohort_adjusted_features(spark, data_dir)
    )


def engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 0-100 engagement score per enrolment and week using the default weights."""
    return engagement.compute_engagement_scores(
        cohort_adjusted_features(spark, data_dir)
    )


def engagement_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range, mean and median of the weekly scores."""
    return reports.score_summary(engagement_scores(spark, data_dir))


def engagement_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample weekly scores to ten points for each enrolment with a final result."""
    enrolments = Tables(spark, data_dir).enrolments
    return archetypes.resample_trajectories(
        engagement_scores(spark, data_dir), enrolments
    )


def engagement_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trajectories into four named archetypes."""
    trajectories = materialize(engagement_trajectories(spark, data_dir))
    assignments = archetypes.assign_archetypes(
        trajectories, archetypes.fit_centres(trajectories)
    )
    return assignments.drop("scored_weeks", "squared_distance")


def archetype_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trajectory clustering cost for k = 2 to 7."""
    return archetypes.elbow_curve(materialize(engagement_trajectories(spark, data_dir)))


def archetype_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trajectory to the nearest default centroid and its archetype."""
    _, assignments = _compute_scores_and_archetypes(spark, data_dir)
    return assignments.select(
        *ENROLMENT_KEY, "cluster_id", "squared_distance", "archetype"
    )


def archetype_weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archetype's size and mean score per week, using the default centroids."""
    return reports.archetype_weekly_profiles(
        *_compute_scores_and_archetypes(spark, data_dir)
    )


def archetype_sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly scores for five sampled enrolments per archetype, using default centroids."""
    return reports.archetype_sample_series(
        *_compute_scores_and_archetypes(spark, data_dir)
    )


def archetype_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of final results per archetype, using the default centroids."""
    _, assignments = _compute_scores_and_archetypes(spark, data_dir)
    return reports.archetype_outcome_mix(assignments)


def score_histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density histogram of weekly scores for each final result."""
    enrolments = Tables(spark, data_dir).enrolments
    return reports.score_histogram(engagement_scores(spark, data_dir), enrolments)


def weekly_score_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by final result for each of the first 30 weeks."""
    enrolments = Tables(spark, data_dir).enrolments
    return reports.weekly_score_by_outcome(
        engagement_scores(spark, data_dir), enrolments
    )


def feature_histograms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms of each raw feature for passing and non-passing enrolments."""
    enrolments = Tables(spark, data_dir).enrolments
    return reports.feature_histograms(weekly_features(spark, data_dir), enrolments)


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of active students per module."""
    return reports.approximate_active_students(Tables(spark, data_dir).clicks)


def _compute_scores_and_archetypes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = engagement_scores(spark, data_dir)
    trajectories = archetypes.resample_trajectories(
        scores, Tables(spark, data_dir).enrolments
    )
    return scores, archetypes.assign_archetypes(materialize(trajectories))
