"""Queries for early-warning features, risk models, model evaluation and alerts."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.functions.encoding import encode_flag, is_at_risk, is_running
from cohortlens.jobs.early_warning import build_features
from cohortlens.operators import (
    alerts,
    early_features,
    evidence,
    explain,
    monitoring,
    profiles,
    recommend,
    risk_audits,
    risk_models,
    splits,
)
from cohortlens.plans.engagement import engagement_scores
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize
from cohortlens.sources.tables import Tables


def early_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click volume, diversity and timing per enrolment for days 0 to 42."""
    tables = Tables(spark, data_dir)
    return early_features.aggregate_early_activity(tables.clicks, tables.sites)


def early_weekly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly click counts and their trend per enrolment for weeks 1 to 6."""
    return early_features.aggregate_early_weekly_clicks(Tables(spark, data_dir).clicks)


def early_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission counts, scores and timeliness per enrolment up to day 42."""
    tables = Tables(spark, data_dir)
    return early_features.aggregate_early_assessments(
        tables.submissions, tables.assessments
    )


def early_peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return within-module z-scores of each enrolment's early clicks and assessment scores."""
    tables = Tables(spark, data_dir)
    totals_df = early_features.aggregate_early_totals(
        tables.clicks, tables.submissions, tables.assessments
    )
    zscore_cols = early_features.PEER_ZSCORES.values()
    return early_features.add_peer_zscores(totals_df).select(
        *ENROLMENT_KEY, *zscore_cols
    )


def encoded_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numerically encoded demographic features for each enrolment."""
    encoded_df = early_features.encode_demographics(Tables(spark, data_dir).enrolments)
    return encoded_df.select(*ENROLMENT_KEY, *early_features.DEMOGRAPHIC_FEATURES)


def registration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment's lead time from registration to course start."""
    return early_features.build_registration_features(
        Tables(spark, data_dir).registrations
    )


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 38 features available by day 42 and the at-risk label for each enrolment."""
    return build_features(Tables(spark, data_dir))


def early_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-week snapshots of the main early-warning features for the first six weeks."""
    tables = Tables(spark, data_dir)
    inputs = tables.require(
        "student_info", "student_vle", "student_assessment", "assessments"
    )
    return early_features.build_feature_snapshots(*inputs.values())


def temporal_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and at-risk rate of the training and test cohorts."""
    return splits.summarize_split(
        *splits.temporal_split(Tables(spark, data_dir).enrolments)
    )


def weighted_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and class weight of each training enrolment."""
    train_df, _ = splits.temporal_split(Tables(spark, data_dir).enrolments)
    return splits.with_class_weights(
        train_df.select(*ENROLMENT_KEY, encode_flag(is_at_risk()).alias("target"))
    )


def boosted_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test cohorts with boosted trees trained on past cohorts."""
    train_df, test_df = _build_train_test_split(spark, data_dir)
    return test_df.select(
        *ENROLMENT_KEY, "target", risk_models.fit_boosted(train_df).risk().alias("risk")
    )


def calibrated_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test cohorts with the primary model, calibrated by cross-validation."""
    train_df, test_df = _build_train_test_split(spark, data_dir)
    return test_df.select(
        *ENROLMENT_KEY,
        "target",
        risk_models.fit_calibrated(train_df).risk().alias("risk")
    )


def forest_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test cohorts with the random forest baseline."""
    train_df, test_df = _build_train_test_split(spark, data_dir)
    return (
        risk_models.fit_forest(train_df)
        .with_risk(test_df)
        .select(*ENROLMENT_KEY, "target", "risk")
    )


def risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's top 15 features by gain."""
    train_df, _ = _build_train_test_split(spark, data_dir)
    return explain.feature_importance(spark, risk_models.fit_boosted(train_df))


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the log-odds of each test enrolment."""
    train_df, test_df = _build_train_test_split(spark, data_dir)
    return explain.contributions(test_df, risk_models.fit_boosted(train_df))


def risk_contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by average impact on the test predictions."""
    return explain.contribution_summary(risk_contributions(spark, data_dir))


def advisor_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk test enrolments with their risk tier and top three risk factors."""
    train_df, test_df = _build_train_test_split(spark, data_dir)
    calibrated_model, boosted_model = run_concurrently(
        spark,
        [
            lambda: risk_models.fit_calibrated(train_df),
            lambda: risk_models.fit_boosted(train_df),
        ],
    )
    return alerts.alert_feed(
        materialize(test_df.withColumn("risk", calibrated_model.risk())), boosted_model
    )


def advisor_dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest engagement, risk tier and a recommended new module per ongoing enrolment."""
    tables = Tables(spark, data_dir)
    ongoing_df = tables.enrolments.filter(is_running())

    def predict_risk() -> DataFrame:
        features_df = materialize(build_features(tables))
        train_df, _ = splits.temporal_split(features_df)
        risk = risk_models.fit_calibrated(train_df).risk().alias("risk")
        return features_df.join(ongoing_df, ENROLMENT_KEY, "left_semi").select(
            *ENROLMENT_KEY, risk
        )

    def score_engagement() -> DataFrame:
        return engagement_scores(spark, data_dir).join(
            ongoing_df, ENROLMENT_KEY, "left_semi"
        )

    def recommend_modules() -> DataFrame:
        student_enrolments_df = tables.enrolments.join(
            ongoing_df, "id_student", "left_semi"
        )
        histories_df = profiles.build_student_histories(student_enrolments_df)
        recommender = recommend.ContentRecommender.fit(
            tables.enrolments, tables.courses
        )
        return recommender.recommend(
            recommend.build_student_requests(histories_df, 1, exclude="taken")
        )

    return alerts.dashboard_rows(
        *run_concurrently(spark, [predict_risk, score_engagement, recommend_modules])
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return due and missed assessments, inactivity and clicks vs. the module mean as of day 42."""
    tables = Tables(spark, data_dir)
    inputs = tables.require(
        "student_info", "student_vle", "student_assessment", "assessments"
    )
    return evidence.build_alert_evidence(*inputs.values())


def withdrawal_warning_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-course withdrawal counts by day 42 and time inactive before withdrawal."""
    inputs = Tables(spark, data_dir).require(
        "student_info", "student_registration", "student_vle"
    )
    return evidence.compute_withdrawal_warning_time(*inputs.values())


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and precision after each boosting round to show where the model overfits."""
    return monitoring.compute_learning_curve(*_build_train_test_split(spark, data_dir))


def risk_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature drift from the training cohorts for each later presentation."""
    return monitoring.compute_feature_drift(risk_features(spark, data_dir))


def risk_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calibrated model's false negatives and false positives by demographic group."""
    scored_df = calibrated_risk_model(spark, data_dir)
    return monitoring.audit_fairness(scored_df, Tables(spark, data_dir).enrolments)


def rolling_presentation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the boosted model on each presentation after training on all earlier ones."""
    tables = Tables(spark, data_dir)
    finished_df = tables.enrolments.filter(~is_running())
    return risk_audits.run_rolling_validation(build_features(tables, finished_df))


def unregistration_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how target leakage from unregistration would inflate the boosted model's metrics."""
    tables = Tables(spark, data_dir)
    return risk_audits.audit_unregistration_leakage(
        build_features(tables), tables.registrations
    )


def _build_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return splits.temporal_split(materialize(risk_features(spark, data_dir)))
