"""Early-warning jobs: train, evaluate and explain the risk models, and score with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.functions.encoding import is_running
from cohortlens.functions.numeric import sum_columns
from cohortlens.jobs.outputs import (
    RISK_FEATURES,
    RISK_MODEL,
    RUNNING_RISKS,
    Outputs,
    Results,
)
from cohortlens.operators import (
    alerts,
    early_features,
    explain,
    metrics,
    risk_models,
    splits,
)
from cohortlens.operators.boosting import BoostingSettings
from cohortlens.operators.joins import union_by_name
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize, scratch_scope
from cohortlens.sources.tables import Tables

INPUT_TABLES = (
    "student_vle",
    "vle",
    "student_assessment",
    "assessments",
    "student_info",
    "student_registration",
)
SUMMARY_PATH = "reports/risk_summary"


def build_features(tables: Tables, enrolments_df: DataFrame | None = None) -> DataFrame:
    """Build the risk features for the given enrolments, or for all enrolments by default."""
    tables.require(*INPUT_TABLES)
    behaviour_df = early_features.aggregate_early_behaviour(
        tables.clicks, tables.sites, tables.submissions, tables.assessments
    )
    selected_df = tables.enrolments if enrolments_df is None else enrolments_df
    return early_features.build_risk_features(
        selected_df, tables.registrations, behaviour_df
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    input_format: str = "parquet",
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Run the training job and return each model's test metrics at both thresholds."""
    tables = Tables(spark, input_dir, input_format)
    outputs = Outputs(spark, output_dir)
    with scratch_scope(spark):
        outputs.write(_build_results(tables, outputs.path(RISK_MODEL), settings))
    return outputs.read(SUMMARY_PATH)


def train_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    input_format: str = "parquet",
    settings: BoostingSettings = BoostingSettings(),
) -> str:
    """Train and save only the calibrated model, without reports, and return its path."""
    with scratch_scope(spark):
        train_df, _ = splits.temporal_split(
            build_features(Tables(spark, input_dir, input_format))
        )
        model = risk_models.fit_calibrated(materialize(train_df), settings=settings)
    model_dir = Outputs(spark, output_dir).path(RISK_MODEL)
    model.save(spark, model_dir)
    return model_dir


def score_running(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score the in-progress enrolments with a saved model and return the output table."""
    tables = Tables(spark, input_dir, input_format)
    outputs = Outputs(spark, output_dir)
    model = risk_models.CalibratedModel.load(spark, model_dir)
    with scratch_scope(spark):
        features_df = build_features(tables, tables.enrolments.filter(is_running()))
        risks_df = features_df.withColumn("risk", model.risk()).select(
            *ENROLMENT_KEY, "active_days_w6", "risk", alerts.risk_tier()
        )
        outputs.write({RUNNING_RISKS: lambda: risks_df})
    return outputs.read(RUNNING_RISKS)


def _build_results(
    tables: Tables, model_dir: str, settings: BoostingSettings
) -> Results:
    """Fit the three models, save the calibrated one and return a builder per output table."""
    spark = tables.spark
    features_df = materialize(build_features(tables))
    train_df, test_df = splits.temporal_split(features_df)

    # Fit the forest first: its long tasks use all cores and would block each short boosting pass.
    forest_model = risk_models.fit_forest(train_df)
    calibrated_model, boosted_model = run_concurrently(
        spark,
        [
            lambda: risk_models.fit_calibrated(train_df, settings=settings),
            lambda: risk_models.fit_boosted(train_df, settings=settings),
        ],
    )
    calibrated_model.save(spark, model_dir)

    calibrated_df = materialize(test_df.withColumn("risk", calibrated_model.risk()))
    predictions = {
        "boosted_calibrated": calibrated_df,
        "forest": forest_model.with_risk(test_df),
    }
    scored_df = materialize(
        union_by_name(
            df.select(lit(model_name).alias("model"), *ENROLMENT_KEY, "target", "risk")
            for model_name, df in predictions.items()
        )
    )
    sweep_df = metrics.threshold_sweep(scored_df)
    summary_df = _summarize(list(predictions), train_df.count(), scored_df, sweep_df)

    return {
        RISK_FEATURES: lambda: features_df,
        SUMMARY_PATH: lambda: summary_df,
        "reports/contribution_summary": lambda: explain.contribution_summary(
            explain.contributions(test_df, boosted_model)
        ),
        "reports/advisor_alerts": lambda: alerts.alert_feed(
            calibrated_df, boosted_model
        ),
        "reports/feature_importance": lambda: explain.feature_importance(
            spark, boosted_model
        ),
        "reports/split_summary": lambda: splits.summarize_split(
            *splits.temporal_split(tables.enrolments)
        ),
        "reports/test_predictions": lambda: alerts.alert_tiers(scored_df),
        "reports/recall_thresholds": lambda: metrics.best_recall_thresholds(sweep_df),
        "reports/class_report": lambda: metrics.class_report(scored_df),
        "reports/roc_curve": lambda: metrics.roc_curve(sweep_df),
        "reports/precision_recall_curve": lambda: metrics.precision_recall_curve(
            sweep_df
        ),
        "reports/calibration_bins": lambda: metrics.calibration_bins(scored_df),
    }


def _summarize(
    models: list[str], train_count: int, scored_df: DataFrame, sweep_df: DataFrame
) -> DataFrame:
    """Return one row of metrics per model and threshold, even if the test set is empty."""
    confusion_cols = ["tp", "fp", "fn", "tn"]
    rows = [
        (model, threshold, train_count)
        for model in models
        for threshold in metrics.THRESHOLDS
    ]
    schema = "model string, threshold double, train_rows bigint"
    base_df = create_local_dataframe(scored_df.sparkSession, rows, schema)
    return (
        base_df.join(
            metrics.confusion_counts(scored_df), ["model", "threshold"], "left"
        )
        .join(metrics.roc_auc(sweep_df), "model", "left")
        .fillna(0, confusion_cols)
        .select(
            *base_df.columns,
            sum_columns(map(col, confusion_cols)).alias("test_rows"),
            (col("tp") + col("fn")).alias("test_positives"),
            *confusion_cols,
            "roc_auc",
        )
    )
