"""Temporal validation and target leakage audits for the risk model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.functions.encoding import encode_flag
from cohortlens.operators import metrics
from cohortlens.operators.boosting import BoostingSettings
from cohortlens.operators.early_features import RISK_FEATURES
from cohortlens.operators.risk_models import fit_boosted
from cohortlens.operators.splits import count_classes, temporal_split
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize


def run_rolling_validation(
    features: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Evaluate on each presentation except the first, training on all earlier presentations.

    ``features`` must contain only enrolments that have an outcome.
    """
    features = materialize(features)
    presentation = col("code_presentation")
    codes = sorted(row[0] for row in features.select(presentation).distinct().collect())

    def evaluate_fold(code: str) -> tuple:
        train = features.filter(presentation < code)
        test = features.filter(presentation == code)
        auc = _compute_holdout_auc(train, test, RISK_FEATURES, settings)
        return code, *count_classes(train), *count_classes(test), auc

    rows = run_concurrently(
        features.sparkSession, [partial(evaluate_fold, code) for code in codes[1:]]
    )
    schema = (
        "test_presentation string, train_rows bigint, train_positives bigint, "
        "test_rows bigint, test_positives bigint, roc_auc double"
    )
    return create_local_dataframe(features.sparkSession, rows, schema)


def audit_unregistration_leakage(
    features: DataFrame,
    registrations: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare ROC AUC with and without an unregistration flag that is unknown at prediction time."""
    unregistration_dates = registrations.select(*ENROLMENT_KEY, "date_unregistration")
    unregistered = encode_flag(col("date_unregistration").isNotNull())
    features_with_flag = features.join(
        unregistration_dates, ENROLMENT_KEY, "left"
    ).withColumn("unregistered", unregistered)
    train, test = temporal_split(materialize(features_with_flag))
    test_counts = count_classes(test, "unregistered")

    def evaluate_feature_set(name: str, feature_cols: list[str]) -> tuple:
        return (
            name,
            len(feature_cols),
            *test_counts,
            _compute_holdout_auc(train, test, feature_cols, settings),
        )

    audits = [
        partial(evaluate_feature_set, "honest", RISK_FEATURES),
        partial(evaluate_feature_set, "leaky", [*RISK_FEATURES, "unregistered"]),
    ]
    schema = (
        "feature_set string, feature_count int, test_rows bigint, "
        "unregistered_test_rows bigint, roc_auc double"
    )
    return create_local_dataframe(
        features.sparkSession, run_concurrently(features.sparkSession, audits), schema
    )


def _compute_holdout_auc(
    train: DataFrame,
    test: DataFrame,
    feature_cols: list[str],
    settings: BoostingSettings,
) -> float | None:
    """Train a new model and return its test ROC AUC, or None if either split is missing a class."""
    if not (count_classes(train).has_both and count_classes(test).has_both):
        return None
    risk = fit_boosted(train, feature_cols, settings).risk()
    scored = test.select(lit("boosted").alias("model"), "target", risk.alias("risk"))
    return metrics.roc_auc(metrics.threshold_sweep(scored)).first().roc_auc
