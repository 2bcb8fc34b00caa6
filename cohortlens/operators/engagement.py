"""Compute the weekly engagement score (0 to 100) and its feature weights.

Each weekly feature is z-scored against its module cohort, scaled within its week, and weighted.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.functions.encoding import encode_flag, is_success
from cohortlens.functions.numeric import sum_columns, clip, round_half_even
from cohortlens.operators.quantiles import approximate_quantiles
from cohortlens.operators.scaling import cohort_zscore, quantile_scale, standardize
from cohortlens.operators.weekly import WEEKLY_FEATURES
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.scratch import materialize

# Default feature weights, used when scoring without a fitted model.
DEFAULT_WEIGHTS = {
    "total_clicks": 0.23,
    "active_days": 0.19,
    "activity_diversity": 0.11,
    "recency_score": 0.13,
    "click_trend_slope": 0.07,
    "assessment_submissions": 0.17,
    "avg_submission_lead_time": 0.10,
}

# Per-week quantiles that map to 0 and 1 when scaling.
SCALE_QUANTILES = {"low": 0.01, "high": 0.99}

ADJUSTED_COLUMNS = [f"{name}_adj" for name in WEEKLY_FEATURES]
STANDARDIZED_COLUMNS = [f"{name}_std" for name in WEEKLY_FEATURES]
SCALED_COLUMNS = [f"{name}_scaled" for name in WEEKLY_FEATURES]


def adjust_for_cohort(weekly: DataFrame) -> DataFrame:
    """Add ``<feature>_adj`` z-scores within each module and week, making modules comparable."""
    column_mapping = dict(zip(WEEKLY_FEATURES, ADJUSTED_COLUMNS))
    return cohort_zscore(materialize(weekly), column_mapping, ["code_module", "week"])


def build_weight_training_table(
    adjusted: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Return each known enrolment's ``success`` label and standardised mean adjusted features."""
    means = adjusted.groupBy(*ENROLMENT_KEY).agg(
        *[avg(name).alias(name) for name in ADJUSTED_COLUMNS]
    )
    labels = enrolments.select(
        *ENROLMENT_KEY, encode_flag(is_success()).alias("success")
    )
    labelled = materialize(labels.join(means.dropna(), ENROLMENT_KEY))
    return standardize(
        labelled, dict(zip(ADJUSTED_COLUMNS, STANDARDIZED_COLUMNS))
    ).drop(*ADJUSTED_COLUMNS)


def fit_success_coefficients(
    training: DataFrame, l2_penalty: float = 1.0
) -> dict[str, float]:
    """Fit a logistic regression of success on the standardised features and return its coefficients.

    Minimises the summed log loss plus ``l2_penalty / 2`` times the sum of squared coefficients.
    If the training data has only one class, the fit is skipped and all coefficients are 0.
    """
    row_count, success_count = training.agg(
        count("*"), count_if(col("success") == 1)
    ).first()
    if success_count in (0, row_count):
        return dict.fromkeys(WEEKLY_FEATURES, 0.0)
    regression = LogisticRegression(
        labelCol="success",
        regParam=l2_penalty / row_count,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    )
    vectors = training.select(
        "success", array_to_vector(array(*STANDARDIZED_COLUMNS)).alias("features")
    )
    return dict(
        zip(WEEKLY_FEATURES, regression.fit(vectors).coefficients.toArray().tolist())
    )


def coefficients_to_weights(coefficients: Mapping[str, float]) -> dict[str, float]:
    """Normalise the absolute coefficients to sum to 1, using equal weights if all are 0.

    The sign is dropped, so a feature that predicts failure still raises the score.
    """
    total = sum(abs(value) for value in coefficients.values())
    if total == 0:
        return dict.fromkeys(coefficients, 1 / len(coefficients))
    return {name: abs(value) / total for name, value in coefficients.items()}


def build_weight_report(
    spark: SparkSession, coefficients: Mapping[str, float]
) -> DataFrame:
    """Return each feature's signed coefficient and weight, sorted by descending weight."""
    weights = coefficients_to_weights(coefficients)
    ranked_features = sorted(weights, key=weights.get, reverse=True)
    rows = [(name, coefficients[name], weights[name]) for name in ranked_features]
    return create_local_dataframe(
        spark, rows, "feature string, coefficient double, weight double"
    )


def scale_within_week(adjusted: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``<feature>_scaled`` columns, scaled to 0..1 between the week's 1st and 99th percentiles."""
    column_mapping = dict(zip(ADJUSTED_COLUMNS, SCALED_COLUMNS))
    return quantile_scale(
        adjusted, column_mapping, ["week"], **SCALE_QUANTILES, exact=exact
    )


def approximate_scaling_bounds(adjusted: DataFrame) -> DataFrame:
    """Compute approximate 1st and 99th percentiles per week and feature in a single pass."""
    bounds = approximate_quantiles(
        adjusted, ADJUSTED_COLUMNS, ["week"], SCALE_QUANTILES
    )
    feature_structs = [
        struct(
            lit(feature).alias("feature"),
            col(f"{name}_count").alias("value_count"),
            col(f"{name}_low").alias("low_bound"),
            col(f"{name}_high").alias("high_bound"),
        )
        for feature, name in zip(WEEKLY_FEATURES, ADJUSTED_COLUMNS)
    ]
    return bounds.select("week", inline(array(*feature_structs))).filter(
        col("value_count") > 0
    )


def compute_engagement_scores(
    adjusted: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    exact: bool = True,
) -> DataFrame:
    """Return the weekly features with an ``engagement_score`` rounded to one decimal place."""
    weighted_sum = sum_columns(
        col(f"{name}_scaled") * weights[name] for name in WEEKLY_FEATURES
    )
    score = round_half_even(clip(weighted_sum * 100, 0.0, 100.0), 1)
    scaled = scale_within_week(adjusted, exact)
    return scaled.withColumn("engagement_score", score).drop(
        *ADJUSTED_COLUMNS, *SCALED_COLUMNS
    )
