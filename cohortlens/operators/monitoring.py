"""Risk model monitoring: learning curves, feature drift and fairness audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    transform,
    when,
)

from cohortlens.domain import ENROLMENT_KEY, TIER_BOUNDS, TRAIN_PRESENTATIONS
from cohortlens.functions.encoding import encode_flag
from cohortlens.functions.numeric import sum_columns, sigmoid
from cohortlens.operators import metrics
from cohortlens.operators.boosting import BoostingSettings
from cohortlens.operators.early_features import RISK_FEATURES
from cohortlens.operators.joins import join_summary
from cohortlens.operators.precisions import compute_average_precisions
from cohortlens.operators.quantiles import exact_quantiles
from cohortlens.operators.risk_models import fit_boosted
from cohortlens.operators.splits import count_classes, with_class_weights
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.scratch import materialize

AUDITED_ATTRIBUTES = (
    "gender",
    "disability",
    "age_band",
    "imd_band",
    "highest_education",
    "region",
)
MISSING_GROUP = "(missing)"

# Floating-point tolerance at bin edges, and a floor on bin proportions to avoid log(0).
_EDGE_TIE = 1e-7
_LEAST_SHARE = 1e-4
_CURVE = (
    "round_no int, train_rows bigint, test_rows bigint, train_log_loss double, "
    "test_log_loss double, test_average_precision double"
)


def compute_learning_curve(
    train: DataFrame, test: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Compute log loss and average precision after each boosting round.

    The result is empty if either split lacks a class. The training loss is class-weighted, as in
    the fit. The model is fitted once, and one pass through its trees scores a row for all rounds.
    """
    train_counts = count_classes(train)
    test_counts = count_classes(test)
    if not (train_counts.has_both and test_counts.has_both):
        return create_local_dataframe(train.sparkSession, [], _CURVE)
    margins = fit_boosted(train, settings=settings).margins_by_round()

    def explode_rounds(rows: DataFrame, *extra_columns: str) -> DataFrame:
        rounds = rows.select(
            "target", *extra_columns, posexplode(margins).alias("place", "margin")
        )
        return rounds.withColumn("round_no", col("place") + 1)

    error_margin = col("margin") * (1 - 2 * col("target"))
    loss = greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(error_margin)))
    weighted_loss = F.sum(loss * col("class_weight")) / F.sum("class_weight")
    train_by_round = explode_rounds(with_class_weights(train), "class_weight").groupBy(
        "round_no"
    )
    test_by_round = explode_rounds(test).groupBy("round_no")
    precisions = compute_average_precisions(test, transform(margins, sigmoid))
    return (
        train_by_round.agg(weighted_loss.alias("train_log_loss"))
        .join(test_by_round.agg(avg(loss).alias("test_log_loss")), "round_no")
        .join(precisions.withColumnRenamed("model_no", "round_no"), "round_no")
        .select(
            "round_no",
            lit(train_counts.rows).cast("bigint").alias("train_rows"),
            lit(test_counts.rows).cast("bigint").alias("test_rows"),
            "train_log_loss",
            "test_log_loss",
            col("average_precision").alias("test_average_precision"),
        )
    )


def compute_feature_drift(
    features: DataFrame,
    baseline: Sequence[str] = TRAIN_PRESENTATIONS,
    columns: Sequence[str] = tuple(RISK_FEATURES),
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and non-baseline presentation.

    Uses equal-frequency bins from the baseline. A PSI of 0 means no drift, and about 0.25 or more
    is commonly treated as a significant shift. The result is empty if there are no baseline rows.
    """
    presentation = col("code_presentation")
    value = col("value")
    cohort = when(~presentation.isin(*baseline), presentation).alias(
        "code_presentation"
    )
    wide = features.select(cohort, *[col(name).cast("double") for name in columns])
    unpivoted = materialize(wide).unpivot(
        "code_presentation", list(columns), "feature", "value"
    )
    quantile_levels = {str(edge): edge / num_bins for edge in range(1, num_bins)}
    bin_edges = exact_quantiles(
        unpivoted.filter(presentation.isNull()),
        ["value"],
        ["feature"],
        quantile_levels,
        interpolate=False,
    )

    bin_no = sum_columns(
        encode_flag(value - col(f"value_{edge}") > _EDGE_TIE)
        for edge in quantile_levels
    )
    proportions = [
        avg(encode_flag(col("bin_no") == bin_index)) for bin_index in range(num_bins)
    ]
    histograms = materialize(
        join_summary(unpivoted, bin_edges, ["feature"])
        .withColumn("bin_no", bin_no)
        .groupBy(presentation, "feature")
        .agg(
            count("*").alias("enrolments"),
            avg(value).alias("cohort_mean"),
            array(
                *[greatest(proportion, lit(_LEAST_SHARE)) for proportion in proportions]
            ).alias("shares"),
        )
    )
    baseline_histograms = histograms.filter(presentation.isNull()).selectExpr(
        "feature", "cohort_mean AS baseline_mean", "shares AS baseline_shares"
    )

    def compute_psi_term(bin_index: int) -> Column:
        actual = col("shares")[bin_index]
        expected = col("baseline_shares")[bin_index]
        return (actual - expected) * log(actual / expected)

    psi = sum_columns(map(compute_psi_term, range(num_bins))).alias("stability_index")
    comparison = histograms.filter(presentation.isNotNull()).join(
        baseline_histograms, "feature"
    )
    return comparison.select(
        presentation, "feature", "enrolments", "baseline_mean", "cohort_mean", psi
    )


def audit_fairness(
    scored: DataFrame,
    enrolments: DataFrame,
    attributes: Sequence[str] = AUDITED_ATTRIBUTES,
    threshold: float = TIER_BOUNDS["alert"],
) -> DataFrame:
    """Compute one model's alert counts, recall, false positive rate and ROC AUC for each group.

    Groups use the raw attribute values, so spelling variants are not merged.
    """
    group_key = ["attribute", "group_value"]
    enriched = scored.select(*ENROLMENT_KEY, "target", "risk").join(
        enrolments, ENROLMENT_KEY
    )
    predictions = materialize(enriched.select("target", "risk", *attributes))
    predictions = predictions.unpivot(
        ["target", "risk"], list(attributes), *group_key
    ).fillna(MISSING_GROUP)
    is_positive = col("target") == 1
    is_flagged = col("risk") >= threshold
    group_metrics = predictions.groupBy(*group_key).agg(
        count("*").alias("enrolments"),
        count_if(is_positive).alias("positives"),
        avg("risk").alias("mean_risk"),
        count_if(is_flagged).alias("alerts"),
        count_if(is_flagged & is_positive).alias("true_alerts"),
        avg(when(is_positive, encode_flag(is_flagged))).alias("recall_score"),
        avg(when(~is_positive, encode_flag(is_flagged))).alias("false_alarm_rate"),
    )
    auc_scores = metrics.roc_auc(
        metrics.threshold_sweep(predictions, group_key), group_key
    )
    return group_metrics.join(auc_scores.select(*group_key, "roc_auc"), group_key)
