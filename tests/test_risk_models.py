"""Tests that the risk models predict failure or withdrawal in held-out cohorts.

Boosting uses fewer trees to keep these tests fast. The job tests cover the full settings.
"""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.jobs.early_warning import build_features
from cohortlens.operators import monitoring, risk_models, splits
from cohortlens.operators.boosting import fit_boosted_trees
from cohortlens.operators.early_features import RISK_FEATURES
from cohortlens.operators.risk_models import CalibratedModel
from cohortlens.plans import early_warning as queries
from cohortlens.runtime.scratch import materialize
from tests.support import compute_pairwise_auc


@pytest.fixture(scope="module", autouse=True)
def short_boosting():
    def fit(training, features, settings):
        return fit_boosted_trees(training, features, replace(settings, trees=30))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(risk_models, "fit_boosted_trees", fit)
        yield


@pytest.fixture(scope="module")
def features(medium):
    return materialize(build_features(medium))


@pytest.fixture(scope="module")
def later_cohorts(features):
    _, test_df = splits.temporal_split(features)
    return test_df.toPandas()


@pytest.fixture(scope="module")
def calibrated(features):
    train_df, _ = splits.temporal_split(features)
    return risk_models.fit_calibrated(train_df)


@pytest.mark.parametrize("model", ["boosted", "calibrated", "forest"])
def test_models_meet_minimum_auc_on_held_out_cohorts(
    spark, medium_dir, later_cohorts, model
):
    predictions = getattr(queries, f"{model}_risk_model")(spark, medium_dir).toPandas()
    assert (
        len(predictions) == len(predictions.merge(later_cohorts)) == len(later_cohorts)
    )
    assert predictions.risk.between(0, 1).all()
    assert compute_pairwise_auc(predictions.risk, predictions.target) >= 0.75


def test_mean_calibrated_risk_matches_observed_rate(features, calibrated):
    _, test_df = splits.temporal_split(features)
    predicted, observed = test_df.agg(avg(calibrated.risk()), avg("target")).first()
    assert predicted == pytest.approx(observed, abs=0.08)


def test_explanations_and_alerts_are_consistent(spark, medium_dir, later_cohorts):
    explanations = queries.risk_contributions(spark, medium_dir).toPandas()
    contributions = explanations.pivot(
        index=ENROLMENT_KEY, columns="feature", values="contribution"
    )
    assert contributions.shape == (len(later_cohorts), len(RISK_FEATURES))

    top_contributions = contributions.abs().mean().nlargest(15)
    summary = queries.risk_contribution_summary(spark, medium_dir).toPandas()
    assert summary.feature.tolist() == top_contributions.index.tolist()
    importance = queries.risk_feature_importance(spark, medium_dir).toPandas()
    assert (
        len(importance) == 15 and importance.feature[0] in top_contributions.index[:3]
    )

    alerts = (
        queries.advisor_alert_feed(spark, medium_dir)
        .toPandas()
        .set_index(ENROLMENT_KEY)
    )
    assert alerts.risk.min() >= 0.5
    assert alerts.effect_1.values == pytest.approx(
        contributions.loc[alerts.index].max(axis=1).values
    )


def test_saved_model_round_trips_and_rejects_mismatched_features(
    spark, calibrated, tmp_path
):
    calibrated.save(spark, tmp_path)
    assert CalibratedModel.load(spark, tmp_path) == calibrated
    with pytest.raises(ValueError, match="other features"):
        CalibratedModel.load(spark, tmp_path, RISK_FEATURES[::-1])


def test_learning_curve_reports_metrics_per_boosting_round(
    spark, features, later_cohorts
):
    train_df, test_df = splits.temporal_split(features)
    curve = (
        monitoring.compute_learning_curve(train_df, test_df)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    assert curve.index.tolist() == list(range(1, 31))
    assert (curve.train_log_loss.diff().dropna() < 0).all()

    model = risk_models.fit_boosted(train_df)
    for num_rounds in (1, 17, 30):
        truncated_model = replace(
            model, nodes=tuple(node for node in model.nodes if node.tree < num_rounds)
        )
        risk, target = np.array(
            test_df.select(truncated_model.risk(), "target").collect()
        ).T
        average_precision = np.mean(
            [target[risk >= threshold].mean() for threshold in risk[target == 1]]
        )
        log_loss = -np.log(np.where(target, risk, 1 - risk)).mean()
        actual = curve.loc[
            num_rounds, ["test_rows", "test_log_loss", "test_average_precision"]
        ]
        assert actual.tolist() == pytest.approx(
            [len(later_cohorts), log_loss, average_precision]
        )
    assert monitoring.compute_learning_curve(
        train_df, test_df.where("target = 1")
    ).isEmpty()


def test_stratified_folds_split_each_class_evenly(features):
    fold_sizes = (
        splits.with_stratified_folds(features, 5)
        .groupBy("target", "fold")
        .count()
        .toPandas()
    )
    assert len(fold_sizes) == 10
    assert (
        fold_sizes.groupby("target")["count"]
        .agg(lambda counts: counts.max() - counts.min())
        .max()
        <= 1
    )


@pytest.mark.parametrize("target", [0, 1])
def test_models_trained_on_single_class_predict_that_class(features, target):
    train_df = materialize(features.where(col("target") == target).limit(3))
    model = risk_models.fit_calibrated(train_df)
    forest = risk_models.fit_forest(train_df, trees=3)
    for scored_df in (
        features.withColumn("risk", model.risk()),
        forest.with_risk(features),
    ):
        assert all(
            abs(row.risk - target) < 0.5 for row in scored_df.select("risk").collect()
        )


def test_rolling_validation_trains_on_earlier_presentations_only(medium, features):
    labelled_df = features.join(
        medium.enrolments.dropna(subset="final_result"), ENROLMENT_KEY, "semi"
    )
    metrics = queries.rolling_presentation_validation(
        medium.spark, medium.folder
    ).toPandas()
    counts = (
        labelled_df.toPandas().groupby("code_presentation").target.agg(["size", "sum"])
    )
    assert metrics.test_presentation.tolist() == counts.index[1:].tolist()
    assert (metrics[["test_rows", "test_positives"]].values == counts.values[1:]).all()
    assert (
        metrics[["train_rows", "train_positives"]].values == counts.cumsum().values[:-1]
    ).all()
    assert (
        metrics.roc_auc.isna().tolist()
        == (metrics.test_rows == metrics.test_positives).tolist()
    )
    assert metrics.roc_auc.min() >= 0.7


def test_unregistration_leakage_inflates_auc(medium):
    baseline, leaky = queries.unregistration_leak_audit(
        medium.spark, medium.folder
    ).collect()
    _, test_df = splits.temporal_split(
        medium.enrolments.join(medium.registrations, ENROLMENT_KEY, "left")
    )
    counts = test_df.agg(count("*"), count("date_unregistration")).first()
    assert (baseline[:4], leaky[:4]) == (
        ("honest", 38, *counts),
        ("leaky", 39, *counts),
    )
    assert 0.75 <= baseline.roc_auc < leaky.roc_auc
