"""Test boosted trees and their explanations against reference computations on synthetic data."""

import itertools
import math
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from cohortlens.operators import boosting
from cohortlens.operators.boosting import BoostingSettings, fit_boosted_trees
from cohortlens.operators.risk_models import fit_forest
from cohortlens.operators.trees import ROOT, Node
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.concurrency import run_concurrently

FEATURES = ("wide", "coarse", "flag", "noise", "constant")
SETTINGS = BoostingSettings(trees=7, learning_rate=0.2)


@pytest.fixture(scope="module")
def cases():
    """Return features, targets and weights. Risk is non-monotonic, so tree paths reuse a feature."""
    rng = np.random.default_rng(0)
    wide, noise = rng.normal(size=(2, 1500))
    coarse = rng.integers(-2, 3, 1500)
    flag = rng.integers(2, size=1500)
    targets = rng.logistic(size=1500) < 3 * np.sin(3 * wide) + coarse * flag
    features = np.column_stack(
        [wide * 1e-4, coarse, flag, noise * 1e8, np.full(1500, 7.0)]
    )
    return features.round(9), targets.astype(int), np.where(targets, 2.0, 1.0)


@pytest.fixture(scope="module")
def training(spark, cases):
    rows = [
        ("M", "P", student_id, *row, *rest)
        for student_id, (row, *rest) in enumerate(zip(*cases))
    ]
    key_ddl = "code_module string, code_presentation string, id_student bigint"
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_dataframe(
        spark, rows, f"{key_ddl}, {feature_ddl}, target int, class_weight double"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_boosted_trees(training, FEATURES, SETTINGS)


def find_leaf_position(tree, row):
    node = tree[ROOT]
    while node.feature is not None:
        node = tree[2 * node.position + int(row[node.feature] > node.threshold)]
    return node.position


def compute_expected_value(tree, row, known_features, position=ROOT):
    """Return the tree's expected output, averaging branches by weight for unknown features."""
    node = tree[position]
    if node.feature is None:
        return node.value
    if node.feature in known_features:
        child = 2 * position + int(row[node.feature] > node.threshold)
        return compute_expected_value(tree, row, known_features, child)
    return sum(
        tree[child].weight
        / node.weight
        * compute_expected_value(tree, row, known_features, child)
        for child in (2 * position, 2 * position + 1)
    )


def compute_exact_shapley_values(model, row):
    """Return each feature's mean marginal contribution over all feature permutations."""
    trees = model.trees()
    contributions = np.zeros(len(row))
    for permutation in itertools.permutations(range(len(row))):
        coalitions = [permutation[:size] for size in range(len(row) + 1)]
        values = [
            sum(compute_expected_value(tree, row, coalition) for tree in trees)
            for coalition in coalitions
        ]
        contributions[list(permutation)] += np.diff(values)
    return contributions / math.factorial(len(row))


def test_each_tree_fits_residuals_of_previous_trees(cases, training):
    features, targets, weights = cases
    settings = replace(SETTINGS, trees=12, row_share=1.0)
    model = fit_boosted_trees(training, FEATURES, settings)
    trees = model.trees()
    margins = np.zeros(len(features))
    assert len(trees) == settings.trees
    assert max(max(tree).bit_length() - 1 for tree in trees) == settings.max_depth
    for tree_index, tree in enumerate(trees):
        residuals = targets - 1 / (1 + np.exp(-margins))
        # Spark runs gradient descent on half log-odds, where the gradient is 4x the residual.
        step_size = 2 * 4 * settings.learning_rate if tree_index else 4
        leaf_positions = np.array([find_leaf_position(tree, row) for row in features])
        for position in set(leaf_positions):
            leaf_weights = weights * (leaf_positions == position)
            assert (
                tree[position].weight
                == leaf_weights.sum()
                >= 4 * settings.min_child_weight
            )
            assert tree[position].value == pytest.approx(
                step_size * np.average(residuals, weights=leaf_weights)
            )
        margins += [tree[position].value for position in leaf_positions]
    predicted = training.orderBy("id_student").select(model.margin()).collect()
    assert np.ravel(predicted) == pytest.approx(margins)


def test_models_are_independent_of_core_count(spark, training, monkeypatch):
    monkeypatch.setattr(boosting, "_TREE_ROWS_OF_ONE_TASK", 200)

    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        repartitioned_df = training.repartition(n_cores)
        boosted_model = fit_boosted_trees(
            repartitioned_df, FEATURES, replace(SETTINGS, trees=3)
        )
        scored_df = (
            fit_forest(repartitioned_df, FEATURES, trees=5)
            .with_risk(training)
            .orderBy("id_student")
        )
        return np.array(scored_df.select("risk", boosted_model.risk()).collect())

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(5))


def test_fit_is_independent_of_input_partitioning(model, training):
    refitted_model = fit_boosted_trees(training.repartition(3), FEATURES, SETTINGS)
    assert [node[:4] for node in refitted_model.nodes] == [
        node[:4] for node in model.nodes
    ]


def test_fits_that_saturate_the_cluster_run_sequentially(
    spark, model, training, monkeypatch
):
    active_fits = []
    concurrency_levels = []
    original_fit = boosting.GBTClassifier.fit

    def fit_spy(estimator, vectors_df):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        fitted_model = original_fit(estimator, vectors_df)
        active_fits.remove(estimator)
        return fitted_model

    monkeypatch.setattr(boosting.GBTClassifier, "fit", fit_spy)
    monkeypatch.setattr(boosting, "_CACHED_ROWS_PER_CORE", 1)
    models = run_concurrently(
        spark, [partial(fit_boosted_trees, training, FEATURES, SETTINGS)] * 3
    )
    assert concurrency_levels == [1, 1, 1]
    assert models == [model] * 3
