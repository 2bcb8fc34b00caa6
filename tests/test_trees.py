"""Tests that batch tree predictions match row-by-row traversal."""

import numpy as np
import pytest

from cohortlens.operators import trees
from tests.random_trees import THRESHOLDS, NUM_FEATURES, build_random_tree


def predict_row(tree, row):
    node = tree[trees.ROOT]
    while node.feature is not None:
        node = tree[2 * node.position + int(row[node.feature] > node.threshold)]
    return node.value


@pytest.mark.parametrize("count", [0, 1, 8, 203])
def test_batch_prediction_deduplicates_splits_and_matches_row_traversal(count):
    rng = np.random.default_rng(0)
    depths = range(trees.MAX_DEPTH + 1)
    ensemble = [
        build_random_tree(rng, depth, split_prob)
        for depth in depths
        for split_prob in (0.8, 1.0)
    ]
    feature_values = [*THRESHOLDS, -2.0, 0.25, 3.0, np.inf, -np.inf, np.nan]
    inputs = rng.choice(feature_values, (count, NUM_FEATURES))
    routing_tables = trees._build_routing_tables(ensemble)
    assert len(routing_tables.splits) == 1 + NUM_FEATURES * len(THRESHOLDS)
    actual = [
        leaf_values.tolist()
        for leaf_values in trees._predict_leaf_values(routing_tables, inputs)
    ]
    assert actual == [[predict_row(tree, row) for row in inputs] for tree in ensemble]
