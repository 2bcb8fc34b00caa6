"""A fitted additive tree ensemble, stored as a node table and evaluated on Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, expr

from cohortlens.functions.numeric import TIE_DECIMALS, sigmoid
from cohortlens.runtime.arrow import from_matrix, register_pickle_by_value, to_matrix

ROOT = 1

# The lookup tables used for prediction and explanation double in size with each tree level.
MAX_DEPTH = 10


class Node(NamedTuple):
    """A decision tree node. The children of position p are at 2p and 2p + 1.

    A split node sends rows whose ``feature`` is at most ``threshold`` to the left child and reduces
    the loss by ``gain``. A leaf has no feature and adds ``value`` to the log-odds. ``weight`` is
    the total weight of the training rows that reached the node.
    """

    tree: int
    position: int
    feature: int | None = None
    threshold: float | None = None
    value: float = 0.0
    weight: float = 0.0
    gain: float = 0.0


NODE_SCHEMA = (
    "tree int, position int, feature int, threshold double, value double, weight double, "
    "gain double"
)


def feature_array(features: Sequence[str]) -> Column:
    """Build the model input array, rounded so that floating-point noise cannot affect a split."""
    scale = f"1e{TIE_DECIMALS}"
    return array(*[expr(f"rint(`{name}` * {scale}) / {scale}") for name in features])


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of the positive class."""

    features: tuple[str, ...]
    nodes: tuple[Node, ...]

    def trees(self) -> list[dict[int, Node]]:
        """Return each tree's nodes, keyed by position."""
        nodes_by_tree: dict[int, dict[int, Node]] = {}
        for node in self.nodes:
            nodes_by_tree.setdefault(node.tree, {})[node.position] = node
        return [nodes_by_tree[tree_id] for tree_id in sorted(nodes_by_tree)]

    def margin(self) -> Column:
        """Return the log-odds computed from the model's feature columns."""
        routing = _build_routing_tables(self.trees())
        num_features = len(self.features)

        @arrow_udf("double")
        def tree_margin(batch: pa.Array) -> pa.Array:
            leaf_values = _predict_leaf_values(routing, to_matrix(batch, num_features))
            return pa.array(sum(leaf_values, np.zeros(len(batch))))

        return tree_margin(feature_array(self.features))

    def margins_by_round(self) -> Column:
        """Return the cumulative log-odds after each boosting round. Requires at least one tree."""
        routing = _build_routing_tables(self.trees())
        num_features = len(self.features)

        @arrow_udf("array<double>")
        def tree_margins(batch: pa.Array) -> pa.Array:
            leaf_values = list(
                _predict_leaf_values(routing, to_matrix(batch, num_features))
            )
            return from_matrix(np.cumsum(leaf_values, axis=0).T)

        return tree_margins(feature_array(self.features))

    def risk(self) -> Column:
        """Return the uncalibrated probability of the positive class."""
        return sigmoid(self.margin())


class _RoutingTables(NamedTuple):
    """Distinct (feature, threshold) ``splits`` across all trees, plus two lookup tables per tree.

    The first maps node positions to split indices; the second holds the deepest level's values.
    Shallower leaves are pushed down to that level using split 0, which routes all rows left.
    """

    splits: list[tuple[int, float]]
    tables: list[tuple[np.ndarray, np.ndarray]]


def _build_routing_tables(trees: Sequence[dict[int, Node]]) -> _RoutingTables:
    splits, tables = {(0, np.inf): 0}, []
    for tree in trees:
        num_levels = max(tree).bit_length()
        num_leaves = 2 ** (num_levels - 1)
        split_indices = np.zeros(num_leaves, dtype=np.intp)
        leaf_values = np.zeros(num_leaves)
        for position, node in tree.items():
            if node.feature is None:
                leaf_values[
                    (position << (num_levels - position.bit_length())) - num_leaves
                ] = node.value
            else:
                split_indices[position] = splits.setdefault(
                    (node.feature, node.threshold), len(splits)
                )
        tables.append((split_indices, leaf_values))
    return _RoutingTables(list(splits), tables)


def _predict_leaf_values(
    routing: _RoutingTables, inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per tree containing each row's leaf value.

    The trees share a small set of thresholds, each evaluated once. Bitmaps track each node's rows.
    """
    num_rows = len(inputs)
    feature_values = inputs.T.copy()
    split_masks = np.array(
        [
            np.packbits(feature_values[feature] > threshold)
            for feature, threshold in routing.splits
        ]
    )
    for split_indices, leaf_values in routing.tables:
        node_masks = np.empty(
            (2 * len(leaf_values), split_masks.shape[1]), dtype=np.uint8
        )
        node_masks[ROOT], leaf_indices = 0xFF, np.zeros(num_rows, dtype=np.uint16)
        for level in range(len(leaf_values).bit_length() - 1):
            start, end = 2**level, 2 ** (level + 1)
            right_masks = node_masks[start:end] & split_masks.take(
                split_indices[start:end], axis=0
            )
            node_masks[end : 2 * end : 2] = node_masks[start:end] ^ right_masks
            node_masks[end + 1 : 2 * end : 2] = right_masks
            leaf_indices += leaf_indices + np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=num_rows
            )
        yield leaf_values.take(leaf_indices)


register_pickle_by_value(__name__)
