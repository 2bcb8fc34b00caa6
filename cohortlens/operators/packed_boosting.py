"""Gradient boosting for large tables, matching Spark ML's binning, sampling and split criterion.

Each tree level is one Spark job that aggregates histograms over cached blocks of packed rows. Only
the lower-weight child of a split is aggregated; its sibling is derived by histogram subtraction.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cohortlens.operators.packed_rows import (
    PackedTree,
    Splits,
    advance,
    bin_sums,
    allocate_bit_fields,
    pack_block,
    encode_split,
)
from cohortlens.operators.tree_draws import (
    BINNING_SAMPLE_SIZE,
    compute_bin_thresholds,
    sample_feature_subsets,
    sample_binning_rows,
)
from cohortlens.operators.trees import ROOT, Node
from cohortlens.runtime.arrow import register_pickle_by_value, to_matrix

if TYPE_CHECKING:
    from cohortlens.operators.boosting import BoostingSettings

_ROWS_PER_BLOCK = 60_000
# Applying the latest trees in every pass costs less than caching new margins after each tree.
_TREES_PER_CACHE = 3
# Restarting from the checkpoint truncates the lineage and limits the sample masks held per block.
_TREES_PER_LINEAGE = 60
_TASKS_MERGED_AT_ONCE = 64
_IDS_PER_PARTITION = 2**33


def boosted_nodes(
    vectors: DataFrame,
    settings: "BoostingSettings",
    get_available_cores: Callable[[], float],
) -> list[Node]:
    """Fit the trees and return all their nodes. Requires at least 25,000 checkpointed vectors.

    ``get_available_cores`` returns the number of cores that concurrent fits currently leave
    available to this one. It affects parallelism only, not the result.
    """
    aggregations = count("*").alias("rows"), F.sum("class_weight").cast("double").alias(
        "weight"
    )
    partitions = sorted(
        vectors.groupBy(spark_partition_id()).agg(*aggregations).collect()
    )
    thresholds = _compute_bin_thresholds(vectors, partitions, settings.seed)
    fields = allocate_bit_fields(thresholds)
    total_weight = sum(partition.weight for partition in partitions)
    initial_blocks = _build_blocks(
        _cast_to_doubles(vectors), thresholds, total_weight, settings
    )
    nodes, trees, cached_rdds = [], [], []
    try:
        for tree_index in range(settings.trees):
            if tree_index % _TREES_PER_CACHE == 0:
                if tree_index % _TREES_PER_LINEAGE == 0:
                    base_blocks, trees_to_apply = (
                        _coalesce_to_cores(initial_blocks, get_available_cores()),
                        trees,
                    )
                else:
                    base_blocks, trees_to_apply = (
                        cached_rdds[-1],
                        trees[-_TREES_PER_CACHE:],
                    )
                blocks = base_blocks.map(
                    partial(advance, tuple(trees_to_apply), _TREES_PER_LINEAGE)
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            pending_trees = trees[tree_index - tree_index % _TREES_PER_CACHE :]
            compute_histograms = partial(_sums, blocks, fields, pending_trees)
            tree_nodes, packed_tree = _grow_tree(
                compute_histograms, thresholds, tree_index, settings
            )
            nodes += tree_nodes
            trees.append(packed_tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return nodes


def _cast_to_doubles(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        vector_to_array("features").alias("features"),
        col("target").cast("double"),
        col("class_weight").cast("double"),
    )


def _compute_bin_thresholds(
    vectors: DataFrame, partitions: Sequence[Row], seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin thresholds, given each partition's row count and total weight."""
    sample_fraction = BINNING_SAMPLE_SIZE / sum(
        partition.rows for partition in partitions
    )
    sampled_ids = ", ".join(
        f"{partition_id * _IDS_PER_PARTITION + row_index}L"
        for partition_id, row_count, _ in partitions
        for row_index in sample_binning_rows(
            seed, partition_id, row_count, sample_fraction
        )
    )
    sample = _cast_to_doubles(
        vectors.filter(f"monotonically_increasing_id() IN ({sampled_ids})")
    ).toArrow()
    expected_weight = sample_fraction * sum(
        partition.weight for partition in partitions
    )
    feature_matrix = to_matrix(sample["features"], len(sample["features"][0]))
    weights = sample["class_weight"].to_numpy()
    return [
        compute_bin_thresholds(values, weights, expected_weight)
        for values in feature_matrix.T
    ]


def _build_blocks(
    rows: DataFrame,
    thresholds: list[np.ndarray],
    weight: float,
    settings: "BoostingSettings",
) -> RDD:
    """Pack all rows into checkpointed blocks, with a row sample mask for every tree."""
    fields = allocate_bit_fields(thresholds)
    sample_fraction = float(settings.row_share)
    sample_exprs = [
        f"rand({settings.seed + tree_index + 1}) < {sample_fraction}D AS sampled_{tree_index}"
        for tree_index in range(settings.trees)
    ]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            feature_matrix = to_matrix(table["features"], len(fields))
            targets, weights, *sample_masks = (
                column.to_numpy() for column in table.columns[1:]
            )
            if not (
                np.isfinite(feature_matrix).all() and np.isin(targets, (0, 1)).all()
            ):
                raise ValueError("features must be finite, and targets 0 or 1")
            if not (np.isfinite(weights) & (weights >= 0)).all():
                raise ValueError("weights must be finite and not negative")
            bins = map(np.searchsorted, thresholds, feature_matrix.T)
            block = pickle.dumps(
                pack_block(fields, bins, targets, weights, sample_masks, weight)
            )
            yield pa.record_batch([pa.array([block])], ["block"])

    serialized_blocks = rows.selectExpr("*", *sample_exprs).mapInArrow(
        pack_batches, "block binary"
    )
    blocks = serialized_blocks.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.DISK_ONLY
    )
    blocks.checkpoint()
    try:
        blocks.count()
    finally:
        blocks.unpersist()
    return blocks


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _coalesce_to_cores(blocks: RDD, cores: float) -> RDD:
    """Coalesce to about one partition per core, as more would only add task startup overhead."""
    num_partitions = blocks.getNumPartitions()
    return blocks.coalesce(
        math.ceil(num_partitions / math.ceil(num_partitions / math.ceil(cores)))
    )


def _sums(blocks: RDD, *request: object) -> np.ndarray:
    """Sum the :func:`bin_sums` histograms over all blocks."""
    histograms = blocks.mapPartitions(partial(bin_sums, *request))
    merge_on_driver = blocks.getNumPartitions() <= _TASKS_MERGED_AT_ONCE
    return sum(histograms.collect()) if merge_on_driver else histograms.treeReduce(add)


def _grow_tree(
    compute_histograms: Callable[[Splits, Sequence[int]], np.ndarray],
    thresholds: list[np.ndarray],
    tree_index: int,
    settings: "BoostingSettings",
) -> tuple[list[Node], PackedTree]:
    """Grow one tree level by level, returning its nodes and its packed form.

    ``compute_histograms`` takes the current splits and node positions and returns their histograms.
    """
    # In half log-odds, the first tree is fitted to 2x the residual and later trees to 4x.
    residual_scale, step_size = (
        (4, 8 * settings.learning_rate) if tree_index else (2, 4)
    )
    feature_subsets = sample_feature_subsets(
        settings.seed + tree_index, len(thresholds), settings.feature_share
    )
    fields = allocate_bit_fields(thresholds)
    splits = {}

    def make_leaf(position: int, totals: np.ndarray) -> Node:
        weight, residual_sum = totals.tolist()
        return Node(
            tree_index,
            position,
            value=step_size * residual_sum / (weight or 1.0),
            weight=weight or 1.0,
        )

    histograms = {ROOT: compute_histograms(splits, [ROOT])[0]}
    nodes = {ROOT: make_leaf(ROOT, histograms[ROOT][:, 0].sum(axis=1))}
    frontier = [ROOT]
    while frontier:
        child_positions, smaller_children = [], []
        for position in frontier:
            is_pure = tree_index == 0 and abs(nodes[position].value) == 2
            if is_pure:
                continue
            if best_split := _find_best_split(
                histograms[position], next(feature_subsets), settings.least_leaf_weight
            ):
                feature, last_bin, gain, child_totals = best_split
                threshold, weight = (
                    float(thresholds[feature][last_bin]),
                    nodes[position].weight,
                )
                split_node = Node(
                    tree_index,
                    position,
                    feature,
                    threshold,
                    0.0,
                    weight,
                    residual_scale**2 * gain,
                )
                child_nodes = [
                    make_leaf(2 * position + side, child_totals[side])
                    for side in (0, 1)
                ]
                nodes.update(
                    (node.position, node) for node in (split_node, *child_nodes)
                )
                splits[position] = encode_split(fields[feature], last_bin)
                child_positions += [node.position for node in child_nodes]
                smaller_children.append(
                    min(child_nodes, key=lambda node: node.weight).position
                )
        frontier = [
            position
            for position in reversed(child_positions)
            if position < 2**settings.max_depth
        ]
        if frontier:
            for position, histogram in zip(
                smaller_children, compute_histograms(splits, smaller_children)
            ):
                histograms[position], histograms[position ^ 1] = (
                    histogram,
                    histograms.pop(position // 2) - histogram,
                )
    leaves = {
        position: node.value for position, node in nodes.items() if node.feature is None
    }
    return list(nodes.values()), (splits, leaves)


def _find_best_split(
    histogram: np.ndarray, features: list[int], min_leaf_weight: float
) -> tuple | None:
    """Return the feature, last left bin, gain and child totals of the best split by variance reduction.

    Ties resolve to the first split. Returns ``None`` if no valid split has a positive gain.
    """
    left = histogram[:, features].cumsum(axis=2)
    right = left[:, :, -1:] - left
    smaller_weight = np.minimum(left[0], right[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[1] / left[0] - right[1] / right[0]
        gains = left[0] * right[0] / (left[0] + right[0]) * mean_diff**2
    gains = np.where(
        (smaller_weight >= min_leaf_weight) & (smaller_weight > 0), gains, 0.0
    )
    if not gains.any():
        return None
    feature_index, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    child_totals = left[:, feature_index, last_bin], right[:, feature_index, last_bin]
    return (
        features[feature_index],
        last_bin,
        float(gains[feature_index, last_bin]),
        child_totals,
    )


register_pickle_by_value(__name__)
