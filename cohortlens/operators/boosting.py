"""Gradient-boosted trees with log loss, stored as a table of nodes.

Each tree is fitted to the residuals of all earlier trees. Small tables are fitted with Spark ML.
Large ones are aggregated as packed rows, which gives the same trees until floating-point rounding
breaks a tie between two equally good splits in Spark ML.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import ENROLMENT_KEY, SEED
from cohortlens.operators.packed_boosting import boosted_nodes
from cohortlens.operators.trees import (
    MAX_DEPTH,
    ROOT,
    Node,
    TreeEnsemble,
    feature_array,
)
from cohortlens.runtime.concurrency import ResourceBudget
from cohortlens.runtime.scratch import enable_checkpoints, scratch_scope

_TREE_ROWS_OF_ONE_TASK = 50_000
_MAX_ROWS_PER_TASK = 1_000_000
# A pass over packed rows is cheaper per row than a Spark ML pass, but has more startup overhead.
_ROWS_WORTH_PACKING = 150_000
# Maximum second derivative (Hessian) of the log loss, per unit of row weight.
_MAX_CURVATURE = 0.25
# At this many rows per core, concurrent fits already have a task on every core. Additional fits
# would only evict each other's binned rows from memory, forcing disk reads in every pass.
_CACHED_ROWS_PER_CORE = _MAX_ROWS_PER_TASK
# Number of packed rows that use about as much memory as one row binned by Spark ML.
_PACKED_ROWS_PER_ROW = 4

_cached_row_budget = ResourceBudget()


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees.

    ``min_child_weight`` is a sum of Hessians, as is usual in boosting. A row's Hessian is at most
    a quarter of its class weight, so a leaf needs a total class weight of four times this value.
    """

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    min_child_weight: float = 5.0
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_DEPTH}")

    @property
    def least_leaf_weight(self) -> float:
        """The minimum total class weight required on each side of a split."""
        return self.min_child_weight / _MAX_CURVATURE


def build_training_vectors(
    training: DataFrame, features: Sequence[str], count: int, parallel_trees: int = 1
) -> DataFrame:
    """Convert the ``count`` training rows to vectors, deterministically partitioned and sorted.

    Spark samples per partition, so this makes a seed give the same model on any cluster. Every task
    shuffles a full set of split statistics per pass, so the partition count grows sublinearly.
    """
    target_partitions = math.sqrt(count * parallel_trees / _TREE_ROWS_OF_ONE_TASK)
    num_partitions = math.ceil(max(target_partitions, count / _MAX_ROWS_PER_TASK))
    sorted_df = training.repartition(
        num_partitions, *ENROLMENT_KEY
    ).sortWithinPartitions(*ENROLMENT_KEY)
    vector = array_to_vector(feature_array(features)).alias("features")
    return sorted_df.select(vector, "target", "class_weight")


def fit_boosted_trees(
    training: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit boosted trees to the binary ``target``, weighting each enrolment by ``class_weight``.

    The first tree is the initial estimate and has full weight; the learning rate shrinks the rest.
    Large concurrent fits are queued once the cluster is at capacity.
    """
    count, total_weight = training.agg(
        F.count("*"), F.round(F.sum("class_weight"), 3)
    ).first()
    if count == 0:
        return TreeEnsemble(tuple(features), ())
    enable_checkpoints(training.sparkSession)
    # Truncate the lineage, or each of the fit's thousands of stages would carry the feature plan.
    vectors = build_training_vectors(training, features, count).checkpoint()
    cores = training.sparkSession.sparkContext.defaultParallelism
    use_packed = count > _ROWS_WORTH_PACKING
    reserved_rows = math.ceil(count / _PACKED_ROWS_PER_ROW) if use_packed else count
    with _cached_row_budget.take(reserved_rows, limit=cores * _CACHED_ROWS_PER_CORE):
        if use_packed:
            nodes = boosted_nodes(
                vectors,
                settings,
                lambda: cores * reserved_rows / _cached_row_budget.taken,
            )
        else:
            nodes = _read_saved_nodes(
                training.sparkSession,
                _build_classifier(settings, total_weight).fit(vectors),
            )
    return TreeEnsemble(tuple(features), tuple(sorted(nodes)))


def _build_classifier(settings: BoostingSettings, weight: float) -> GBTClassifier:
    min_weight_fraction = settings.least_leaf_weight / weight
    can_split = min_weight_fraction < 0.5
    return GBTClassifier(
        labelCol="target",
        weightCol="class_weight",
        maxIter=settings.trees,
        maxDepth=settings.max_depth if can_split else 0,
        stepSize=settings.learning_rate,
        minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
    )


@contextmanager
def node_table(spark: SparkSession, model: MLWritable) -> Iterator[DataFrame]:
    """Yield a tree ensemble's nodes in Spark ML's saved format, valid only inside the context."""
    with scratch_scope(spark) as scratch_dir:
        model.write().session(spark).save(f"{scratch_dir}/model")
        yield spark.read.parquet(f"{scratch_dir}/model/data").select(
            "treeID", "nodeData.*"
        )


def _read_saved_nodes(spark: SparkSession, model: GBTClassificationModel) -> list[Node]:
    """Read all nodes from the model's saved node table. Spark ML margins are half the log-odds."""
    with node_table(spark, model) as nodes_df:
        records = {
            (row["treeID"], row["id"]): row for row in nodes_df.toArrow().to_pylist()
        }
    weights = enumerate(model.treeWeights)
    return [
        node
        for tree_id, weight in weights
        for node in _iter_subtree(records, tree_id, 2 * weight)
    ]


def _iter_subtree(
    records: Mapping[tuple, dict],
    tree_id: int,
    scale: float,
    node_id: int = 0,
    position: int = ROOT,
) -> Iterator[Node]:
    record = records[tree_id, node_id]
    weight = record["impurityStats"][0]
    split = record["split"]
    if record["leftChild"] < 0:
        # A subsample of very few rows can be empty, in which case its tree contributes nothing.
        yield Node(
            tree_id, position, value=scale * record["prediction"], weight=weight or 1.0
        )
        return
    feature = split["featureIndex"]
    threshold = split["leftCategoriesOrThreshold"][0]
    yield Node(
        tree_id,
        position,
        feature,
        threshold,
        weight=weight,
        gain=record["gain"] * weight,
    )
    yield from _iter_subtree(records, tree_id, scale, record["leftChild"], 2 * position)
    yield from _iter_subtree(
        records, tree_id, scale, record["rightChild"], 2 * position + 1
    )
