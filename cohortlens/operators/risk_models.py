"""Risk models trained on past cohorts to predict failure or withdrawal."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlens.domain import ENROLMENT_KEY, SEED
from cohortlens.functions.numeric import sum_columns
from cohortlens.operators.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    node_table,
    build_training_vectors,
)
from cohortlens.operators.calibration import Sigmoid, fit_sigmoids
from cohortlens.operators.early_features import RISK_FEATURES
from cohortlens.operators.forests import VotingTree, positive_share, voting_trees
from cohortlens.operators.joins import union_by_name
from cohortlens.operators.splits import (
    ClassCounts,
    count_classes,
    with_class_weights,
    with_stratified_folds,
)
from cohortlens.operators.trees import NODE_SCHEMA, Node, TreeEnsemble
from cohortlens.runtime import files
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize
from cohortlens.sources.model_versions import ModelVersions

# Caching node IDs avoids traversing each tree from the root on every training pass of a forest.
# It costs 12 bytes per row per tree and does not affect the fitted model.
_REMEMBERED_NODES_PER_CORE = 40_000_000
_PASSES_PER_CHECKPOINT = 30


def fit_boosted(
    train_df: DataFrame,
    features: Sequence[str] = tuple(RISK_FEATURES),
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit class-weighted boosted trees. Probabilities are biased towards the at-risk class."""
    return fit_boosted_trees(
        _prepare_training_data(train_df, features), features, settings
    )


@dataclass(frozen=True)
class CalibratedModel:
    """Primary risk model: boosted trees and a sigmoid calibrator per cross-validation fold."""

    folds: tuple[tuple[TreeEnsemble, Sigmoid], ...]
    trained_on: ClassCounts = ClassCounts()

    def risk(self) -> Column:
        """Return the calibrated probability averaged across folds."""
        return sum_columns(
            calibrator.apply(trees.risk()) for trees, calibrator in self.folds
        ) / len(self.folds)

    def save(self, spark: SparkSession, folder: str, use: bool = True) -> int:
        """Save a new model version, activate it if ``use`` is true, and return its number."""
        nodes, folds = [], []
        for fold, (trees, calibrator) in enumerate(self.folds):
            nodes += [(fold, *node) for node in trees.nodes]
            folds.append({"features": trees.features, **asdict(calibrator)})

        def write_model(path: str) -> None:
            nodes_df = create_local_dataframe(spark, nodes, f"fold int, {NODE_SCHEMA}")
            nodes_df.coalesce(1).write.parquet(f"{path}/nodes")
            metadata = {"folds": folds, "trained_on": self.trained_on._asdict()}
            files.write_text(
                spark, f"{path}/model.json", json.dumps(metadata, indent=1)
            )

        return ModelVersions(spark, folder).add(write_model, use)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        features: Sequence[str] = tuple(RISK_FEATURES),
        version: int | None = None,
    ) -> "CalibratedModel":
        """Load the given or active model version, which must have been trained on ``features``."""
        path = ModelVersions(spark, folder).path(version)
        nodes_by_fold = {}
        folds = []
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        for record in spark.read.parquet(f"{path}/nodes").toArrow().to_pylist():
            nodes_by_fold.setdefault(record.pop("fold"), []).append(Node(**record))
        for fold, fold_meta in enumerate(metadata["folds"]):
            if fold_meta["features"] != list(features):
                raise ValueError(
                    f"{folder} was trained on other features: {fold_meta['features']}"
                )
            trees = TreeEnsemble(
                tuple(features), tuple(sorted(nodes_by_fold.get(fold, ())))
            )
            folds.append((trees, Sigmoid(fold_meta["slope"], fold_meta["intercept"])))
        return cls(tuple(folds), ClassCounts(**metadata["trained_on"]))


def fit_calibrated(
    train_df: DataFrame,
    features: Sequence[str] = tuple(RISK_FEATURES),
    settings: BoostingSettings = BoostingSettings(),
    folds: int = 5,
) -> CalibratedModel:
    """For each fold, fit boosted trees on the other folds and a sigmoid on the held-out rows.

    Empty folds are skipped. If the training set is empty, the model always predicts 0.5.
    """
    folds_df = materialize(
        with_stratified_folds(
            _prepare_training_data(train_df, features), folds, settings.seed
        )
    )
    fold_col = col("fold")
    fit_tasks = [
        partial(
            fit_boosted_trees, folds_df.filter(fold_col != fold), features, settings
        )
        for fold in range(folds)
    ]
    ensembles = run_concurrently(train_df.sparkSession, fit_tasks)
    held_out_df = union_by_name(
        folds_df.filter(fold_col == fold).select(
            "fold", "target", trees.risk().alias("risk")
        )
        for fold, trees in enumerate(ensembles)
    )
    calibrators = fit_sigmoids(materialize(held_out_df), "fold") or {
        0: Sigmoid(0.0, 0.0)
    }
    fold_models = tuple(
        (ensembles[fold], calibrators[fold]) for fold in sorted(calibrators)
    )
    return CalibratedModel(fold_models, count_classes(folds_df))


@dataclass(frozen=True)
class ForestModel:
    """Baseline random forest risk model. If fitted on no rows, it has no trees and predicts 0.5."""

    features: tuple[str, ...]
    trees: tuple[VotingTree, ...]

    def with_risk(self, rows: DataFrame) -> DataFrame:
        """Add ``risk``, the uncalibrated probability of failing or withdrawing."""
        if not self.trees:
            return rows.withColumn("risk", lit(0.5))
        return rows.withColumn("risk", positive_share(self.trees, self.features))


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str] = tuple(RISK_FEATURES),
    trees: int = 200,
    max_depth: int = 10,
    seed: int = SEED,
) -> ForestModel:
    """Fit a class-weighted random forest."""
    num_rows = train_df.count()
    if num_rows == 0:
        return ForestModel(tuple(features), ())
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    classifier = RandomForestClassifier(
        labelCol="target",
        weightCol="class_weight",
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        cacheNodeIds=num_rows * trees <= num_cores * _REMEMBERED_NODES_PER_CORE,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    vectors_df = build_training_vectors(
        _prepare_training_data(train_df, features), features, num_rows, trees
    )
    forest = classifier.fit(vectors_df.withMetadata("target", label_metadata))
    with node_table(train_df.sparkSession, forest) as nodes:
        return ForestModel(tuple(features), voting_trees(nodes))


def _prepare_training_data(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return class-weighted training rows. With no negatives, positives get weight 1, not 0."""
    weighted_df = with_class_weights(
        train_df.select(*ENROLMENT_KEY, *features, "target")
    )
    return weighted_df.replace(0.0, 1.0, "class_weight")
