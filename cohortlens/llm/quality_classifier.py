"""Document quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Spark counts n-grams by class across all labelled texts to compute log-count ratios. The n-gram
indicators, scaled by these ratios, train a linear hinge-loss model by dual coordinate descent
(Hsieh et al., 2008) on a bounded sample. Platt scaling converts its margins to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, lit, xxhash64

from cohortlens.llm.buffers import (
    slice_by_size,
    lengths_to_offsets,
    split_batches,
    slice_texts,
)
from cohortlens.llm.columns import text_or_empty
from cohortlens.llm.id_filter import prefilter_by_ids
from cohortlens.llm.ngram_features import FAMILY_ORDERS, feature_count, ngram_indicators
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime.arrow import broadcast_with_code, create_local_dataframe
from cohortlens.runtime.scratch import materialize, scratch_scope

_MODEL_SCHEMA = (
    "hash_bits int, ratios array<double>, weights array<double>, intercept double"
)
# Every n-th sampled row of each class is held out from SVM training for calibration.
_CALIBRATION_STRIDE = 5
# Number of text bytes, or n-grams, that a task processes at a time.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and sample limits.

    The SVM trains on labelled rows sampled by id hash, capped at ``max_rows`` rows and
    ``max_indicators`` total n-grams. The log-count ratios use every labelled row.
    """

    hash_bits: int = 18
    smoothing: float = 1.0
    cost: float = 1.0
    max_rows: int = 20_000
    max_indicators: int = 10_000_000
    max_epochs: int = 100
    tolerance: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight per hashed n-gram; ``hash_bits`` fixes the model size."""

    hash_bits: int
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability of label 1 as ``score_col``, replacing any column of that name.

        Each score depends only on the row's full text, so no shuffle is needed. Null and empty
        texts are scored as having no features.
        """
        broadcast_model = broadcast_with_code(docs.sparkSession, self)

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            slices = slice_texts(texts, _SLICE_BYTES)
            chunks = [
                broadcast_model.value.probabilities(texts[rows]) for rows in slices
            ]
            return pa.array(np.concatenate([[], *chunks]))

        return docs.withColumn(score_col, predict_proba(text_or_empty(text_col)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, features = ngram_indicators(texts, self.hash_bits)
        values = _l2_normalize(self.ratios[features], rows, features >> self.hash_bits)
        margins = np.bincount(rows, values * self.weights[features], len(texts))
        return _sigmoid(margins + self.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet. The path must not already exist."""
        row = (self.hash_bits, self.ratios, self.weights, self.intercept)
        create_local_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a saved model."""
        return cls._of(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    @classmethod
    def _of(cls, model_df: DataFrame) -> "QualityModel":
        hash_bits, ratios, weights, intercept = (
            column[0] for column in model_df.toArrow()
        )
        arrays = ratios.values.to_numpy(), weights.values.to_numpy()
        return cls(hash_bits.as_py(), *arrays, intercept.as_py())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a model on the documents whose id has a label of 0 or 1 in ``labels``.

    Null ids, null or non-binary labels, and ids with conflicting labels are excluded. Labels are
    deduplicated but documents are not, and other columns are ignored. With fewer than two classes,
    the model predicts the smoothed positive rate for every text, or 0.5 if there are no labels.

    A Bloom filter on the labelled ids drops almost all unlabelled texts before the join's shuffle.
    """
    spark = docs.sparkSession
    size = feature_count(settings.hash_bits)
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labels = (
        labels.filter("label IN (0, 1)").groupBy("id").agg(avg("label").alias("label"))
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    with scratch_scope(spark):
        labels = materialize(labels.filter("label IN (0, 1)"))
        candidates = prefilter_by_ids(texts, labels, "id")
        # Use a shuffle hash join with the labels as the build side to avoid sorting the texts.
        labelled = join_lookup(candidates, labels.hint("shuffle_hash"), ["id"], "inner")
        sample_key = xxhash64("id", lit(settings.seed)).alias("draw")
        examples = materialize(
            labelled.select(sample_key, col("label").cast("int"), "text").mapInArrow(
                partial(_featurize_batches, hash_bits=settings.hash_bits),
                "draw long, label int, size int, features array<int>",
            )
        )
        partial_counts = examples.mapInArrow(
            partial(_count_features_by_class, size=size), "cell long, documents long"
        )
        sparse_counts = partial_counts.groupBy("cell").sum("documents").toArrow()
        counts = np.zeros(2 * size)
        counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()

        broadcast_counts = spark.sparkContext.broadcast(counts.reshape(2, size))
        fit = partial(_fit, counts=broadcast_counts, settings=settings)
        sample = _bounded_sample(examples, settings)
        if sample is None:
            return QualityModel(settings.hash_bits, np.zeros(size), np.zeros(size), 0.0)
        return QualityModel._of(sample.repartition(1).mapInArrow(fit, _MODEL_SCHEMA))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    size: int,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared norm plus ``cost`` * total hinge loss.

    Each row is a pair of feature indices and values. Each step solves exactly for one row's dual
    variable, clipped to [0, cost]. Converged rows are skipped until the rest converge (shrinking).
    """
    weights = np.zeros(size)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [1.0 + float(values @ values) for _, values in rows]
    rng = np.random.default_rng(settings.seed)
    active = np.arange(len(rows))
    for _ in range(settings.max_epochs):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active).tolist():
            (features, values), sign, dual = rows[row], signs[row], duals[row]
            gradient = sign * (weights[features] @ values + bias) - 1.0
            duals[row] = min(
                max(dual - gradient / hessian_diag[row], 0.0), settings.cost
            )
            if step := (duals[row] - dual) * sign:
                weights[features] += step * values
                bias = bias + step
                max_violation = max(max_violation, abs(gradient))
            if step or abs(gradient) < max_violation:
                next_active.append(row)
        if max_violation < settings.tolerance and len(active) == len(rows):
            break
        active = (
            np.arange(len(rows))
            if max_violation < settings.tolerance
            else np.array(next_active)
        )
    return weights, bias


def _bounded_sample(
    examples: DataFrame, settings: TrainingSettings
) -> DataFrame | None:
    """Sample the lowest-hash examples within the row and n-gram limits; return None if empty."""
    candidates = (
        examples.select("draw", "size")
        .orderBy("draw")
        .limit(settings.max_rows)
        .toArrow()
    )
    if not candidates.num_rows:
        return None
    num_rows = max(
        1, int((np.cumsum(candidates["size"]) <= settings.max_indicators).sum())
    )
    return examples.filter(
        col("draw") <= candidates["draw"][num_rows - 1].as_py()
    ).limit(num_rows)


def _fit(
    batches: Iterator[pa.RecordBatch], counts: Broadcast, settings: TrainingSettings
) -> Iterator[pa.RecordBatch]:
    smoothed = counts.value + settings.smoothing
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios = log_probs[1] - log_probs[0]
    # Use leave-one-out (LOO) ratios so each training row is treated like unseen text. Otherwise
    # its rare n-grams would leak its label.
    loo_correction = np.log(smoothed / np.maximum(smoothed - 1, settings.smoothing))
    loo_ratios = (ratios + loo_correction[0], ratios - loo_correction[1])

    examples = [
        (sample_key, label, features)
        for batch in batches
        for sample_key, label, features in zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("draw", "label", "features")
            ),
            strict=True,
        )
    ]
    examples.sort(key=lambda example: example[0])
    labels = np.array([label for _, label, _ in examples])
    rows = []
    for _, label, features in examples:
        values = _l2_normalize(
            loo_ratios[label][features], 0, features >> settings.hash_bits
        )
        rows.append((features, values.astype(np.float32)))

    rank_in_class = np.where(labels == 1, labels.cumsum(), (1 - labels).cumsum())
    is_calibration = rank_in_class % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~is_calibration)
    weights, bias = dual_coordinate_descent(
        [rows[row] for row in train_indices],
        2.0 * labels[train_indices] - 1,
        len(ratios),
        settings,
    )
    margins = np.array([weights[features] @ values + bias for features, values in rows])
    # Calibrate on all rows if the sample is too small to hold out examples of both classes.
    is_calibration = (
        is_calibration
        if len(set(labels[is_calibration])) == 2
        else np.ones(len(labels), bool)
    )
    slope, offset = _fit_sigmoid(margins[is_calibration], labels[is_calibration])
    model = (settings.hash_bits, ratios, slope * weights, slope * bias + offset)
    types = (pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64())
    columns = [
        pa.array([value], dtype) for value, dtype in zip(model, types, strict=True)
    ]
    yield pa.record_batch(columns, ["hash_bits", "ratios", "weights", "intercept"])


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and offset by Newton's method, smoothing targets by class size."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    params = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        ).sum()

    for _ in range(100 if positives and negatives else 0):
        probs = _sigmoid(design @ params)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _l2_normalize(
    values: np.ndarray, rows: np.ndarray | int, families: np.ndarray
) -> np.ndarray:
    """L2-normalise values per row and feature family so long and short texts are comparable."""
    groups = rows * len(FAMILY_ORDERS) + families
    return (
        values
        / np.maximum(np.sqrt(np.bincount(groups, values * values)), 1e-12)[groups]
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        rows, features = ngram_indicators(batch["text"], hash_bits)
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
        columns = [
            batch["draw"],
            batch["label"],
            feature_lists.value_lengths(),
            feature_lists,
        ]
        yield pa.record_batch(columns, ["draw", "label", "size", "features"])


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per class and feature, keyed by ``label * size + feature``."""
    counts = np.zeros(2 * size, np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy()
        sizes = batch["size"].to_numpy()
        for rows in slice_by_size(lengths_to_offsets(sizes), _SLICE_BYTES):
            features = batch["features"][rows].flatten().to_numpy()
            np.add.at(counts, np.repeat(labels[rows], sizes[rows]) * size + features, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "documents": counts[cells]})
