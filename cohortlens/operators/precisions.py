"""Exact average precision for multiple models scored on the same rows.

A threshold sweep shuffles and sorts one row per case and model. To avoid that, risk scores stay in
arrays: each task range-partitions them per model, and Spark merges the partial counts by range.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide, zeroifnull

from cohortlens.domain import SEED
from cohortlens.operators.joins import join_summary
from cohortlens.runtime.arrow import register_pickle_by_value, to_matrix
from cohortlens.runtime.scratch import materialize

CASES_PER_RANGE = 250_000

# Range bounds are estimated from a sample. They affect load balancing only, never the result.
_SAMPLE_SIZE = 2_000
_RANGE_KEY = ["model_no", "range_no"]
_PARTIAL_COUNTS_SCHEMA = (
    "model_no bigint, range_no bigint, cases bigint, positives bigint, "
    "thresholds array<double>, new_cases array<bigint>, new_positives array<bigint>"
)


def compute_average_precisions(
    df: DataFrame, risks: Column, cases_per_range: int = CASES_PER_RANGE
) -> DataFrame:
    """Compute ``average_precision`` against the 0/1 ``target`` for each 1-based ``model_no``.

    ``risks`` is an array with one non-null risk score per model. The precision is null if there
    are no positives, and the result is empty if the input is empty.
    """
    partition_fn = partial(
        _partition_by_range, edges=_compute_range_bounds(df, risks, cases_per_range)
    )
    partial_counts = materialize(
        df.select("target", risks.alias("risks")).mapInArrow(
            partition_fn, _PARTIAL_COUNTS_SCHEMA
        )
    )

    count_cols = ("cases", "positives")
    model_window = Window.partitionBy("model_no")
    higher_ranges_window = model_window.orderBy(desc("range_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = partial_counts.groupBy(*_RANGE_KEY).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = range_totals.select(
        *_RANGE_KEY,
        *[
            zeroifnull(F.sum(name).over(higher_ranges_window)).alias(f"{name}_above")
            for name in count_cols
        ],
        F.sum("positives").over(model_window).alias("all_positives"),
    )
    range_groups = join_summary(partial_counts, offsets, _RANGE_KEY).groupBy(
        *_RANGE_KEY
    )
    weighted_sums = range_groups.applyInArrow(
        _sum_weighted_precision, "model_no bigint, all_positives bigint, gain double"
    )
    average_precision = try_divide(F.sum("gain"), F.max("all_positives")).alias(
        "average_precision"
    )
    return weighted_sums.groupBy(col("model_no").cast("int").alias("model_no")).agg(
        average_precision
    )


def _compute_range_bounds(
    df: DataFrame, risks: Column, cases_per_range: int
) -> np.ndarray | None:
    """Estimate each model's score bounds for equal-sized ranges; return None for a single range."""
    row_count = df.count()
    num_ranges = math.ceil(row_count / cases_per_range)
    if num_ranges <= 1:
        return None
    sample = (
        df.sample(min(1.0, _SAMPLE_SIZE / row_count), SEED).select(risks).toArrow()[0]
    )
    return np.quantile(
        to_matrix(sample, len(sample[0])), np.arange(1, num_ranges) / num_ranges, axis=0
    ).T


def _partition_by_range(
    batches: Iterator[pa.RecordBatch], edges: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Yield distinct scores with their case and positive counts, per batch, model and range."""
    for batch in batches:
        is_positive = batch["target"].to_numpy() == 1
        for model_index, risks in enumerate(
            to_matrix(batch["risks"], len(batch["risks"][0])).T
        ):
            thresholds, threshold_indices, case_counts = np.unique(
                risks, return_inverse=True, return_counts=True
            )
            positive_counts = np.bincount(
                threshold_indices[is_positive], minlength=len(thresholds)
            )
            range_ids = np.searchsorted(
                [] if edges is None else edges[model_index], thresholds
            )
            unique_range_ids, range_starts = np.unique(range_ids, return_index=True)
            offsets = np.append(range_starts, len(thresholds)).astype(np.int32)
            yield pa.record_batch(
                {
                    "model_no": np.full(len(unique_range_ids), model_index + 1),
                    "range_no": unique_range_ids,
                    "cases": np.add.reduceat(case_counts, range_starts),
                    "positives": np.add.reduceat(positive_counts, range_starts),
                    "thresholds": pa.ListArray.from_arrays(offsets, thresholds),
                    "new_cases": pa.ListArray.from_arrays(offsets, case_counts),
                    "new_positives": pa.ListArray.from_arrays(offsets, positive_counts),
                }
            )


def _sum_weighted_precision(pieces: pa.Table) -> pa.Table:
    """Sum precision over one range's thresholds, weighted by the positive count at each."""
    thresholds, case_counts, positive_counts = (
        pieces[name].combine_chunks().flatten().to_numpy()
        for name in ("thresholds", "new_cases", "new_positives")
    )
    _, threshold_indices = np.unique(-thresholds, return_inverse=True)
    case_counts = np.bincount(threshold_indices, case_counts)
    positive_counts = np.bincount(threshold_indices, positive_counts)
    predicted_positives = pieces["cases_above"][0].as_py() + case_counts.cumsum()
    true_positives = pieces["positives_above"][0].as_py() + positive_counts.cumsum()
    weighted_sum = pa.array(
        [(true_positives / predicted_positives * positive_counts).sum()]
    )
    return (
        pieces.select(["model_no", "all_positives"])
        .slice(0, 1)
        .append_column("gain", weighted_sum)
    )


register_pickle_by_value(__name__)
