"""Test that boosting on packed rows produces the same trees as Spark ML on synthetic data."""

from dataclasses import replace
from functools import partial
from threading import Barrier
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from cohortlens.operators import boosting, packed_boosting, packed_rows
from cohortlens.operators.boosting import BoostingSettings, fit_boosted_trees
from cohortlens.operators.trees import ROOT
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize

FEATURES = ("wide", "coarse", "flag", "noise", "sparse", "constant", "zero")
SETTINGS = BoostingSettings(trees=8, max_depth=4, learning_rate=0.2, feature_share=0.7)
NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(0)
    wide, noise, sparse = rng.normal(size=(3, NUM_ROWS))
    coarse = rng.integers(-2, 3, NUM_ROWS)
    flag = rng.integers(2, size=NUM_ROWS)
    targets = rng.logistic(size=NUM_ROWS) < np.sin(3 * wide) + coarse * flag / 2
    inputs = (
        wide,
        coarse,
        flag,
        noise,
        sparse.clip(0),
        np.full(NUM_ROWS, 7.0),
        np.zeros(NUM_ROWS),
    )
    columns = {
        "code_module": ["M"] * NUM_ROWS,
        "code_presentation": ["P"] * NUM_ROWS,
        "id_student": np.arange(NUM_ROWS),
        **dict(zip(FEATURES, inputs)),
        "target": targets.astype(int),
        "class_weight": np.where(targets, 1.7, 1.0),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(autouse=True)
def small_limits(monkeypatch, configure):
    """Force multiple partitions, multiple blocks per partition and early lineage truncation."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1001"})
    monkeypatch.setattr(boosting, "_TREE_ROWS_OF_ONE_TASK", 2_000)
    monkeypatch.setattr(boosting, "_ROWS_WORTH_PACKING", NUM_ROWS - 1)
    monkeypatch.setattr(packed_boosting, "_ROWS_PER_BLOCK", 3_000)
    monkeypatch.setattr(packed_boosting, "_TREES_PER_LINEAGE", 6)


@pytest.mark.parametrize(
    "settings",
    [
        SETTINGS,
        replace(
            SETTINGS,
            trees=2,
            row_share=1,
            feature_share=1,
            min_child_weight=500,
            seed=-7,
        ),
        replace(SETTINGS, trees=2, min_child_weight=NUM_ROWS),
    ],
)
def test_packed_fit_on_large_table_matches_spark_ml(training, monkeypatch, settings):
    classifier_spy = Mock(wraps=boosting.GBTClassifier)
    monkeypatch.setattr(boosting, "GBTClassifier", classifier_spy)
    actual = fit_boosted_trees(training, FEATURES, settings).nodes
    assert not classifier_spy.called
    monkeypatch.setattr(boosting, "_ROWS_WORTH_PACKING", NUM_ROWS)
    expected = fit_boosted_trees(training, FEATURES, settings).nodes
    assert classifier_spy.called
    assert [node[:4] for node in actual] == [node[:4] for node in expected]
    stats, expected_stats = (
        np.array([node[4:] for node in nodes]) for nodes in (actual, expected)
    )
    assert stats == pytest.approx(expected_stats, abs=1e-9, rel=1e-7)


def test_fit_rejects_nan_feature(training):
    invalid_df = training.withColumn(
        "noise", expr("if(id_student = 7, double('nan'), noise)")
    )
    with pytest.raises(Exception, match="features must be finite"):
        fit_boosted_trees(invalid_df, FEATURES, SETTINGS)


def test_bin_sums_are_independent_of_row_partitioning(monkeypatch):
    monkeypatch.setattr(packed_rows, "_exempt_loaded_modules", Mock())
    rng = np.random.default_rng(0)
    bin_counts = (32, 2, 5, 1, 17)
    fields = packed_rows.allocate_bit_fields(
        [np.arange(num_bins - 1) for num_bins in bin_counts]
    )
    bins = np.array([rng.integers(num_bins, size=999) for num_bins in bin_counts])
    (targets, sampled), weights = rng.integers(2, size=(2, 999)), rng.random(999)

    def make_block(indices):
        block_data = (
            bins[:, indices],
            targets[indices],
            weights[indices],
            [sampled[indices]],
        )
        return packed_rows.pack_block(fields, *block_data, weights.sum())

    def compute_bin_sums(num_blocks):
        blocks = map(make_block, np.array_split(rng.permutation(999), num_blocks))
        splits = {ROOT: packed_rows.encode_split(fields[2], 1)}
        return next(packed_rows.bin_sums(fields, [], splits, [3], blocks))[0]

    node_weights = weights * sampled * (bins[2] > 1)
    expected = [
        [np.bincount(ids, node_weights * y, 32) for ids in bins]
        for y in (1, targets - 0.5)
    ]
    assert compute_bin_sums(1) == pytest.approx(np.array(expected), abs=1e-9)
    assert compute_bin_sums(1).tolist() == compute_bin_sums(7).tolist()


def test_concurrent_fit_produces_same_trees_with_fewer_partitions(
    spark, training, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)

    def fit(other_rows):
        with monkeypatch.context() as patch, boosting._cached_row_budget.take(
            other_rows, limit=1
        ):
            patch.setattr(
                packed_boosting, "_sums", sums_spy := Mock(wraps=packed_boosting._sums)
            )
            model = fit_boosted_trees(training, FEATURES, replace(SETTINGS, trees=2))
        return model, {
            call.args[0].getNumPartitions() for call in sums_spy.call_args_list
        }

    baseline_model, partition_counts = fit(other_rows=0)
    assert partition_counts == {4}
    assert fit(other_rows=4 * NUM_ROWS) == (baseline_model, {1})


def test_packed_fits_run_concurrently_in_budget_of_one_unpacked_fit(
    spark, training, monkeypatch
):
    all_running = Barrier(3, timeout=120)

    def wait_for_all_fits(*_):
        all_running.wait()
        return []

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(boosting, "_CACHED_ROWS_PER_CORE", NUM_ROWS)
    monkeypatch.setattr(
        boosting, "boosted_nodes", fit_mock := Mock(wraps=wait_for_all_fits)
    )
    run_concurrently(
        spark, [partial(fit_boosted_trees, training, FEATURES, SETTINGS)] * 3
    )
    assert len(fit_mock.call_args_list) == 3
