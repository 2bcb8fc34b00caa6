"""Average precision computed for multiple models at once, checked against brute force."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, getbit, lit

from cohortlens.operators import monitoring
from cohortlens.operators.precisions import compute_average_precisions
from cohortlens.operators.trees import ROOT, Node, TreeEnsemble
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.scratch import scratch_scope


def test_average_precision_is_null_without_positive_labels(spark):
    df = create_local_dataframe(
        spark, [(0, [0.2]), (0, [0.7])], "target int, risks array<double>"
    )
    assert compute_average_precisions(df, col("risks")).collect() == [(1, None)]
    assert compute_average_precisions(df.limit(0), col("risks")).isEmpty()


def test_learning_curve_does_not_materialize_a_row_per_sample_and_round(
    spark, monkeypatch
):
    def build_stump(tree_id):
        leaves = Node(tree_id, 2, value=-(0.9**tree_id)), Node(
            tree_id, 3, value=0.9**tree_id
        )
        return Node(tree_id, ROOT, feature=tree_id % 10, threshold=0.5), *leaves

    bit_features = {f"bit_{bit}": getbit("id", lit(bit)) for bit in range(10)}
    model = TreeEnsemble(
        tuple(bit_features),
        tuple(node for tree_id in range(40) for node in build_stump(tree_id)),
    )
    monkeypatch.setattr(monitoring, "fit_boosted", lambda train, settings: model)
    df = spark.range(0, 1024, numPartitions=2).withColumns(
        {**bit_features, "target": col("id") % 2}
    )
    with scratch_scope(spark) as scratch_dir:
        assert monitoring.compute_learning_curve(df, df).count() == 40
        parquet_files = Path(scratch_dir.removeprefix("file:")).rglob("*.parquet")
        assert 0 < sum(pq.read_metadata(path).num_rows for path in parquet_files) < 1024
