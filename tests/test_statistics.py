"""Tests for z-scores, quantiles, running totals and histograms, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from cohortlens.operators import joins, quantiles
from cohortlens.operators.running_totals import with_running_totals
from cohortlens.operators.scaling import cohort_zscore, quantile_scale, standardize
from cohortlens.runtime.arrow import create_local_dataframe

QUANTILE_LEVELS = {
    "least": 0.0,
    "low": 0.01,
    "median": 0.5,
    "high": 0.99,
    "greatest": 1.0,
}


def build_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_local_dataframe(spark, rows, "name string, x double")


def collect_column_by_group(df, column):
    values_by_group = {}
    for row in df.orderBy("x").collect():
        values_by_group.setdefault(row.name, []).append(row[column])
    return values_by_group


def assert_quantiles_match_numpy(spark, groups):
    actual = quantiles.exact_quantiles(
        build_grouped_df(spark, groups), ["x"], ["name"], QUANTILE_LEVELS
    ).collect()
    assert len(actual) == len(groups)
    for name, *values in actual:
        non_null_values = [value for value in groups[name] if value is not None]
        assert values == pytest.approx(
            np.quantile(non_null_values, list(QUANTILE_LEVELS.values())), rel=1e-12
        )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_VALUES, 3])
def test_cohort_zscore(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast_limit)
    groups = {
        "varied": [None, 1.0, 2.0, 3.0],
        "lone": [5.0],
        "constant": [None] + [0.1] * 99,
    }
    actual = collect_column_by_group(
        cohort_zscore(build_grouped_df(spark, groups), {"x": "z"}, ["name"]), "z"
    )
    assert actual == {
        "varied": [None, -1, 0, 1],
        "lone": [None],
        "constant": [None] + [0] * 99,
    }


def test_standardize_uses_population_stddev(spark):
    df = build_grouped_df(spark, {"all": [1.0, 3.0]}).withColumn("constant", lit(7))
    actual_df = standardize(df, {"x": "z", "constant": "flat"})
    assert sorted(actual_df.select("z", "flat").collect()) == [(-1, 0), (1, 0)]


def test_quantile_scale_clips_and_defaults_to_midpoint(spark):
    groups = {
        "spread": [None, 0.0, 1.0, 2.0, 5.0, 100.0],
        "constant": [4.0, 4.0],
        "void": [None],
    }
    scaled_df = quantile_scale(
        build_grouped_df(spark, groups), {"x": "s"}, ["name"], low=0.25, high=0.75
    )
    expected = {
        "spread": [0.5, 0, 0, 0.25, 1, 1],
        "constant": [0.5, 0.5],
        "void": [0.5],
    }
    assert collect_column_by_group(scaled_df, "s") == expected


def test_exact_quantiles_of_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "normal": rng.normal(size=5000),
        "mostly one value": [*rng.normal(size=50), *[0.25] * 5000, None],
        "packed": 1 + rng.integers(1000, size=3000) * 2.0**-52,
        "all magnitudes": rng.choice([-1, 1], 3000) * 10 ** rng.uniform(-15, 15, 3000),
        "single": [-7.0],
    }
    assert_quantiles_match_numpy(spark, groups)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-(10**6), 10**6), min_size=1), min_size=10, max_size=30
    )
)
def test_exact_quantiles_of_arbitrary_groups(spark, samples):
    groups = {
        str(group_id): [value / 8 for value in values]
        for group_id, values in enumerate(samples)
    }
    assert_quantiles_match_numpy(spark, groups)


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"hot": np.arange(2000.0), "cold": np.arange(5.0)}
    totals_df = with_running_totals(
        build_grouped_df(spark, groups), ["name"], desc("x"), ["x"]
    )
    running_totals = collect_column_by_group(totals_df, "x_so_far")
    totals = collect_column_by_group(totals_df, "x_total")
    for name, values in groups.items():
        assert running_totals[name] == values[::-1].cumsum()[::-1].tolist()
        assert set(totals[name]) == {values.sum()}
