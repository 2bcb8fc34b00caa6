"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col, input_file_name, when

from cohortlens import plans
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.risk_models import CalibratedModel
from cohortlens.sources.tables import Tables
from cohortlens.streaming.early_warning import LiveEarlyActivity
from tests.support import get_final_plan


def extract_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in a plan."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.fixture
def plain_session(spark):
    """Simulate a caller-provided session with no library defaults and auto-broadcast disabled."""
    session = spark.newSession()
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_join_to_aggregated_lookup_splits_skewed_partition(plain_session):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    for name, value in settings.items():
        plain_session.conf.set(name, value)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = plain_session.range(0, 60_000, numPartitions=8).withColumn(
        "key", skewed_key
    )
    counts_df = plain_session.range(60_000).groupBy(col("id").alias("key")).count()
    joined_df = join_lookup(skewed_df, counts_df, ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum("id", "count"))


def test_streaming_job_broadcasts_sites_lookup(plain_session, odd_dir, tmp_path):
    tables = Tables(plain_session, odd_dir)
    captured_plans = []
    job = LiveEarlyActivity(tables, tmp_path / "inbox", tmp_path / "output")
    job.store.totals.write = lambda df, batch: captured_plans.append(get_final_plan(df))
    job.process(job.changes(tables.clicks), 0)
    assert re.search(r"BroadcastHashJoin \[id_site", captured_plans[0])


def test_presentation_is_written_by_multiple_tasks(spark, odd, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    clicks = spark.range(4000).selectExpr(
        "'A' AS code_module",
        "'2015J' AS code_presentation",
        "id div 4 AS id_student",
        "id % 4 AS id_site",
        "1 AS date_clicked",
        "1 AS sum_click",
    )
    job = LiveEarlyActivity(odd, tmp_path / "inbox", tmp_path / "output")
    job.process(job.changes(clicks), 0)
    for state_table, expected_count in [
        (job.store.visits, 4000),
        (job.store.totals, 1000),
    ]:
        rows_per_file = (
            state_table.read()
            .select(input_file_name().alias("file"))
            .groupBy("file")
            .count()
        )
        row_counts = [count for _, count in rows_per_file.collect()]
        assert max(row_counts) < sum(row_counts) == expected_count
