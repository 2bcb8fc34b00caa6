"""Streaming jobs avoid unnecessary reads, shuffles and interpreted expressions in each batch."""

import re

import pytest
from pyspark.sql.functions import col

from cohortlens.functions.bitsets import decode_bitset
from cohortlens.operators import weekly
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.sources.batch_tables import UpsertTable
from tests.support import get_final_plan, table


def test_unchanged_partitions_are_read_without_shuffle(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    upsert_table = UpsertTable(spark, tmp_path, ["week", "id"], ["week"])
    initial_rows = [(week, key, 0) for week in (-1, 1, 2) for key in (1, 2)]
    for batch_id, rows in enumerate([initial_rows, [(2, 2, 1), (3, 1, 1)]]):
        upsert_table.write(
            create_local_dataframe(spark, rows, "week int, id int, value int"), batch_id
        )
    assert sorted(upsert_table.read().collect()) == [
        *initial_rows[:-1],
        (2, 2, 1),
        (3, 1, 1),
    ]
    plan = get_final_plan(upsert_table.read())
    assert plan.index("Union") < plan.index("SortMergeJoin")
    assert re.findall(r"FileIndex\((\d+) paths", plan) == ["2", "1", "3"]
    string_week_df = create_local_dataframe(spark, [("-1",)], "week string")
    assert (
        sorted(upsert_table.read(touching=string_week_df).collect()) == initial_rows[:2]
    )


@pytest.mark.parametrize("count", [0, 1, 9, 64])
def test_decode_bitset_returns_names_in_bit_order(spark, count):
    names = ["", 'a "b"\\', "é\n", *map(str, range(61))][:count]
    words = [None, 0, 1, 0b1_0000_0110, -1, -(2**63)]
    df = create_local_dataframe(spark, [(word,) for word in words], "word bigint")
    assert dict(df.select("word", decode_bitset(col("word"), names)).collect()) == {
        word: [name for bit, name in enumerate(names) if (word or 0) >> bit & 1]
        for word in words
    }


def test_weekly_totals_decode_activity_types_without_codegen_fallback(spark):
    sites = create_local_dataframe(
        spark, [(1, "quiz"), (2, "forum")], "id_site bigint, activity_type string"
    )
    clicks = [("M", "P", 1, site, day, 1) for site, day in [(1, 0), (2, 1), (3, 7)]]
    events = weekly.clicks_by_week(table(spark, "student_vle", clicks))
    totals = weekly.aggregate_weekly_totals(events, sites).select(
        "week", "activity_types"
    )
    assert not re.search("lambdafunction|from_json", get_final_plan(totals))
    assert dict(totals.collect()) == {1: ["forum", "quiz"], 2: []}
