import pytest

from cohortlens.llm.id_filter import prefilter_by_ids
from tests.llm.corpus import get_physical_plan, table


@pytest.mark.parametrize(
    "bitmaps, most_others", [(1024, 0), (10, 40), (2, 4_500), (1, 25_000)]
)
def test_no_false_negatives_at_any_filter_saturation(spark, bitmaps, most_others):
    ids_df = spark.range(-50_000, 50_000, 10).selectExpr("int(id) AS id")
    filtered_rows = prefilter_by_ids(
        spark.range(-50_000, 50_000), ids_df, "id", bitmaps
    ).collect()
    assert set(ids_df.collect()) <= set(filtered_rows)
    assert len(filtered_rows) - 10_000 <= most_others


def test_preserves_columns_without_shuffling_input(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(1, "a", None), (1, "a", None), (None, "b", "c"), (2, None, "d")]
    docs = table(spark, rows, "id long, block string, bits string")
    filtered_df = prefilter_by_ids(
        docs, table(spark, [(1,), (1,), (None,)], "id long"), "id"
    )
    assert get_physical_plan(filtered_df).count("Exchange hashpartitioning") == 1
    assert filtered_df.collect() == rows[:2]
    assert prefilter_by_ids(docs, table(spark, [], "id long"), "id").collect() == []
