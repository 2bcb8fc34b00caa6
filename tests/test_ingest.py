"""Deliveries are ingested exactly once, even if a job fails between writes."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cohortlens.jobs.delivery import DeliveryRefresh
from cohortlens.jobs.ingest import ClickLoader, EnrolmentMerger
from cohortlens.jobs.refresh import WeeklyStore
from cohortlens.plans import operations_sql
from cohortlens.sources.export_lines import parse_export_lines
from cohortlens.sources.tables import Tables
from tests.odd_rows import CLICK_LINES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_records,
    run_sql,
    stop,
    table,
)


def test_each_line_gets_first_matching_status(odd):
    parsed_df = parse_export_lines(
        odd["vle_export_lines"], ClickLoader.fields, ClickLoader.required
    )
    by_file = {}
    for row in parsed_df.drop("line_text").orderBy("line_no").collect():
        by_file.setdefault(row.file_name, []).append(row[2:])
    assert [row[0] for row in by_file["odd.csv"]] == [
        status for _, status in CLICK_LINES
    ]
    assert by_file["odd.csv"][3] == ("loaded", 'A, "b"', "2015J", 1, 2, 3, 4)
    assert by_file["odd.csv"][4] == (
        "loaded",
        " A ",
        "2015J",
        -(2**63),
        7,
        0,
        2**31 - 1,
    )
    assert by_file["twice.csv"] == [("loaded", "A", "2015J", 1, 2, 9, 4)]
    assert (
        by_file["headless.csv"]
        == by_file["misquoted.csv"]
        == [("bad_header", *[None] * 6)]
    )


def test_click_load_resumes_after_crash_with_new_files(spark, odd, tmp_path):
    lines = odd["vle_export_lines"]
    failing_loader = ClickLoader(spark, tmp_path)
    failing_loader.clicks.write = stop
    with pytest.raises(SimulatedCrash):
        failing_loader.load(lines.filter(col("file_name") <= "odd.csv"))

    loader = ClickLoader(spark, tmp_path)
    loader.load(lines)
    loader.load(lines)
    assert loader.clicks.batches() == [1, 2]
    expected = run_sql(odd.folder, operations_sql.LOAD_CLICK_FILES)
    assert_same_rows(collect_records(loader.line_statuses()), expected)


def test_enrolment_merge_handles_out_of_order_and_duplicate_files(spark, odd, tmp_path):
    lines = odd["info_export_lines"]
    for delivery_df in (lines.filter(col("file_name") == "z.csv"), lines, lines):
        merger = EnrolmentMerger(spark, tmp_path)
        merger.merge(delivery_df, odd.enrolments)
    expected = run_sql(odd.folder, operations_sql.MERGE_ENROLMENT_FILES)
    assert_same_rows(collect_records(merger.merged()), expected)
    rejected_df = merger.quarantine.read().filter(col("file_name") == "é.csv")
    assert sorted(rejected_df.drop("file_name").collect()) == [
        (2, "bad_value", "ODD1,2014J,1,,,,,,x,,,"),
        (3, "bad_value", "ODD1,2014J,,,,,,,,,,"),
    ]


def test_incremental_refresh_writes_only_affected_weeks(spark, tmp_path):
    key = ("A", "2015J", 1)
    sites = table(spark, "vle", [(1, None, None, "quiz")])
    updated_sites = table(
        spark, "vle", [(1, None, None, "quiz"), (2, None, None, "forum")]
    )
    initial_clicks = table(spark, "student_vle", [(*key, 1, 3, 5), (*key, 1, 9, 1)])
    late_clicks = table(spark, "student_vle", [(*key, 1, 3, 2), (*key, 2, 0, 1)])

    store = WeeklyStore(spark, tmp_path)
    store.merge_clicks(initial_clicks, sites, 1)
    store.merge_clicks(late_clicks, updated_sites, 2)
    WeeklyStore(spark, tmp_path).merge_clicks(late_clicks, updated_sites, 2)
    assert (store.merged_loads(), store.table.read_batch(2).count()) == ([1, 2], 1)
    assert sorted(row[3:] for row in store.activity().collect()) == [
        (1, 8, 2, 2, 3, 1, 2),
        (2, 1, 1, 1, 9, 1, 1),
    ]


def test_single_row_load_prunes_partitions_by_presentation_and_week(
    spark, odd, tmp_path
):
    store = WeeklyStore(spark, tmp_path)
    clicks = [
        ("A", code, 1, 1, day, 5) for code in ("2014J", "2015J") for day in (3, 9)
    ]
    store.merge_clicks(table(spark, "student_vle", clicks), odd.sites, 1)
    # Corrupt the other three partitions so that reading any of them fails the test.
    unaffected_files = [
        path for path in tmp_path.rglob("*.parquet") if "2015J_2_" not in str(path)
    ]
    for path in unaffected_files:
        path.write_text("not Parquet")
    store.merge_clicks(table(spark, "student_vle", clicks[-1:]), odd.sites, 2)
    assert len(unaffected_files) == 3
    assert store.table.read_batch(2).select("week", "total_clicks").collect() == [
        (2, 10)
    ]


def test_delivery_job_recovers_without_data_loss_or_duplicates(spark, odd, tmp_path):
    lines = odd["vle_export_lines"], odd["info_export_lines"]
    failing_job = DeliveryRefresh(odd, tmp_path)
    original_write = failing_job.store.scores.write
    failing_job.store.scores.write = lambda df, load_id, **kwargs: (
        stop() if load_id else original_write(df, 0, **kwargs)
    )
    with pytest.raises(SimulatedCrash):
        failing_job.run(*lines)
    for _ in range(2):
        job = DeliveryRefresh(odd, tmp_path)
        job.run(*lines)
    assert job.store.scores.batches() == [0, 1]
    expected = run_sql(odd.folder, operations_sql.DELIVERY_REFRESH_JOB)
    assert_same_rows(collect_records(job.result()), expected)

    with_deliveries = Tables(spark, odd.folder, deliveries=tmp_path)
    assert (
        with_deliveries.clicks.count()
        == odd.clicks.count() + job.loader.clicks.read().count()
    )
    assert with_deliveries.enrolments.count() > odd.enrolments.count()


def test_received_at_is_parsed_from_first_date_in_file_name(spark, tmp_path):
    received_at_by_file = {
        "a_2015-11-21_2015-12-01.csv": datetime(2015, 11, 21),
        "b_2015-02-30_2015-12-01.csv": None,
        "undated.csv": None,
    }
    csv_lines = [
        "code_module,code_presentation,id_student,id_site,date,sum_click",
        "A,2015J,1,2,3,4",
    ]
    rows = [
        (name, line_no, text)
        for name in received_at_by_file
        for line_no, text in enumerate(csv_lines, 1)
    ]
    loader = ClickLoader(spark, tmp_path)
    loader.load(table(spark, "vle_export_lines", rows))
    assert (
        dict(loader.clicks.read().select("file_name", "received_at").collect())
        == received_at_by_file
    )
