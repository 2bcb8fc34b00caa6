"""Tests for schema validation, CSV parsing and export, and append and upsert tables."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from cohortlens.jobs.ingest import export_tables
from cohortlens.runtime import files
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.sources.batch_tables import AppendTable, UpsertTable
from cohortlens.sources.schemas import CORE_TABLES, SCHEMAS, SchemaError
from cohortlens.sources.tables import Tables
from tests.support import SimulatedCrash, build_arrow_table, stop


def test_csv_export_round_trips_except_for_empty_strings(odd, medium, tmp_path):
    export_tables(medium, tmp_path)
    exported = export_tables(odd, tmp_path)
    for name in CORE_TABLES:
        expected_df = odd[name].replace("", None)
        assert exported[name].dtypes == expected_df.dtypes
        assert sorted(map(repr, exported[name].collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_export_refuses_to_overwrite_input(odd):
    with pytest.raises(ValueError, match="folder that it reads"):
        export_tables(odd, f"file:{odd.folder}/", "parquet")


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = '"sum_click","date","channel","id_site","id_student","code_presentation","code_module"'
    (tmp_path / "studentVle.csv").write_text(
        f'{header}\r\n"4","-3","app","2","1","2013J","A"\r\n'
    )
    assert Tables(spark, tmp_path, "csv").clicks.collect() == [
        ("A", "2013J", 1, 2, -3, 4, None)
    ]


def test_malformed_number_fails_even_without_ansi_mode(spark, tmp_path, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    header = "code_module,code_presentation,module_presentation_length"
    (tmp_path / "courses.csv").write_text(f"{header}\nA,2013J,long\n")
    with pytest.raises(
        PySparkException, match="module_presentation_length is not int: long"
    ):
        Tables(spark, tmp_path, "csv").courses.collect()


def test_missing_column_or_type_mismatch_raises_schema_error(spark, tmp_path):
    pq.write_table(
        build_arrow_table("courses", []).drop("start_date"),
        tmp_path / "courses.parquet",
    )
    sites = build_arrow_table("vle", []).set_column(
        0, "id_site", pa.array([], pa.string())
    )
    pq.write_table(sites, tmp_path / "vle.parquet")
    with pytest.raises(SchemaError, match="missing column.*start_date"):
        Tables(spark, tmp_path).require("courses")
    with pytest.raises(SchemaError, match="id_site is string"):
        Tables(spark, tmp_path).require("vle")


def test_compatible_types_are_cast(spark, tmp_path):
    received_at = datetime(2015, 4, 4, 14, 30, 0, 1)
    clicks = build_arrow_table("student_vle", [("A", "2015B", 1, 2, 3, 4)])
    clicks = clicks.set_column(2, "id_student", pa.array([1], pa.int16()))
    clicks = clicks.set_column(
        6, "received_at", pa.array([received_at.replace(tzinfo=timezone.utc)])
    )
    pq.write_table(clicks, tmp_path / "student_vle.parquet")
    assert Tables(spark, tmp_path).clicks.collect() == [
        ("A", "2015B", 1, 2, 3, 4, received_at)
    ]


CLICK_HEADER = "code_module,code_presentation,id_student,id_site,date,sum_click"


@pytest.mark.parametrize(
    "record",
    ["A,J,1,2,3,1,250", "A,J,1,2,3", "A,J,1,2,3,", "A,J,,2,3,4", '"A\nB",J,1,2,3,4'],
    ids=["long", "cut", "cut after a comma", "no student", "two lines"],
)
def test_malformed_click_record_fails_regardless_of_selected_columns(
    spark, tmp_path, record
):
    # The records are corrupted on purpose for this test.
    (tmp_path / "studentVle.csv").write_text(
        f"{CLICK_HEADER}\nA,2013J,1,2,3,4\n{record}\n"
    )
    clicks_df = Tables(spark, tmp_path, "csv").clicks
    for action in (clicks_df.count, clicks_df.select("code_module").collect):
        with pytest.raises(
            (PySparkException, Py4JJavaError), match="MALFORMED|a record has no"
        ):
            action()


def test_csv_supports_multiline_string_fields(spark, tmp_path):
    header = ",".join(SCHEMAS["student_info"])
    (tmp_path / "studentInfo.csv").write_text(
        f'{header}\nA,2013J,1,M,"North\nx",,,,0,60,N,Pass\n'
    )
    actual_df = Tables(spark, tmp_path, "csv").enrolments.select(
        "id_student", "region", "final_result"
    )
    assert actual_df.collect() == [(1, "North\nx", "Pass")]


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    table.write(spark.range(2), 0)
    table.write(spark.range(5), 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", stop)
        table.write(spark.range(100), 1)
    assert (table.batches(), table.read().count(), len(table.expired_folders())) == (
        [0],
        2,
        1,
    )
    table.write(spark.range(3), 1)
    assert (table.batches(), table.read().count()) == ([0, 1], 5)


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_folders=2)
    expected = {}
    batches = [{1: "a", 2: "b"}, {2: None}, {}, {3: "c"}, {1: "d"}, {2: "e"}]
    for batch_id, changes in enumerate(batches):
        table.write(
            create_local_dataframe(spark, changes.items(), "key int, value string"),
            batch_id,
        )
        expected.update(changes)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(table.read_batch(batch_id).collect()) == changes
    with pytest.raises(ValueError, match="comes after"):
        table.write(table.read().withColumn("value", lit("stale")), -1)


def test_compaction_bounds_file_count_without_rewriting_other_partitions(
    spark, tmp_path
):
    def build_df(*rows):
        return create_local_dataframe(spark, rows, "cohort string, value int")

    AppendTable(spark, tmp_path, ["cohort"]).write(
        build_df(("past", 0), (None, 0), ("a/b_é", 0)), 0
    )
    table = AppendTable(spark, tmp_path, ["cohort"], max_folders=3, keep_batches=1)
    past_cohort_files = table.read(touching=build_df(("past", 9))).inputFiles()
    for batch_id in range(1, 14):
        table.write(build_df(("a/b_é", batch_id)), batch_id)
        assert len(table.read().inputFiles()) <= 2 + 3
        assert len(list(tmp_path.rglob("*.parquet"))) <= 3 + 4
    assert table.read(touching=build_df(("past", 9))).inputFiles() == past_cohort_files
    assert table.read(touching=build_df((None, 9))).collect() == [(None, 0)]
    assert sorted(row.value for row in table.read().collect()) == [0, 0, *range(14)]
    # Directories created by a previous writer are listed as expired but never deleted.
    assert [path.split("/")[-2][:2] for path in table.expired_folders()] == ["0-"]
