"""Tests for CLI commands that do not require a trained model."""

import shutil

from cohortlens import cli
from cohortlens.jobs.ingest import ClickLoader, EnrolmentMerger
from cohortlens.jobs.refresh import WeeklyStore
from cohortlens.plans import operations_sql
from cohortlens.sources.tables import Tables
from tests.support import assert_same_rows, collect_records, run_sql


def test_load_commands_write_output_tables(spark, odd, tmp_path):
    def run_command(command, *options):
        cli.main(
            [
                command,
                "--input",
                odd.folder,
                "--output",
                str(tmp_path / command),
                *options,
            ]
        )
        return tmp_path / command

    assert (
        Tables(spark, run_command("export", "--to", "parquet")).clicks.count()
        == odd.clicks.count()
    )

    n_data_lines = odd["vle_export_lines"].filter("line_no <> 1").count()
    assert (
        ClickLoader(spark, run_command("load-clicks")).line_statuses().count()
        == n_data_lines
    )
    assert (
        EnrolmentMerger(spark, run_command("merge-enrolments")).merged().count()
        > odd.enrolments.count()
    )

    refresh_dir = run_command(
        "refresh", "--clicks", f"{odd.folder}/student_vle.parquet", "--load", "7"
    )
    assert WeeklyStore(spark, refresh_dir).merged_loads() == [7]


def test_refresh_and_downstream_jobs_read_loader_output(spark, odd_dir, tmp_path):
    data_dir = str(shutil.copytree(odd_dir, tmp_path / "data"))
    for command in ("load-clicks", "merge-enrolments"):
        cli.main([command, "--input", data_dir, "--output", data_dir])

    cli.main(
        [
            "refresh",
            "--input",
            data_dir,
            "--clicks",
            data_dir,
            "--output",
            str(tmp_path / "weeks"),
        ]
    )
    columns = (
        "code_module, code_presentation, id_student, week, total_clicks, active_days"
    )
    actual_df = (
        WeeklyStore(spark, tmp_path / "weeks").activity().select(*columns.split(", "))
    )
    expected = run_sql(
        odd_dir, f"SELECT {columns} FROM ({operations_sql.DELIVERY_REFRESH_JOB})"
    )
    assert_same_rows(collect_records(actual_df), expected)

    cli.main(
        [
            "run",
            "--jobs",
            "recommendation",
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
        ]
    )
    profiles_df = spark.read.csv(
        str(tmp_path / "student_profiles"), header=True, multiLine=True
    )
    assert profiles_df.count() == len(
        run_sql(odd_dir, operations_sql.MERGE_ENROLMENT_FILES)
    )
