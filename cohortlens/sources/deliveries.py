"""Tables of ingested clicks and enrolments, written by the loaders and read by the jobs."""

from pyspark.sql import SparkSession

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.sources.batch_tables import AppendTable, UpsertTable


def open_clicks_table(spark: SparkSession, base_dir: str) -> AppendTable:
    """Open the ingested clicks that extend ``student_vle``. Each batch stays readable by ID."""
    return AppendTable(
        spark, f"{base_dir}/loaded_clicks", ["code_presentation"], max_folders=None
    )


def open_enrolments_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Open the table that merges ``student_info`` with ingested corrections and new enrolments."""
    return UpsertTable(
        spark, f"{base_dir}/merged_enrolments", ENROLMENT_KEY, ["code_presentation"]
    )
