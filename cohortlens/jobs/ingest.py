"""Ingest raw CSV deliveries and export the source tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, regexp_extract, struct, when

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.operators.joins import join_lookup, union_by_name
from cohortlens.runtime import files
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize, scratch_scope
from cohortlens.sources.batch_tables import AppendTable
from cohortlens.sources.deliveries import open_clicks_table, open_enrolments_table
from cohortlens.sources.export_lines import LOADED, parse_export_lines
from cohortlens.sources.schemas import CLICK_FILE_FIELDS, CORE_TABLES, SCHEMAS, Schema
from cohortlens.sources.tables import Tables, table_path, write_table


def export_tables(tables: Tables, folder: str, file_format: str = "csv") -> Tables:
    """Export the seven source tables to ``folder`` in overwrite mode and return the copies."""
    if files.is_same_path(tables.spark, tables.folder, folder):
        raise ValueError("an export must not be written into the folder that it reads")
    write_tasks = [
        partial(
            write_table,
            df,
            table_path(folder, name, file_format),
            file_format,
            "overwrite",
        )
        for name, df in tables.require(*CORE_TABLES).items()
    ]
    run_concurrently(tables.spark, write_tasks)
    return Tables(tables.spark, folder, file_format)


def _parse_delivery_time() -> Column:
    """Parse the first date in ``file_name`` as a midnight timestamp; null if missing or invalid."""
    date_str = regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return date_str.try_cast("date").cast("timestamp_ntz")


class _FileLoader:
    """Ingests each delivered file exactly once and quarantines its invalid lines.

    New files are registered in a ledger under a batch ID before they are loaded, so a restart
    retries an incomplete batch with the same set of files.
    """

    fields: Schema
    required: Collection[str]

    def __init__(self, spark: SparkSession, folder: str, kind: str):
        self.ledger = AppendTable(spark, f"{folder}/{kind}_files", max_folders=None)
        self.quarantine = AppendTable(
            spark, f"{folder}/{kind}_quarantine", max_folders=None
        )

    def _open_batches(
        self, lines_df: DataFrame, target_table: AppendTable
    ) -> list[int]:
        """Register new files in the ledger and return the batch IDs not yet in ``target_table``."""
        batch_ids = self.ledger.batches()
        new_files_df = lines_df.select("file_name").distinct()
        if batch_ids:
            new_files_df = new_files_df.join(
                self.ledger.read(), "file_name", "left_anti"
            )
        if not batch_ids or not new_files_df.isEmpty():
            self.ledger.write(new_files_df, len(batch_ids) + 1)
        return sorted(set(self.ledger.batches()) - set(target_table.batches()))

    def _accepted(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's valid rows and quarantine invalid lines with their text and reason."""
        lines_df = join_lookup(
            lines_df, self.ledger.read_batch(batch_id), ["file_name"], "left_semi"
        )
        parsed_df = parse_export_lines(lines_df, self.fields, self.required)
        is_valid = col("status") == LOADED
        parsed_df = materialize(
            parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
        )
        invalid_df = parsed_df.filter(~is_valid).select(
            "file_name", "line_no", "status", "line_text"
        )
        self.quarantine.write(invalid_df, batch_id)
        return parsed_df.filter(is_valid).drop("status", "line_text")


class ClickLoader(_FileLoader):
    """Parses click files and appends their rows to a typed click table in ``folder``."""

    fields = required = CLICK_FILE_FIELDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "click")
        self.clicks = open_clicks_table(spark, folder)

    def load(self, lines_df: DataFrame) -> None:
        """Load the files that have not been loaded yet. Lines are not deduplicated."""
        for batch_id in self._open_batches(lines_df, self.clicks):
            with scratch_scope(lines_df.sparkSession):
                valid_df = self._accepted(lines_df, batch_id)
                self.clicks.write(
                    valid_df.withColumn("received_at", _parse_delivery_time()), batch_id
                )

    def line_statuses(self) -> DataFrame:
        """Return the status of every processed line, with parsed values for the loaded ones."""
        loaded_df = self.clicks.read().withColumn("status", lit(LOADED))
        lines_df = union_by_name([loaded_df, self.quarantine.read()])
        return lines_df.select("file_name", "line_no", "status", *self.fields)


class EnrolmentMerger(_FileLoader):
    """Upserts new and corrected records from enrolment files into a table in ``folder``."""

    fields = SCHEMAS["student_info"]
    required = ENROLMENT_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "enrolment")
        self.enrolments = open_enrolments_table(spark, folder)

    def merge(self, lines_df: DataFrame, initial_df: DataFrame) -> None:
        """Upsert the unprocessed files. The first call seeds the table from ``initial_df``.

        For each enrolment, the latest record by file name and then line number replaces the
        entire stored row. The result does not depend on the order in which files arrive.
        """
        if not self.enrolments.batches():
            null_file = lit(None).cast("string")
            null_line = lit(None).cast("bigint")
            seed_df = initial_df.withColumns(
                {"source_file": null_file, "source_line": null_line}
            )
            self.enrolments.write(seed_df, 0)
        for batch_id in self._open_batches(lines_df, self.enrolments):
            with scratch_scope(lines_df.sparkSession):
                self.enrolments.write(
                    self._winners(self._accepted(lines_df, batch_id)), batch_id
                )

    def merged(self) -> DataFrame:
        """Return the current enrolments, each with the ``source_file`` that last updated it."""
        return self.enrolments.read().drop("source_line")

    def _winners(self, valid_df: DataFrame) -> DataFrame:
        """Return each enrolment's latest valid record, if it is new or newer than the stored row."""
        renames = {"file_name": "source_file", "line_no": "source_line"}
        version = struct(*renames.values())
        row = struct(*self.fields, *renames.values())
        updates_df = valid_df.withColumnsRenamed(renames)
        latest_df = updates_df.groupBy(*ENROLMENT_KEY).agg(
            max_by(row, version).alias("row")
        )
        stored_df = self.enrolments.read().select(
            *ENROLMENT_KEY, version.alias("stored")
        )
        joined_df = latest_df.select("row.*").join(stored_df, ENROLMENT_KEY, "left")
        return joined_df.filter(isnull("stored") | (version > col("stored"))).drop(
            "stored"
        )
