"""Base class for streaming jobs: file sources, checkpoints and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlens.runtime import files
from cohortlens.runtime.scratch import scratch_scope
from cohortlens.sources.schemas import SCHEMAS, to_ddl
from cohortlens.sources.tables import Tables


class LiveJob(ABC):
    """Streams Parquet files from ``<inbox>/<table>`` and incrementally updates a result table.

    The tables named in ``streamed`` are read from the inbox with their declared schemas, and all
    others from ``tables``. Each job needs its own ``output_dir``, which stores the results and
    the checkpoint, so a job restarted with the same directory resumes where it stopped.

    Late records are always accepted, so streaming state could never be evicted. The jobs are
    therefore stateless and merge their micro-batches into partitioned tables instead.
    """

    streamed: tuple[str, ...]

    def __init__(self, tables: Tables, inbox: str, output_dir: str):
        self.spark = tables.spark
        self.tables = tables
        self.inbox = str(inbox)
        self.output_dir = str(output_dir)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream that feeds ``process`` from one input stream per streamed table.

        Every action on a micro-batch reads all of the returned columns, so drop unused ones.
        """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. A failed batch is retried with the same rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result table."""

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Process new files every ``interval``; if unset, process the available files and stop.

        ``max_files`` limits the number of files per table in each micro-batch.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        streams = [self._stream(table, max_files) for table in self.streamed]
        return (
            self.changes(*streams)
            .writeStream.foreachBatch(process_with_cleanup)
            .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, max_files: int | None = None) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        query = self.start(max_files=max_files)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _stream(self, table: str, max_files: int | None) -> DataFrame:
        path = f"{self.inbox}/{table}"
        files.make_folder(self.spark, path)
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return (
            self.spark.readStream.schema(to_ddl(SCHEMAS[table]))
            .options(**options)
            .parquet(path)
        )
