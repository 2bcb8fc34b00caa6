"""Streaming job that serves course recommendation requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from cohortlens.operators.profiles import build_student_histories
from cohortlens.operators.recommend import ContentRecommender, prepare_requests
from cohortlens.runtime.scratch import materialize
from cohortlens.sources.batch_tables import AppendTable
from cohortlens.sources.tables import Tables
from cohortlens.streaming.base import LiveJob


class LiveRecommendations(LiveJob):
    """Serves content-based recommendations exactly once per request, even with late retries.

    Requests are deduplicated against a ledger of processed requests. A retry has the same
    timestamp as the original, so only that week's ledger partition is scanned. The recommender
    and the student histories are snapshots taken when the job is created.
    """

    streamed = ("recommendation_requests",)

    def __init__(self, tables: Tables, inbox: str, output_dir: str):
        super().__init__(tables, inbox, output_dir)
        self.recommender = ContentRecommender.fit(tables.enrolments, tables.courses)
        self.histories = materialize(build_student_histories(tables.enrolments))
        self.answers = AppendTable(
            self.spark, f"{self.output_dir}/answers", ["week_of"]
        )
        self.ledger = AppendTable(
            self.spark, f"{self.output_dir}/answered_requests", ["week_of"]
        )

    def changes(self, requests: DataFrame) -> DataFrame:
        """Add the week start date as partition column ``week_of``, without dropping retries."""
        return requests.withColumn(
            "week_of", trunc(col("requested_at").cast("date"), "week")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append recommendations for new requests before recording the requests in the ledger."""
        new_requests = batch_df.dropDuplicates(["request_id"])
        if self.ledger.batches():
            new_requests = new_requests.join(
                self.ledger.read(touching=batch_df), "request_id", "left_anti"
            )
        new_requests = materialize(new_requests)
        ledger_entries = new_requests.select("request_id", "week_of")
        requests = prepare_requests(new_requests.drop("week_of"), self.histories)
        recommendations = self.recommender.recommend(requests, key="request_id")
        self.answers.write(recommendations.join(ledger_entries, "request_id"), batch_id)
        self.ledger.write(ledger_entries, batch_id)

    def result(self) -> DataFrame:
        """Return all recommendations written so far."""
        return self.answers.read().drop("week_of")
