"""Delivery job: ingest raw click and enrolment files and refresh the weekly scores."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from cohortlens.domain import ENROLMENT_KEY, ENROLMENT_WEEK_KEY
from cohortlens.jobs.ingest import ClickLoader, EnrolmentMerger
from cohortlens.jobs.refresh import ScoreStore
from cohortlens.operators import engagement, weekly
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.sources.tables import Tables


class DeliveryRefresh:
    """Maintains the click, enrolment and weekly score tables in a single ``folder``.

    Existing clicks and submissions are batch 0, and delivered click files form later batches.
    Each step records its completed batches, so a rerun or restart only processes pending ones.
    Other jobs read the ingested data through ``Tables(..., deliveries=folder)``.
    """

    def __init__(
        self,
        tables: Tables,
        folder: str,
        weights: Mapping[str, float] = engagement.DEFAULT_WEIGHTS,
    ):
        self.tables = tables
        self.loader = ClickLoader(tables.spark, folder)
        self.merger = EnrolmentMerger(tables.spark, folder)
        self.store = ScoreStore(tables.spark, folder, weights)

    def run(self, click_lines_df: DataFrame, enrolment_lines_df: DataFrame) -> None:
        """Ingest new files and rescore the weeks affected by their clicks."""
        merge_task = partial(
            self.merger.merge, enrolment_lines_df, self.tables.enrolments
        )
        run_concurrently(
            self.tables.spark, [partial(self._refresh, click_lines_df), merge_task]
        )

    def result(self) -> DataFrame:
        """Return each enrolment-week's activity, score, delivery metadata and final result."""
        totals_df = self.store.table.read().select(
            *ENROLMENT_WEEK_KEY,
            *weekly.activity_columns(),
            "loaded_rows",
            "last_delivery",
        )
        scored_df = totals_df.join(self.store.scores.read(), ENROLMENT_WEEK_KEY)
        return scored_df.join(self.merger.merged(), ENROLMENT_KEY, "left").select(
            *ENROLMENT_WEEK_KEY,
            "total_clicks",
            "active_days",
            "engagement_score",
            "loaded_rows",
            "last_delivery",
            "final_result",
        )

    def _refresh(self, click_lines_df: DataFrame) -> None:
        scored_batches = self.store.scores.batches()
        submissions_df = self.tables.submissions
        if not scored_batches:
            stored_df = self.tables.stored("student_vle")
            self._merge(
                stored_df.withColumn("file_name", lit(None).cast("string")),
                submissions_df,
                0,
            )
        self.loader.load(click_lines_df)
        for batch_id in sorted(set(self.loader.clicks.batches()) - set(scored_batches)):
            self._merge(
                self.loader.clicks.read_batch(batch_id),
                submissions_df.limit(0),
                batch_id,
            )

    def _merge(
        self, clicks_df: DataFrame, submissions_df: DataFrame, batch_id: int
    ) -> None:
        delivery_date = when(isnotnull("file_name"), col("received_at").cast("date"))
        aggs = [
            count("file_name").alias("loaded_rows"),
            F.max(delivery_date).alias("last_delivery"),
        ]
        events_df = weekly.union_weekly_events(
            clicks_df, submissions_df, self.tables.assessments
        )
        self.store.merge(events_df, self.tables.sites, batch_id, aggs)
