"""Incrementally update the stored weekly totals and scores from batch or streaming loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from cohortlens.domain import ENROLMENT_WEEK_KEY
from cohortlens.operators import engagement, weekly
from cohortlens.runtime.scratch import materialize, scratch_scope
from cohortlens.sources.batch_tables import AppendTable, UpsertTable

PRESENTATION_WEEK_KEY = ["code_presentation", "week"]


def join_stored_totals(totals_df: DataFrame, table: UpsertTable) -> DataFrame:
    """Left join incoming totals (struct ``new``) to stored rows (struct ``old``) on the table key.

    Only the affected partitions are read, and the semi-join avoids shuffling them for small batches.
    """
    matched_df = table.read(touching=totals_df).join(totals_df, table.key, "left_semi")
    old_df = matched_df.select(*table.key, struct("*").alias("old"))
    return totals_df.select(*table.key, struct("*").alias("new")).join(
        old_df, table.key, "left"
    )


class WeeklyStore:
    """Stores mergeable totals per enrolment-week, including the distinct days and activity types.

    A batch can therefore be merged without rereading earlier records, and only the affected
    enrolment-weeks are written, regardless of how late its rows arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/weekly_totals"
        self.table = UpsertTable(spark, path, ENROLMENT_WEEK_KEY, PRESENTATION_WEEK_KEY)

    def merged_loads(self) -> list[int]:
        """Return the IDs of the batches merged so far."""
        return self.table.batches()

    def merge_clicks(
        self, clicks_df: DataFrame, sites_df: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch of click records."""
        self.merge(weekly.clicks_by_week(clicks_df), sites_df, batch_id)

    def merge(
        self,
        events_df: DataFrame,
        sites_df: DataFrame,
        batch_id: int,
        extra_aggs: Sequence[Column] = (),
    ) -> None:
        """Idempotently merge a batch of weekly events. Batch IDs must be increasing."""
        merged_batches = self.merged_loads()
        if batch_id in merged_batches:
            return
        with scratch_scope(events_df.sparkSession):
            totals_df = weekly.aggregate_weekly_totals(events_df, sites_df, extra_aggs)
            if merged_batches:
                totals_df = self._add_stored(materialize(totals_df), batch_id)
            else:
                totals_df = totals_df.withColumn("first_load", lit(batch_id))
            self.table.write(totals_df.withColumn("last_load", lit(batch_id)), batch_id)

    def activity(self) -> DataFrame:
        """Return the weekly activity across all batches, with each row's first and last batch ID."""
        measures = weekly.activity_columns()
        return self.table.read().select(
            *ENROLMENT_WEEK_KEY, *measures, "first_load", "last_load"
        )

    def features(self) -> DataFrame:
        """Return the seven weekly features across all batches, which must include submissions."""
        return weekly.features_from_totals(self.table.read())

    def _add_stored(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        value_cols = totals_df.drop(*ENROLMENT_WEEK_KEY).columns
        return join_stored_totals(totals_df, self.table).select(
            *ENROLMENT_WEEK_KEY,
            *[
                weekly.merge_totals(c, col("old"), col("new")).alias(c)
                for c in value_cols
            ],
            coalesce("old.first_load", lit(batch_id)).alias("first_load"),
        )


class ScoreStore(WeeklyStore):
    """Stores weekly click and submission totals, and the engagement scores derived from them.

    A new record changes the statistics of its week across all presentations, but not of other weeks.
    Each affected week is therefore rescored from the stored totals and overwritten in one step. If
    the weights differ from those used for the stored scores, the next batch rescores every week.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: Mapping[str, float] = engagement.DEFAULT_WEIGHTS,
    ):
        super().__init__(spark, folder)
        self.weights = dict(weights)
        self.scores = AppendTable(spark, f"{folder}/engagement_scores", ["week"])

    def merge(
        self,
        events_df: DataFrame,
        sites_df: DataFrame,
        batch_id: int,
        extra_aggs: Sequence[Column] = (),
    ) -> None:
        """Merge a batch and rescore the weeks in which it updates an enrolment that has clicks."""
        super().merge(events_df, sites_df, batch_id, extra_aggs)
        if batch_id in self.scores.batches():
            return
        weeks_df = (
            self.table.read_batch(batch_id)
            .dropna(subset="last_active_day")
            .select("week")
        )
        totals_df = self.table.read(
            weeks_df if self.scores.note() == self.weights else None
        )
        with scratch_scope(events_df.sparkSession):
            adjusted_df = engagement.adjust_for_cohort(
                weekly.features_from_totals(totals_df)
            )
            scores_df = engagement.compute_engagement_scores(adjusted_df, self.weights)
            output_df = scores_df.select(*ENROLMENT_WEEK_KEY, "engagement_score")
            self.scores.write(output_df, batch_id, replace=True, note=self.weights)
