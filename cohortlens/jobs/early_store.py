"""Incrementally maintain each enrolment's behaviour features up to the cutoff day.

Late-arriving records are always counted, so this uses a persisted table rather than streaming
state. It is partitioned by presentation, so cohorts with no new records are not read or written.
"""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
    zeroifnull,
)

from cohortlens.domain import COURSE_KEY, CUTOFF_DAY, ENROLMENT_KEY
from cohortlens.functions import moments
from cohortlens.functions.bitsets import bitset_agg, bitset_size
from cohortlens.jobs.refresh import join_stored_totals
from cohortlens.operators import early_features
from cohortlens.operators.activity import with_activity_types
from cohortlens.operators.joins import union_by_name
from cohortlens.operators.scaling import zscore_by_moments
from cohortlens.runtime.scratch import materialize, scratch_scope
from cohortlens.sources.batch_tables import AppendTable, UpsertTable

_WRITE_LAYOUT = {"partition_by": ["code_presentation"], "spread_by": "id_student"}
_MERGE_FUNCTIONS = {
    "clicks": moments.merge_moments,
    "marks": moments.merge_moments,
    "lead_times": moments.merge_moments,
    "days": lambda old, new: old.bitwiseOR(new),
    "activity_types": array_union,
    "first_active_day_w6": least,
    "last_active_day_w6": greatest,
}


class EarlyFeatureStore:
    """Stores fixed-size aggregates and visited sites per enrolment, and moments per course."""

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = UpsertTable(
            spark, f"{folder}/early_totals", ENROLMENT_KEY, **_WRITE_LAYOUT
        )
        self.visits = AppendTable(spark, f"{folder}/visited_sites", **_WRITE_LAYOUT)
        self.peers = UpsertTable(spark, f"{folder}/course_moments", COURSE_KEY)

    def merge(self, events_df: DataFrame, sites_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a batch of early clicks, optionally unioned with submissions."""
        merged_batches = self.totals.batches()
        if batch_id in merged_batches:
            return
        with scratch_scope(events_df.sparkSession):
            totals_df = _aggregate_totals(
                events_df, self._first_visits(events_df, batch_id), sites_df
            )
            if merged_batches:
                value_cols = totals_df.drop(*ENROLMENT_KEY).columns
                joined_df = join_stored_totals(materialize(totals_df), self.totals)
                totals_df = joined_df.select(
                    *ENROLMENT_KEY, *map(_merge_column, value_cols)
                )
            self.totals.write(totals_df, batch_id)

    def update_peers(self, batch_id: int) -> None:
        """Recompute the per-course moments for the presentations in an already merged batch."""
        behaviour_df = self.behaviour(touching=self.totals.read_batch(batch_id))
        aggs = [
            moments.aggregate_moments(name).alias(name)
            for name in early_features.PEER_ZSCORES
        ]
        self.peers.write(behaviour_df.groupBy(*COURSE_KEY).agg(*aggs), batch_id)

    def behaviour(self, touching: DataFrame | None = None) -> DataFrame:
        """Derive the ``aggregate_early_behaviour`` features from the stored totals.

        If ``touching`` is given, only the presentations it contains are read.
        """
        totals_df = self.totals.read(touching)
        first_day = col("first_active_day_w6")
        last_day = col("last_active_day_w6")
        feature_exprs = {
            "active_days_w6": when(isnotnull("days"), bitset_size(col("days"))),
            "activity_diversity_w6": zeroifnull(array_size("activity_types")).cast(
                "bigint"
            ),
            "mean_daily_clicks": moments.mean(col("clicks")),
            "std_daily_clicks": zeroifnull(moments.sample_stddev(col("clicks"))),
            "active_span": last_day - first_day,
            "recency_from_w6": CUTOFF_DAY - last_day,
            "click_trend_w6": early_features.click_trend(
                {
                    week: col(f"clicks_week_{week}")
                    for week in early_features.EARLY_WEEKS
                }
            ),
        }
        if "marks" in totals_df.columns:
            feature_exprs["mean_score_w6"] = moments.mean(col("marks"))
            feature_exprs["std_score_w6"] = zeroifnull(
                moments.sample_stddev(col("marks"))
            )
            feature_exprs["mean_lead_time_w6"] = moments.mean(col("lead_times"))
        return totals_df.withColumns(feature_exprs)

    def compared_with_peers(self, enrolments_df: DataFrame) -> DataFrame:
        """Return the behaviour features for the enrolments' presentations, with z-scores.

        The z-scores are relative to all cohorts of the same module.
        """
        zscores = early_features.PEER_ZSCORES
        by_module = self.peers.read().groupBy("code_module")
        pooled_df = by_module.agg(
            *[moments.pooled_moments(name).alias(name) for name in zscores]
        )
        return zscore_by_moments(
            self.behaviour(enrolments_df), pooled_df, zscores, ["code_module"]
        )

    def _first_visits(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct enrolment-site pairs not seen in earlier batches."""
        visits_df = (
            events_df.select(*ENROLMENT_KEY, col("id_site").alias("new_site"))
            .dropna()
            .distinct()
        )
        if self.visits.batches():
            visits_df = visits_df.join(
                self.visits.read(touching=visits_df), visits_df.columns, "left_anti"
            )
        self.visits.write(visits_df, batch_id)
        return self.visits.read_batch(batch_id)


def _aggregate_totals(
    events_df: DataFrame, first_visits_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    enriched = with_activity_types(events_df, sites_df)
    aggs = [
        F.sum("sum_click").alias("total_clicks_w6"),
        moments.aggregate_moments("sum_click").alias("clicks"),
        bitset_agg(col("date_clicked")).alias("days"),
        F.min("date_clicked").alias("first_active_day_w6"),
        F.max("date_clicked").alias("last_active_day_w6"),
        enriched.type_names.alias("activity_types"),
        F.count("new_site").alias("num_sessions_w6"),
        *(
            total.alias(f"clicks_week_{n}")
            for n, total in early_features.weekly_click_totals().items()
        ),
    ]
    if "date_submitted" in events_df.columns:
        aggs += [
            *(
                count.alias(name)
                for name, count in early_features.submission_counts().items()
            ),
            moments.aggregate_moments("score").alias("marks"),
            moments.aggregate_moments("lead_time").alias("lead_times"),
        ]
    return (
        union_by_name([enriched.rows, first_visits_df])
        .groupBy(*ENROLMENT_KEY)
        .agg(*aggs)
    )


def _merge_column(name: str) -> Column:
    old, new = col("old")[name], col("new")[name]
    return coalesce(_MERGE_FUNCTIONS.get(name, operator.add)(old, new), old, new).alias(
        name
    )
