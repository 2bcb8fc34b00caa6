"""Backfill a streaming job by replaying stored tables in arrival order."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlens.operators.joins import union_by_name
from cohortlens.runtime import files
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.sources.tables import write_table
from cohortlens.streaming.base import LiveJob

ARRIVAL_COLUMNS = {
    "student_vle": "received_at",
    "student_assessment": "received_at",
    "recommendation_requests": "requested_at",
}


def split_by_arrival(
    df: DataFrame, arrival_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by arrival time at each boundary. Rows on a boundary go to the later split."""
    splits = []
    for boundary in boundaries:
        boundary_ts = lit(boundary.isoformat()).cast("timestamp_ntz")
        splits.append(df.filter(col(arrival_col) < boundary_ts))
        df = df.filter(col(arrival_col) >= boundary_ts)
    return [*splits, df]


def backfill(job: LiveJob, days_back: Sequence[int] = (28, 14)) -> DataFrame:
    """Replay the history of a new job's streamed tables and return the job's result.

    Most of the history is loaded as one batch. The last weeks follow incrementally, split at each
    ``days_back`` offset from the latest record, so alerts develop as they would in a live run.
    The job restarts from its checkpoint for every batch, as it would on a nightly schedule.
    """
    if any(files.list_names(job.spark, f"{job.inbox}/{name}") for name in job.streamed):
        raise ValueError(
            f"{job.inbox} holds deliveries already; a backfill could double them"
        )
    history = job.tables.require(*job.streamed)
    arrivals = [
        df.select(ARRIVAL_COLUMNS[name]).toDF("at") for name, df in history.items()
    ]
    latest = union_by_name(arrivals).agg(F.max("at")).first()[0]
    boundaries = [latest - timedelta(days=days) for days in days_back] if latest else []
    splits = [
        split_by_arrival(df, ARRIVAL_COLUMNS[name], boundaries)
        for name, df in history.items()
    ]
    for batch_dfs in zip(*splits):
        writes = [
            partial(write_table, df, f"{job.inbox}/{name}", "parquet", "append")
            for name, df in zip(history, batch_dfs)
        ]
        run_concurrently(job.spark, writes)
        job.catch_up()
    return job.result()
