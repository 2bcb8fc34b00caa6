"""Streaming early-warning jobs read delivery timestamps only where they are needed."""

from datetime import datetime

from cohortlens.operators.risk_models import CalibratedModel
from cohortlens.sources.tables import Tables
from cohortlens.streaming.early_warning import LiveEscalations
from tests.support import table


def test_batch_contains_each_delivery_timestamp_once(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(CalibratedModel, "load", lambda *args: CalibratedModel(()))
    job = LiveEscalations(
        Tables(spark, empty_dir), tmp_path / "in", tmp_path / "out", tmp_path
    )
    received_at_by_day = {1: datetime(2020, 1, 2), 99: datetime(2020, 4, 9)}
    clicks = table(
        spark,
        "student_vle",
        [
            ("M", "P", 1, 1, day, 1, received_at_by_day[day])
            for day in received_at_by_day
        ],
    )
    rows = job.changes(clicks, table(spark, "student_assessment", [])).collect()
    timestamps = [value for row in rows for value in row if isinstance(value, datetime)]
    assert sorted(timestamps) == list(received_at_by_day.values())
