"""End-to-end tests of the batch jobs at full settings, from the CLI to the output files."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortlens import cli
from cohortlens.domain import ENROLMENT_KEY
from cohortlens.operators.engagement import SCALED_COLUMNS
from cohortlens.operators.weekly import WEEKLY_FEATURES
from cohortlens.plans import (
    early_warning_sql,
)
from cohortlens.runtime.scratch import get_checkpoint_dir
from tests.support import assert_same_rows, collect_records, run_sql, stop


def read_output(output_dir):
    parts = [pd.read_csv(part) for part in sorted(output_dir.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def to_records(pdf):
    return pdf.astype(object).where(pdf.notna(), None).to_dict("records")


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


def resample_scores(scores):
    """Resample each enrolment's scores to ten evenly spaced points by linear interpolation."""
    series = (
        scores.sort_values("week").groupby(ENROLMENT_KEY).engagement_score.agg(list)
    )
    return series.map(
        lambda s: np.interp(np.linspace(0, len(s) - 1, 10), range(len(s)), s)
    )


def test_single_job_runs_in_isolation_and_cleans_up_scratch_data(
    spark, odd_dir, tmp_path
):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    cli.main(
        [
            "run",
            "--jobs",
            "recommendation",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert not (tmp_path / "weekly_scores").exists()
    quality = read_output(tmp_path / "reports/recommender_quality")
    assert sorted(quality.recommender) == ["collaborative", "content"]
    assert quality.mean_ndcg.between(quality.hit_rate / 2, quality.hit_rate).all()


def test_named_query_is_written_as_csv(odd_dir, tmp_path):
    output_dir = tmp_path / "result"
    cli.main(
        [
            "query",
            "temporal_split_summary",
            "--input",
            odd_dir,
            "--output",
            str(output_dir),
        ]
    )
    expected = run_sql(odd_dir, early_warning_sql.TEMPORAL_SPLIT_SUMMARY)
    assert_same_rows(to_records(read_output(output_dir)), expected)
