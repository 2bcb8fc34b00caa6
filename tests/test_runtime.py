"""Tests for session defaults, shared scratch storage and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from cohortlens.runtime.session import DEFAULT_SETTINGS, apply_defaults
from tests.support import SimulatedCrash, stop


def test_defaults_do_not_override_explicit_settings(spark):
    assert apply_defaults(spark, DEFAULT_SETTINGS) == []
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    unscoped_df = materialize(spark.range(2))
    with pytest.raises(SimulatedCrash), scratch_scope(spark) as scratch_dir:
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert scratch_dir.startswith(get_checkpoint_dir(spark))
        assert all(scratch_dir in path for path in scoped_df.inputFiles())
        run_concurrently(spark, [stop])
    assert not Path(scratch_dir).exists()
    assert unscoped_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
