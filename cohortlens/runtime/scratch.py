"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cohortlens.runtime.files import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_checkpoint_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when Python exits. The session's own settings are never changed.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cohortlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the shared checkpoint directory for Spark ML, unless the SparkContext already has one."""
    with _checkpoint_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage and return its path.

    It is deleted when the enclosing :func:`scratch_scope` ends, or otherwise on application exit.
    """
    scope_dir = _current_scope.get()
    scratch_dir = (
        f"{scope_dir or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Create a directory for all scratch data written in this context and delete it on exit.

    DataFrames materialized inside the context must not be used after it exits.
    """
    scope_dir = create_scratch_dir(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield scope_dir
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = locate(spark, scope_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so later plans do not recompute it.

    Parquet takes about a third of the space of a checkpoint, supports column pruning and
    predicate pushdown, and gives Spark accurate size statistics for join planning.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
