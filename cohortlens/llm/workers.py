"""Helpers that release unused Python worker memory around Arrow tasks.

Spark reuses its workers, and their allocators retain freed memory. Without an explicit release,
every idle worker would stay at its peak memory usage, on top of the executor's heap.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, releasing unused memory to the OS before and after each task.

    The release before a task reclaims the models of earlier jobs, which Spark drops only then.
    """

    def run_task(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run_task, schema)


def release_memory() -> None:
    """Release unused memory from Arrow's pool and from the C heap, which NumPy and Rust use."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
