"""Submit independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently and return their results in order.

    An iterative fit leaves the cluster idle between its short stages, so overlapping several
    improves utilization. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


class ResourceBudget:
    """Throttle concurrent actions that share a resource, such as executor memory."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = threading.Condition()

    @property
    def taken(self) -> int:
        """Total amount currently reserved by all actions."""
        return self._taken

    @contextmanager
    def take(self, amount: int, limit: int) -> Iterator[None]:
        """Wait until usage is below ``limit``, then reserve ``amount`` until the context exits.

        This is a soft limit: the new reservation may exceed it.
        """
        with self._returned:
            self._returned.wait_for(lambda: self._taken < limit)
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()
