"""Named queries: each takes a session and a directory of Parquet tables and returns a DataFrame.

Queries that run a job write to a scratch directory that lasts for the application's lifetime; call
the job directly to persist its output. The ``*_sql`` modules reimplement the exact queries in
DuckDB SQL, and the tests compare the two implementations.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import early_warning, engagement, live, recommendation

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
