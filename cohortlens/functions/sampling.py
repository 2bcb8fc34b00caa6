"""Deterministic pseudo-random ordering, independent of partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, md5


def sampling_hash(key: Sequence[str], seed: int) -> Column:
    """Return the MD5 hash of ``seed|key...``. Rows with the lowest hashes form a uniform sample."""
    return md5(
        concat_ws("|", lit(str(seed)), *[col(name).cast("string") for name in key])
    )
