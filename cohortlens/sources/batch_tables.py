"""Partitioned Parquet tables with idempotent writes, keyed by batch ID.

Each batch is written to a new directory and committed by adding its manifest to ``_committed``.
The manifest maps each partition to its directories. Reads scan only the requested partitions, and
writes compact any affected partition that has too many directories. The cost of a batch therefore
depends on the partitions it affects, not on the length of the table's history. Concurrent writers
are not supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    pmod,
    regexp_replace,
    substring,
    upper,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from cohortlens.runtime import files

_BATCH, _PART, _SHARE = "_batch", "part", "_share"
_BUCKETS_PER_PART = 64


class AppendTable:
    """A table containing the rows of all committed batches.

    A partition is compacted when it exceeds ``max_folders`` directories; None disables compaction.
    Replaced directories are retained for ``keep_batches`` batches to protect in-flight reads.

    Each write task sorts its rows. If partitions are few and large, set ``spread_by`` to a
    high-cardinality column to distribute each partition across several tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        max_folders: int | None = 8,
        keep_batches: int = 4,
        spread_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = list(partition_by)
        self.max_folders = max_folders
        self.keep_batches = keep_batches
        self.spread_by = spread_by
        self._own_folders: set[str] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, files.list_names(self.spark, f"{self.path}/_committed")))

    def write(
        self, rows: DataFrame, batch_id: int, replace: bool = False, note: Any = None
    ) -> None:
        """Write the rows as a batch, unless it is already committed. Batch IDs must increase.

        With ``replace``, overwrite the partitions present in ``rows``.
        ``note`` is optional JSON-serializable metadata committed with the batch.
        """
        committed = self.batches()
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise ValueError(
                f"{self.path}: batch {batch_id} comes after batch {committed[-1]}"
            )
        rows = rows.withColumn(_BATCH, lit(batch_id).cast("bigint"))
        partitions = self._manifest(committed[-1])["parts"] if committed else {}
        written = self._store(rows, batch_id)
        for part, folder in written.items():
            partitions[part] = (
                [folder] if replace else [*partitions.get(part, []), folder]
            )
        schema = rows.schema.jsonValue()
        manifest = {
            "schema": schema,
            "parts": partitions,
            "touched": list(written),
            "note": note,
        }

        to_compact = [
            p
            for p in written
            if self.max_folders and len(partitions[p]) > self.max_folders
        ]
        if to_compact:
            compacted = self._store(self._current(manifest, to_compact), batch_id)
            partitions.update({part: [folder] for part, folder in compacted.items()})
        files.write_text(
            self.spark, f"{self.path}/_committed/{batch_id}", json.dumps(manifest)
        )
        self._remove_own_expired()

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions present in ``touching``.

        ``touching`` may contain a subset of the partition columns.
        """
        manifest = self._manifest(max(self.batches(), default=None))
        partitions = list(manifest["parts"])
        if touching is not None:
            indexes = [
                i
                for i, name in enumerate(self.partition_by)
                if name in touching.columns
            ]
            path_values = array(
                *(
                    _partition_path_value(touching, self.partition_by[i])
                    for i in indexes
                )
            )
            requested = {
                tuple(row[0])
                for row in touching.select(path_values).distinct().collect()
            }
            partitions = [
                p
                for p in partitions
                if tuple(p.split("_")[i] for i in indexes) in requested
            ]
        return self._current(manifest, partitions).drop(_BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch, which must be recent if the table is compacted."""
        manifest = self._manifest(batch_id)
        batch_dirs = [manifest["parts"][part][-1] for part in manifest["touched"]]
        return (
            self._scan(manifest, batch_dirs)
            .filter(F.col(_BATCH) == batch_id)
            .drop(_BATCH)
        )

    def note(self) -> Any:
        """Return the metadata committed with the latest batch, if any."""
        committed = self.batches()
        return self._manifest(committed[-1])["note"] if committed else None

    def expired_folders(self) -> list[str]:
        """List directories that no retained batch references. Do not call during a write.

        A writer deletes only the directories it created. Those left by earlier runs or interrupted
        writes require external cleanup, such as storage-level maintenance.
        """
        existing = {
            f"{name}/{part}"
            for name in files.list_names(self.spark, f"{self.path}/data")
            for part in files.list_names(self.spark, f"{self.path}/data/{name}")
            if part.startswith(f"{_PART}=")
        }
        return sorted(
            f"{self.path}/data/{folder}" for folder in existing - self._needed_folders()
        )

    def _current(self, manifest: dict, partitions: Collection[str]) -> DataFrame:
        return self._scan(
            manifest, [name for p in partitions for name in manifest["parts"][p]]
        )

    def _scan(self, manifest: dict, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _store(self, rows: DataFrame, batch_id: int) -> dict[str, str]:
        """Write the rows to a new location and return the directory of each non-empty partition."""
        batch_dir = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        part = concat_ws(
            "_",
            *(_partition_path_value(rows, col) for col in self.partition_by),
            lit("rows"),
        )
        partitioned_df = self._dealt_to_writers(rows).withColumn(_PART, part)
        partitioned_df.write.partitionBy(_PART).parquet(f"{self.path}/data/{batch_dir}")
        partition_dirs = {
            entry.removeprefix(f"{_PART}="): f"{batch_dir}/{entry}"
            for entry in files.list_names(self.spark, f"{self.path}/data/{batch_dir}")
            if entry.startswith(f"{_PART}=")
        }
        self._own_folders.update(partition_dirs.values())
        return partition_dirs

    def _dealt_to_writers(self, rows: DataFrame) -> DataFrame:
        if self.spread_by is None:
            return rows.hint("rebalance", *self.partition_by)
        salted_df = rows.withColumn(
            _SHARE, pmod(xxhash64(self.spread_by), _BUCKETS_PER_PART)
        )
        return salted_df.hint("rebalance", *self.partition_by, _SHARE).drop(_SHARE)

    def _manifest(self, batch_id: int | None) -> dict:
        if batch_id is None:
            raise FileNotFoundError(f"{self.path} has no committed batch")
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_committed/{batch_id}")
        )

    def _needed_folders(self) -> set[str]:
        manifests = map(self._manifest, self.batches()[-self.keep_batches - 1 :])
        return {
            name for m in manifests for names in m["parts"].values() for name in names
        }

    def _remove_own_expired(self) -> None:
        for folder in self._own_folders - self._needed_folders():
            fs, hadoop_path = files.locate(self.spark, f"{self.path}/data/{folder}")
            fs.delete(hadoop_path, True)
            self._own_folders.remove(folder)


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch is applied as an upsert.

    The partition columns must be part of the key. Write cost depends only on the changed rows.
    Reads avoid a shuffle while the changes since the last compaction are small enough to broadcast.
    Beyond that, only the partitions with uncompacted changes are shuffled.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], *args, **kwargs
    ):
        super().__init__(spark, path, *args, **kwargs)
        self.key = list(key)

    def write_changed(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert only new or changed rows. ``rows`` is evaluated twice."""
        if self.batches():
            stored_df = self.read(touching=rows).alias("stored")
            is_unchanged = [
                rows[name].eqNullSafe(F.col(f"stored.{name}")) for name in rows.columns
            ]
            rows = rows.join(stored_df, is_unchanged, "left_anti")
        self.write(rows, batch_id)

    def _current(self, manifest: dict, partitions: Collection[str]) -> DataFrame:
        uncompacted = [part for part in partitions if len(manifest["parts"][part]) > 1]
        if not uncompacted:
            return super()._current(manifest, partitions)
        versions_df = super()._current(manifest, uncompacted)
        delta_dirs = [
            name for part in uncompacted for name in manifest["parts"][part][1:]
        ]
        is_superseded = [
            F.col(f"newer.{name}") == F.col(f"row.{name}") for name in self.key
        ]
        is_superseded.append(F.col(f"newer.{_BATCH}") > F.col(f"row.{_BATCH}"))
        changes_df = self._scan(manifest, delta_dirs).alias("newer")
        latest_df = versions_df.alias("row").join(
            changes_df, is_superseded, "left_anti"
        )
        compacted = [part for part in partitions if len(manifest["parts"][part]) == 1]
        return (
            latest_df.union(super()._current(manifest, compacted))
            if compacted
            else latest_df
        )


def _partition_path_value(rows: DataFrame, column: str) -> Column:
    """Sanitize a partition value for a directory name. Collisions just share a partition."""
    text = coalesce(F.col(column).cast("string"), lit(""))
    if isinstance(rows.schema[column].dataType, IntegralType):
        return text
    return regexp_replace(substring(upper(text), 1, 40), "[^0-9A-Z]", "-")
