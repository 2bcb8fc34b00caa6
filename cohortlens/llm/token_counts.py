"""Incrementally maintain token totals by source, language and tokenizer version.

All metrics are additive and updated with signed deltas: an insert adds a document's counts, a
delete subtracts them, and an update does both. The cost of a batch therefore scales with its
changes, and the corpus is never recounted.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, grouping, lit, when, zeroifnull

from cohortlens.llm.columns import text_or_empty
from cohortlens.llm.tokenizing import broadcast_tokenizer
from cohortlens.llm.workers import map_batches
from cohortlens.runtime import files
from cohortlens.runtime.arrow import create_local_dataframe

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_GROUP_SCHEMA = ", ".join(f"{name} string" for name in GROUP_COLUMNS)
_TOTALS_SCHEMA = ", ".join(
    [_GROUP_SCHEMA, *(f"{name} long" for name in METRIC_COLUMNS)]
)


def count_tokens(
    docs: DataFrame,
    tokenizers: Mapping[str, str],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return id, ``source``, ``lang``, ``n_tokens`` and ``n_bytes`` per document and ``tokenizer``.

    ``tokenizers`` maps version names to JSON file paths. Null and empty texts have zero tokens.
    Duplicate rows and rows with a null id are all counted. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).alias("id"),
        col("source").cast("string"),
        col("lang").cast("string"),
        text_or_empty(text_col).alias("text"),
    )
    broadcasts = {
        name: broadcast_tokenizer(docs.sparkSession, path)
        for name, path in tokenizers.items()
    }
    counts = map_batches(
        texts,
        partial(_count_batches, tokenizers=broadcasts),
        f"id {texts.dtypes[0][1]}, {_GROUP_SCHEMA}, n_tokens long, n_bytes long",
    )
    return counts.withColumnRenamed("id", id_col)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the counts of inserted documents."""
    return counts.withColumn("sign", lit(1))


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for documents previously inserted with these counts."""
    return counts.withColumn("sign", lit(-1))


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that update documents' counts or move them to another group."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenTotals:
    """A versioned table of token totals that applies each batch of deltas exactly once.

    A commit writes the new totals to a new directory, then creates an empty commit marker whose
    name identifies the directory and the batch. If it fails before creating the marker, the
    previous version remains current. Batches that already have a marker are skipped. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [marker.split("_", 2)[2] for marker in self._markers()]

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch of signed counts idempotently. Return False if it was already committed.

        Null is a valid grouping key, and null counts are treated as 0. An empty batch is recorded
        without changing the totals. Raises ``ValueError`` if the batch would subtract more from a
        group than it contains.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(
                f"a batch is named by letters, digits, _, . and -, not {batch_id!r}"
            )
        committed = self.batches()
        if batch_id in committed:
            return False
        deltas = changes.select(
            *GROUP_COLUMNS,
            col("sign").cast("long").alias("n_documents"),
            *(
                (col("sign") * zeroifnull(name)).alias(name)
                for name in METRIC_COLUMNS[1:]
            ),
        )
        new_totals = (
            self.totals().unionByName(deltas).groupBy(*GROUP_COLUMNS).agg(*_sums())
        )
        version = f"{len(committed):012d}_{uuid.uuid4().hex}_{batch_id}"
        nonzero_totals = new_totals.filter(
            " OR ".join(f"{name} != 0" for name in METRIC_COLUMNS)
        )
        nonzero_totals.write.parquet(f"{self.path}/versions/{version}")
        invalid_groups = self._read(version).filter(
            "n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0"
        )
        if n_invalid := invalid_groups.count():
            raise ValueError(
                f"batch {batch_id} deletes what was never inserted, in {n_invalid} group(s)"
            )
        files.touch(self.spark, f"{self.path}/_committed/{version}")
        return True

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the latest totals per non-empty group, or the snapshot after batch ``as_of``."""
        markers = self._markers()
        if as_of is not None:
            return self._read(markers[self.batches().index(as_of)])
        return (
            self._read(markers[-1])
            if markers
            else create_local_dataframe(self.spark, [], _TOTALS_SCHEMA)
        )

    def rollup(self) -> DataFrame:
        """Return totals and per-tokenizer subtotals; ``level`` lists a row's grouping columns."""
        dimensions = [["source", "lang"], ["source"], ["lang"], []]
        grouped = self.totals().groupingSets(
            [[*cols, "tokenizer"] for cols in dimensions], *GROUP_COLUMNS
        )
        level = concat_ws(
            "+", *(when(grouping(name) == 0, name) for name in GROUP_COLUMNS)
        )
        return grouped.agg(level.alias("level"), *_sums())

    def _markers(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/_committed")

    def _read(self, version: str) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.path}/versions/{version}"
        )


def _sums() -> list:
    return [F.sum(name).alias(name) for name in METRIC_COLUMNS]


def _count_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: Mapping[str, Broadcast]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for version, tokenizer in tokenizers.items():
            for row_slice, token_ids in tokenizer.value.encode(batch["text"]):
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][row_slice]
                            for name in ("id", "source", "lang")
                        },
                        "tokenizer": pa.repeat(version, len(token_ids)),
                        "n_tokens": token_ids.value_lengths(),
                        "n_bytes": pc.binary_length(batch["text"][row_slice]).cast(
                            pa.int64()
                        ),
                    }
                )
