"""Pack documents into training sequences with minimal padding and no unnecessary splits.

A single packing plan covers the whole corpus. It is built from the histogram of piece lengths,
which has at most ``capacity`` rows (see :mod:`packing_plan`). The n-th piece of a given length is
assigned to the plan's n-th slot for that length, so the result is independent of input partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cohortlens.llm.buffers import to_binary_array, lengths_to_offsets, concat_ranges
from cohortlens.llm.columns import text_or_empty
from cohortlens.llm.packing_plan import Layout, plan_layouts
from cohortlens.llm.tokenizing import broadcast_tokenizer
from cohortlens.llm.workers import map_batches
from cohortlens.operators.joins import broadcast_if_small, join_lookup
from cohortlens.runtime.arrow import create_local_dataframe
from cohortlens.runtime.scratch import materialize

_MIN_BUCKET_SIZE = 64
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, offset long, copies long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack the pieces with :func:`pack_pieces`."""
    pieces = chunk_documents(docs, tokenizer_path, capacity, end_id, id_col, text_col)
    return pack_pieces(pieces, capacity, id_col)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Every piece after the first has ``capacity``
    tokens. Null or empty text yields only the end token. Duplicate rows and rows with a null id are
    processed normally, other columns are ignored, and empty input produces no pieces.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    pieces = map_batches(
        texts,
        partial(_chunk_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
        f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` must have the id, ``piece`` and a ``length`` in 1..capacity; other lengths raise an
    error. Extra columns are preserved, but existing ``sequence_id`` and ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(pieces.groupBy(length).count().collect())
    slots = list(_iter_placements(plan_layouts(histogram, capacity)))

    # Both lookup tables are bounded by the capacity: one row per length, and a few per layout.
    totals = create_local_dataframe(
        spark, histogram.items(), "length long, pieces long"
    )
    slots = broadcast_if_small(
        create_local_dataframe(spark, slots, _PLACEMENT_SCHEMA), 6 * len(slots)
    )
    keyed = pieces.select(
        struct("*").alias("row"), "length", col(id_col).alias("id"), "piece"
    )
    ranked = _rank_within_lengths(keyed.join(broadcast(totals), "length"))
    joined = join_lookup(ranked, slots, ["length"], "inner")
    return joined.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and its ``documents`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", col(id_col).alias("id"), "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.id").alias("documents"),
        col("parts.offset").alias("offsets"),
    )


def _iter_placements(plan: Mapping[Layout, int]) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range and position for each run of equal lengths in a layout."""
    next_rank, first_sequence = Counter(), 0
    for layout, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(layout):
            copies = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += copies * n_sequences
            yield length, first_rank, next_rank[length], first_sequence, offset, copies
            offset += copies * length
        first_sequence += n_sequences


def _rank_within_lengths(df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, adding a bucket offset to a per-bucket row number.

    Hash bucketing limits skew: a length with n pieces has window partitions of about sqrt(n) rows.
    """
    n_buckets = ceil(least(sqrt("pieces"), col("pieces") / _MIN_BUCKET_SIZE))
    df = df.withColumn("bucket", pmod(xxhash64("id", "piece"), n_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_sizes = df.groupBy("length", "bucket").count()
    starts = bucket_sizes.select(
        "length", "bucket", (running_total - col("count")).alias("start")
    )
    row_num = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("id", "piece")
    )
    return df.join(starts, ["length", "bucket"]).withColumn(
        "rank", col("start") + row_num - 1
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, encoded in tokenizer.value.encode(batch["text"]):
            counts = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy(), counts.cumsum(), end_id
            ).astype("<u4")
            n_pieces = counts // capacity + 1
            doc_idx = np.repeat(np.arange(len(counts)), n_pieces)
            piece = concat_ranges(np.zeros_like(counts), n_pieces)
            first_len = counts[doc_idx] % capacity + 1
            lengths = np.where(piece == 0, first_len, capacity)
            ids = to_binary_array(ids.view(np.uint8), 4 * lengths_to_offsets(lengths))
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice].take(doc_idx),
                    "piece": piece.astype(np.int32),
                    "start": first_len + piece * capacity - lengths,
                    "length": lengths,
                    "ids": ids.cast(pa.binary()),
                }
            )
