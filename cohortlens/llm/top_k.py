"""Exact top-k search by inner product, with no-random-access aggregation (Fagin et al., 2001).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
cogrouped in one task; neither side is broadcast. The task builds one sorted list of candidates per
dimension and scans the lists in order, maintaining lower and upper bounds on every score, until no
other candidate can enter a query's top k. Exact scores are then computed for the top k only.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from cohortlens.runtime.scratch import materialize

BLOCK_ROWS = 8192
# Number of queries batched into one scan of the sorted lists.
_QUERIES_PER_SCAN = 128
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x); return null if any is null or not finite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, candidate id and ``score`` for each query's top k candidates.

    Vectors hold integers; see :func:`quantize`. Ties go to the smaller id, and a query gets all
    candidates if there are fewer than k. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, and
    scores are clamped to the range of a long. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search_k = k + exclude_self
    # Among identical vectors only the smallest ids can qualify. Spark prunes before the shuffle.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = _prepare_vectors(candidates, id_col, vector_col).withColumn(
        "place", duplicate_rank
    )
    candidates = materialize(candidates.filter(col("place") <= search_k).drop("place"))
    queries = materialize(_prepare_vectors(queries, id_col, vector_col))
    num_query_blocks = queries.count() // block_rows + 1
    num_candidate_blocks = candidates.count() // block_rows + 1

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        df = df.withColumn(block_col, pmod(xxhash64("id"), lit(num_blocks)).cast("int"))
        df = df.withColumn(
            other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return df.groupBy("query_block", "candidate_block")

    query_groups = group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = group_by_block_pair(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_cell(left, right, search_k),
        "query_id long, id long, score long",
    )
    if exclude_self:
        matches = matches.filter("query_id != id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """A block of vectors stored as one list of (value, row) per dimension, sorted by value."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Scan the lists inwards from both ends, halving the unread range at each step.

        Both ends are needed because query components can have either sign. Yields the components
        seen so far, their mask, and each list's lower and upper bound on its unseen values.
        """
        seen_values = np.zeros_like(self.values)
        seen_mask = np.zeros(self.values.shape, bool)
        start, end = 0, len(self.values)
        while start < end:
            step = max(1, (end - start) // 4)
            for chunk in (slice(start, start + step), slice(end - step, end)):
                np.put_along_axis(
                    seen_values, self.rows[chunk], self.values[chunk], axis=0
                )
                np.put_along_axis(seen_mask, self.rows[chunk], True, axis=0)
            start, end = start + step, end - step
            yield seen_values, seen_mask, self.values[start - 1], self.values[end]

    def leaders(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top-k row indices, unordered. Ties go to the earlier row."""
        num_rows = len(self.values)
        top_rows = np.empty((len(queries), k), np.int64)
        pending = np.arange(len(queries))
        active_rows = np.arange(num_rows)
        for seen_values, seen_mask, unseen_min, unseen_max in self.read():
            lower = np.where(
                seen_mask[active_rows], seen_values[active_rows], unseen_min
            )
            upper = np.where(
                seen_mask[active_rows], seen_values[active_rows], unseen_max
            )
            # Scale the bounds so that the row index breaks ties without reordering distinct scores.
            midpoint = queries[pending] @ ((lower + upper) * num_rows).T - active_rows
            half_width = np.abs(queries[pending]) @ ((upper - lower) * num_rows).T
            kth_lower = np.partition(midpoint - half_width, -k, axis=1)[:, [-k]]
            can_qualify = midpoint + half_width >= kth_lower
            resolved = can_qualify.sum(axis=1) == k
            top_rows[pending[resolved]] = active_rows[
                np.nonzero(can_qualify[resolved])[1]
            ].reshape(-1, k)
            pending = pending[~resolved]
            active_rows = active_rows[can_qualify[~resolved].any(axis=0)]
            if not len(pending):
                break
        return top_rows


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col).cast("array<long>")
    df = df.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    valid_df = df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return pa.table(
            dict.fromkeys(["query_id", "id", "score"], np.empty(0, np.int64))
        )
    candidates, k = candidates.sort_by("id"), min(k, candidates.num_rows)
    vectors = _to_padded_matrix(
        pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
    )
    # Doubles represent integers exactly below 2^53; beyond that, fall back to Python integers.
    magnitude_bound = (
        4.0 * (np.abs(vectors.astype(float)).max() + 1) ** 2 * vectors.size
    )
    vectors = vectors.astype(float if magnitude_bound < 2**53 else object)
    query_vectors = vectors[: queries.num_rows]
    candidate_vectors = vectors[queries.num_rows :]

    sorted_lists = SortedLists(candidate_vectors)
    top_rows = []
    scores = []
    for start in range(0, len(query_vectors), _QUERIES_PER_SCAN):
        batch = query_vectors[start : start + _QUERIES_PER_SCAN]
        top_rows.append(sorted_lists.leaders(batch, k))
        scores.append((batch[:, None, :] * candidate_vectors[top_rows[-1]]).sum(axis=2))
    return pa.table(
        {
            "query_id": np.repeat(queries["id"].to_numpy(), k),
            "id": candidates["id"].to_numpy()[np.vstack(top_rows).ravel()],
            "score": np.vstack(scores)
            .ravel()
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64),
        }
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
