"""Find each student's nearest neighbours and recommend modules those neighbours have passed.

The search is exact, but uses spatial partitioning to compare only nearby students:

1. Queries are deduplicated by unit vector (``direction``), so each is searched only once.
2. Vectors are shuffled into evenly sized cells, and each is searched within its own cell.
3. The worst local match bounds the search radius, so a query probes only the other cells
   within that radius.

Cosine similarities equal to nine decimal places are tie-broken by the smaller id, with one
exception: the search stops early once a neighbour list is full of matches with similarity 1.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from cohortlens.domain import SEED
from cohortlens.functions.numeric import TIE_DECIMALS, clip, round_half_even
from cohortlens.functions.vectors import inverse_norm
from cohortlens.operators.cells import Cells
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.profiles import STUDENT_VECTOR_COLUMNS
from cohortlens.operators.recommend import DEFAULT_LIST_SIZE
from cohortlens.runtime.arrow import from_matrix, register_pickle_by_value, to_matrix
from cohortlens.runtime.scratch import materialize

# Points per shuffled cell, and per block that a task compares in one vectorised operation.
MIN_CELL_POINTS = 250
MAX_CELL_POINTS = 100_000
BLOCK_POINTS = 256

# Cell boundaries are fitted on a sample of at most about MAX_CELLS * _SAMPLE_PER_CELL points.
MAX_CELLS = 2**16
_SAMPLE_PER_CELL = 32

# Sentinel for a missing match, lower than any cosine similarity.
_NO_MATCH = -2.0
_TIE_UNITS = 10**TIE_DECIMALS
_MATCHES = (
    "id bigint, direction array<double>, ids array<bigint>, cosines array<double>"
)


def find_similar_students(
    vectors: DataFrame,
    columns: Sequence[str] = tuple(STUDENT_VECTOR_COLUMNS),
    k: int = 10,
) -> DataFrame:
    """Return each student's ``k`` nearest other students by cosine, breaking ties by smaller id."""
    inv_norm = inverse_norm(struct(*columns), columns)
    unit_vector = array(*[col(name) * inv_norm for name in columns]).alias("direction")
    students = materialize(vectors.select(col("id_student").alias("id"), unit_vector))
    with_matches = join_lookup(
        students, _find_nearest_neighbours(students, len(columns), k + 1), ["direction"]
    )
    neighbours = F.slice(
        F.filter("matches", lambda match: match["ids"] != col("id")), 1, k
    )
    return with_matches.select(
        "id", posexplode(neighbours).alias("place", "match")
    ).select(
        col("id").alias("id_student"),
        (col("place") + 1).alias("neighbour_rank"),
        col("match.ids").alias("neighbour_id"),
        clip(col("match.cosines"), -1.0, 1.0).alias("similarity"),
    )


def recommend_from_neighbours(
    neighbours: DataFrame, histories: DataFrame, list_size: int = DEFAULT_LIST_SIZE
) -> DataFrame:
    """Rank modules not yet taken by the similarity-weighted fraction of neighbours who passed."""
    passed_modules = histories.select(col("id_student").alias("neighbour_id"), "passed")
    positive_neighbours = neighbours.filter(col("similarity") > 1 / _TIE_UNITS)
    student_window = Window.partitionBy("id_student")
    votes = (
        join_lookup(positive_neighbours, passed_modules, ["neighbour_id"])
        .withColumn(
            "vote", col("similarity") / F.sum("similarity").over(student_window)
        )
        .join(histories.select("id_student", "taken"), "id_student")
        .withColumn("code_module", explode(array_except("passed", "taken")))
    )
    score = least(F.sum("vote"), lit(1.0)).alias("score")
    rank_window = student_window.orderBy(
        round_half_even(-col("score"), TIE_DECIMALS), "code_module"
    )
    return (
        votes.groupBy("id_student", "code_module")
        .agg(score)
        .withColumn("rec_rank", row_number().over(rank_window))
        .filter(col("rec_rank") <= list_size)
        .select("id_student", "rec_rank", "code_module", "score")
    )


def _find_nearest_neighbours(
    students: DataFrame, num_dims: int, count: int
) -> DataFrame:
    """Return the top ``count`` ``matches`` among all students for each distinct unit vector.

    Ties are broken by smaller id, so only the first ``count`` copies of a vector can be matches.
    """
    duplicate_rank = row_number().over(Window.partitionBy("direction").orderBy("id"))
    points = materialize(
        students.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= count)
    )
    cells = _fit_cells(points, num_dims)

    @arrow_udf("bigint")
    def assign_cell(unit_vectors: pa.Array) -> pa.Array:
        return pa.array(cells.locate(to_matrix(unit_vectors, num_dims)))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_cell(queries, candidates, num_dims, count)

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squared_radii = _squared_radius(batch["floor"].to_numpy())
            rows, nearby_cells = cells.nearby(
                to_matrix(batch["direction"], num_dims), squared_radii
            )
            yield batch.take(rows).append_column("cell", pa.array(nearby_cells))

    indexed_points = points.select(
        "id", "direction", "copy_no", assign_cell("direction").alias("cell")
    )

    def probe_cells(queries: DataFrame) -> DataFrame:
        candidates = indexed_points.select("cell", "id", "direction").toDF(
            "home", "id", "direction"
        )
        cogrouped = queries.groupBy("cell").cogroup(candidates.groupBy("home"))
        return cogrouped.applyInArrow(search, _MATCHES)

    distinct_queries = indexed_points.filter(col("copy_no") == 1).withColumn(
        "floor", lit(_NO_MATCH)
    )
    local_matches = materialize(probe_cells(distinct_queries))
    bounded_queries = local_matches.select(
        "id", "direction", array_min("cosines").alias("floor")
    )
    probes = bounded_queries.mapInArrow(
        plan_probes, "id bigint, direction array<double>, floor double, cell bigint"
    )
    all_matches = flatten(collect_list(arrays_zip("ids", "cosines")))
    grouped_matches = local_matches.unionByName(probe_cells(probes)).groupBy(
        "direction"
    )
    return grouped_matches.agg(_top_matches(all_matches, count).alias("matches"))


def _top_matches(matches: Column, count: int) -> Column:
    def add_sort_key(match: Column) -> Column:
        return struct(
            round_half_even(-match["cosines"], TIE_DECIMALS), match.alias("match")
        )

    valid_matches = F.filter(matches, lambda match: match["cosines"] > _NO_MATCH)
    return F.slice(sort_array(transform(valid_matches, add_sort_key)), 1, count)[
        "match"
    ]


def _fit_cells(points: DataFrame, num_dims: int) -> Cells:
    num_points = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_cells = min(
        max(min(num_points / MIN_CELL_POINTS, 4 * cores), num_points / MAX_CELL_POINTS),
        MAX_CELLS,
    )
    sample_fraction = min(1.0, num_cells * _SAMPLE_PER_CELL / max(num_points, 1))
    sample = points.select("direction").sample(sample_fraction, seed=SEED).toArrow()
    return Cells.fit(to_matrix(sample["direction"], num_dims), num_cells)


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    return np.rint(cosines * _TIE_UNITS).astype(np.int64)


def _squared_radius(min_cosines: np.ndarray) -> np.ndarray:
    """Convert minimum cosine similarities to squared Euclidean search radii for unit vectors."""
    quantized = _quantize_cosines(min_cosines)
    return np.where(quantized < _TIE_UNITS, 2 - 2 * (quantized - 1) / _TIE_UNITS, 0.0)


def _search_cell(
    queries: pa.Table, candidates: pa.Table, num_dims: int, count: int
) -> pa.Table:
    """Return the top matches in one cell, dropping queries whose best cosine is below ``floor``.

    The cell is partitioned into blocks. As in the global search, each query searches its own
    block first, then the other blocks within its search radius.
    """
    query_vectors = to_matrix(queries["direction"], num_dims)
    min_cosines = queries["floor"].to_numpy()
    candidates = candidates.sort_by("id")
    points = to_matrix(candidates["direction"], num_dims)
    blocks = Cells.fit(points, len(points) / BLOCK_POINTS)
    indices_by_block = _group_rows(np.arange(len(points)), blocks.locate(points))
    match_indices = np.full((len(query_vectors), count), len(points))
    cosines = np.full((len(query_vectors), count), _NO_MATCH)

    def update_top_matches(query_rows: np.ndarray, block_ids: np.ndarray) -> None:
        for block_id, rows in _group_rows(query_rows, block_ids).items():
            members = indices_by_block.get(block_id, np.arange(0))
            merged_cosines = np.hstack(
                [
                    cosines[rows],
                    np.einsum("qd,pd->qp", query_vectors[rows], points[members]),
                ]
            )
            merged_indices = np.hstack(
                [match_indices[rows], np.tile(members, (len(rows), 1))]
            )
            sort_keys = merged_indices - _quantize_cosines(merged_cosines) * len(points)
            top_k = np.argpartition(sort_keys, count - 1, axis=1)[:, :count]
            cosines[rows] = np.take_along_axis(merged_cosines, top_k, axis=1)
            match_indices[rows] = np.take_along_axis(merged_indices, top_k, axis=1)

    update_top_matches(np.arange(len(query_vectors)), blocks.locate(query_vectors))
    update_top_matches(
        *blocks.nearby(
            query_vectors, _squared_radius(np.maximum(min_cosines, cosines.min(axis=1)))
        )
    )
    ids = np.append(candidates["id"].to_numpy(), 0)[match_indices]
    columns = [
        queries["id"],
        queries["direction"],
        from_matrix(ids),
        from_matrix(cosines),
    ]
    matches = pa.table(columns, names=["id", "direction", "ids", "cosines"])
    return matches.filter(
        pa.array(
            _quantize_cosines(cosines.max(axis=1)) >= _quantize_cosines(min_cosines)
        )
    )


def _group_rows(rows: np.ndarray, group_ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(group_ids, kind="stable")
    unique_ids, offsets = np.unique(group_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(rows[order], offsets[1:])))


register_pickle_by_value(__name__)
