import math
from itertools import zip_longest

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortlens.llm import top_k
from tests.llm.corpus import table


def brute_force_top_k(vectors, query_ids, k):
    def inner_product(left_id, right_id):
        return sum(
            a * b
            for a, b in zip_longest(vectors[left_id], vectors[right_id], fillvalue=0)
        )

    return [
        (query_id, rank, neighbour_id, inner_product(query_id, neighbour_id))
        for query_id in sorted(query_ids)
        for rank, neighbour_id in enumerate(
            sorted(
                set(vectors) - {query_id},
                key=lambda vec_id: (-inner_product(query_id, vec_id), vec_id),
            )[:k],
            1,
        )
    ]


@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(1, 6),
    st.sampled_from([1, 3, 99]),
)
@settings(deadline=None)
def test_pruned_search_returns_exact_top_k(seed, n_vectors, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) * 1.0 for n in (n_vectors, 7)
    )
    k = min(4, n_vectors)
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k]
    actual = top_k.SortedLists(vectors).leaders(queries, k)
    assert np.sort(actual).tolist() == np.sort(expected).tolist()


def test_scan_stops_early_when_no_unseen_vector_can_enter_top_k(monkeypatch):
    vectors = np.random.default_rng(0).integers(-3, 4, (4000, 8)) * 1.0
    vectors[[5, 77]] = 500
    sorted_lists = top_k.SortedLists(vectors)
    steps = []
    scan = sorted_lists.read()
    monkeypatch.setattr(
        sorted_lists, "read", lambda: (steps.append(1) or step for step in scan)
    )
    assert sorted(sorted_lists.leaders(np.ones((1, 8)), 2)[0]) == [5, 77]
    assert len(steps) == 1


def test_multi_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    valid_vectors = dict(enumerate(rng.normal(0, 0.2, (150, 6)).tolist()))
    valid_vectors |= dict.fromkeys(range(150, 230), valid_vectors[3]) | {
        240: [0.0] * 6,
        250: [],
        260: [0.5, -9.0],
    }
    invalid_rows = [
        (300, None),
        (310, [None] * 6),
        (320, [math.nan] * 6),
        (330, [-math.inf] * 6),
    ]
    rows = [
        (*row, "x")
        for row in [
            *valid_vectors.items(),
            (10, valid_vectors[10]),
            (None, valid_vectors[1]),
            *invalid_rows,
        ]
    ]
    vectors_df = table(
        spark, rows, "vec_id long, embedding array<double>, score string"
    )
    vectors_df = vectors_df.withColumn("vector", top_k.quantize(col("embedding")))

    actual_df = top_k.top_k_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, block_rows=20
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert sorted(actual_df.collect()) == brute_force_top_k(
        quantized, [vec_id for vec_id in valid_vectors if vec_id % 10 == 0], 5
    )


def test_handles_large_components_and_fewer_than_k_candidates(spark):
    vectors = {1: [2**31, 1], 2: [2**30, 1], 3: [2**30, 2]}
    vectors_df = table(spark, vectors.items(), "vec_id long, vector array<long>")
    actual_df = top_k.top_k_inner_products(vectors_df, vectors_df, 5)
    assert sorted(actual_df.collect()) == brute_force_top_k(vectors, vectors, 5)
