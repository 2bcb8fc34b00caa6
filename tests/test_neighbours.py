"""Nearest-neighbour search, checked against a brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import neighbours
from cohortlens.plans import recommendation as queries
from cohortlens.plans import recommendation_sql
from cohortlens.runtime.arrow import create_local_dataframe
from tests.dense_recommenders import normalize_rows
from tests.support import assert_same_rows, collect_records, run_sql

VECTOR_COLUMNS = list("uvwxyz")


def run_neighbour_search(spark, vectors):
    schema = ", ".join(
        ["id_student bigint", *[f"{column} double" for column in VECTOR_COLUMNS]]
    )
    rows = [(student, *vector) for student, vector in enumerate(vectors)]
    return collect_records(
        neighbours.find_similar_students(
            create_local_dataframe(spark, rows, schema), VECTOR_COLUMNS
        )
    )


def find_neighbours_brute_force(vectors, student_ids):
    similarities = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(similarities, -np.inf)
    top_k_indices = np.argsort(-similarities.round(9), axis=1, kind="stable")[
        :, : min(10, len(student_ids) - 1)
    ]
    return [
        {
            "id_student": student_ids[student_idx],
            "neighbour_rank": rank,
            "neighbour_id": student_ids[neighbour_idx],
            "similarity": similarities[student_idx, neighbour_idx],
        }
        for student_idx, neighbour_indices in enumerate(top_k_indices)
        for rank, neighbour_idx in enumerate(neighbour_indices, start=1)
    ]


def test_search_is_exact_across_cells_with_duplicate_and_zero_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 8)
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(2000, 6))
    duplicates = np.tile(random_vectors[0], (1000, 1))
    vectors = rng.permutation(np.vstack([random_vectors, duplicates, np.zeros((3, 6))]))
    assert_same_rows(
        run_neighbour_search(spark, vectors),
        find_neighbours_brute_force(vectors, range(len(vectors))),
    )


@pytest.mark.parametrize("students", [0, 1, 4])
def test_fewer_students_than_neighbours(spark, students):
    vectors = np.random.default_rng(1).normal(size=(students, 6))
    assert_same_rows(
        run_neighbour_search(spark, vectors),
        find_neighbours_brute_force(vectors, range(students)),
    )


def test_recommendations_weight_neighbours_passed_modules_by_similarity(spark, odd_dir):
    vectors = pd.DataFrame(run_sql(odd_dir, recommendation_sql.STUDENT_FEATURE_VECTORS))
    vectors = vectors.set_index("id_student").sort_index()
    expected_neighbours = find_neighbours_brute_force(
        vectors.values, vectors.index.tolist()
    )
    assert_same_rows(
        collect_records(queries.similar_students(spark, odd_dir)), expected_neighbours
    )

    interactions = pd.DataFrame(run_sql(odd_dir, recommendation_sql.INTERACTION_MATRIX))
    pass_matrix = interactions.pivot(
        index="id_student", columns="code_module", values="success"
    )
    expected = []
    for student, neighbour_rows in (
        pd.DataFrame(expected_neighbours)
        .query("similarity > 1e-9")
        .groupby("id_student")
    ):
        weights = neighbour_rows.similarity.values / neighbour_rows.similarity.sum()
        scores = weights @ pass_matrix.loc[neighbour_rows.neighbour_id].fillna(0)
        scores = scores[(scores > 0) & pass_matrix.loc[student].isna()]
        ranked_modules = sorted(
            scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0])
        )
        expected += [
            {
                "id_student": student,
                "rec_rank": rank,
                "code_module": module,
                "score": score,
            }
            for rank, (module, score) in zip((1, 2, 3), ranked_modules)
        ]
    assert_same_rows(
        collect_records(queries.neighbour_recommendations(spark, odd_dir)), expected
    )
