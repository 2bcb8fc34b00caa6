"""Recommenders and their evaluation metrics, checked against brute force and a worked example."""

import numpy as np
import pytest

from cohortlens.operators import catalog, joins, profiles, splits
from cohortlens.operators.recommend import ContentRecommender
from cohortlens.plans import recommendation as queries
from cohortlens.plans import recommendation_sql
from cohortlens.runtime.arrow import create_local_dataframe
from tests.dense_recommenders import DenseRecommenders, ndcg
from tests.support import assert_same_rows, collect_records, run_sql, table

METHODS = ("content", "collaborative")

# Per module: distinctions, passes, fails, withdrawals, total attempts, total credits, mean length.
EXAMPLE_MODULE_STATS = {
    "AAA": (44, 487, 91, 126, 41, 63160, 268.5),
    "BBB": (677, 3077, 1767, 2388, 1669, 664930, 251.0),
    "CCC": (498, 1180, 781, 1975, 235, 343580, 255.0),
    "DDD": (383, 2227, 1412, 2250, 1556, 543455, 251.0),
    "EEE": (356, 1294, 562, 722, 159, 191990, 778 / 3),
    "FFF": (670, 2978, 1711, 2403, 1573, 705140, 254.5),
    "GGG": (396, 1118, 728, 292, 87, 87320, 257.0),
}


@pytest.fixture(scope="module")
def dense(odd):
    return DenseRecommenders(odd.enrolments.toPandas(), odd.courses.toPandas())


@pytest.fixture(scope="module")
def holdout_cases(odd_dir):
    cases = []
    for row in run_sql(odd_dir, recommendation_sql.HOLDOUT_SPLIT):
        visible_modules = row["visible_modules"].split(",")
        cases.append(
            (
                row["id_student"],
                [row["hidden_module"]],
                visible_modules,
                visible_modules,
            )
        )
    return cases


def answers(dense, method, requests):
    return [
        {"request_id": request.request_id, "id_student": request.id_student, **row}
        for request in requests.distinct().fillna(3, "list_size").collect()
        for row in dense.recommend(method, *request[1:5])
    ]


def test_content_recommendations_match_worked_example(spark):
    modules = []
    for code, (
        distinctions,
        passes,
        fails,
        withdrawals,
        attempts,
        total_credits,
        length,
    ) in EXAMPLE_MODULE_STATS.items():
        num_enrolments = distinctions + passes + fails + withdrawals
        rates = [
            (distinctions + passes) / num_enrolments,
            distinctions / num_enrolments,
            withdrawals / num_enrolments,
        ]
        difficulty = "hard" if code in ("CCC", "DDD") else "medium"
        modules.append(
            (
                code,
                *rates,
                num_enrolments,
                attempts / num_enrolments,
                total_credits / num_enrolments,
                length,
                difficulty,
            )
        )
    feature_schema = ", ".join(f"{name} double" for name in profiles.MODULE_FEATURES)
    recommender = ContentRecommender(
        create_local_dataframe(
            spark, modules, f"code_module string, {feature_schema}, difficulty string"
        )
    )
    medium_modules = ["AAA", "BBB", "EEE", "FFF", "GGG"]
    cases = [
        ([], [], "unknown", {"AAA": 0.3586, "GGG": 0.3124, "EEE": 0.2390}),
        (["BBB"], [], "average", {"BBB": 1.0, "FFF": 0.6720, "DDD": 0.6371}),
        (["BBB"], ["BBB"], "average", {"FFF": 0.9334, "DDD": 0.6446, "CCC": 0.0254}),
        (
            ["BBB"],
            ["BBB"],
            "struggling",
            {"FFF": 0.9334, "GGG": -0.7661, "AAA": -0.6424},
        ),
        (
            ["AAA", "EEE"],
            ["AAA", "EEE"],
            "strong",
            {"GGG": 0.3979, "CCC": -0.469, "FFF": -0.7047},
        ),
        (["BBB"], medium_modules, "struggling", {"DDD": 0.1062, "CCC": 0.0489}),
        (["BBB"], list(EXAMPLE_MODULE_STATS), "average", {}),
    ]
    requests = create_local_dataframe(
        spark,
        [(student, 3, None, *case[:3]) for student, case in enumerate(cases)],
        "id_student bigint, list_size int, known_modules array<string>, passed array<string>, "
        "exclude_modules array<string>, ability string",
    )
    actual = sorted(recommender.recommend(requests).collect())
    for student, (*_, expected) in enumerate(cases):
        assert [row[2:4] for row in actual if row.id_student == student] == list(
            expected.items()
        )


def test_student_factors_match_pass_matrix_projection(spark, odd_dir, dense):
    loadings = dense.vectors["collaborative"]
    signs = np.sign(loadings[abs(loadings).argmax(axis=0), range(4)])
    expected = [
        {"id_student": student, "component": component, "position": position}
        for student, positions in zip(
            dense.passes.index, dense.passes.values @ (loadings * signs)
        )
        for component, position in enumerate(positions, start=1)
    ]
    assert_same_rows(collect_records(queries.student_factors(spark, odd_dir)), expected)


def test_collaborative_scores_match_pass_matrix_reconstruction(spark, odd_dir, dense):
    expected = [
        {"id_student": student, "code_module": module, "score": score}
        for student in dense.passes.index
        for module, score in zip(dense.modules, dense.scores("collaborative", student))
    ]
    assert_same_rows(
        collect_records(queries.collaborative_scores(spark, odd_dir)), expected
    )


def test_collaborative_recommendations_for_all_students(spark, odd_dir, dense):
    expected = [
        {"id_student": student, **row}
        for student in dense.passes.index
        for row in dense.recommend("collaborative", student)
    ]
    assert_same_rows(
        collect_records(queries.collaborative_recommendations(spark, odd_dir)), expected
    )


def test_collaborative_recommendations_for_logged_requests(spark, odd, dense):
    actual = queries.requested_collaborative_recommendations(spark, odd.folder)
    assert_same_rows(
        collect_records(actual), answers(dense, "collaborative", odd.requests)
    )


def test_recommendations_are_unchanged_when_catalog_exceeds_broadcast_limit(
    odd, dense, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(catalog, "SHELF_SIZE", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 100)
    actual = queries.requested_content_recommendations(odd.spark, odd.folder)
    assert_same_rows(collect_records(actual), answers(dense, "content", odd.requests))


def test_hybrid_recommendations_blend_content_and_collaborative_scores(
    spark, odd_dir, dense
):
    expected = []
    for student, passed in dense.passes[dense.passes.any(axis=1)].iterrows():
        content_scores, collaborative_scores = (
            dense.scores(method, student) for method in METHODS
        )
        blended_scores = 0.3 * content_scores + 0.7 * collaborative_scores
        candidates = np.flatnonzero(
            ~passed.values & ~(dense.hard & dense.struggling[student])
        )
        expected += [
            {
                "id_student": student,
                "rec_rank": rank,
                "code_module": dense.modules[module_idx],
                "content_score": content_scores[module_idx],
                "collaborative_score": collaborative_scores[module_idx],
                "blended_score": blended_scores[module_idx],
            }
            for rank, module_idx in zip(
                (1, 2, 3), sorted(candidates, key=lambda idx: -blended_scores[idx])
            )
        ]
    assert_same_rows(
        collect_records(queries.hybrid_recommendations(spark, odd_dir)), expected
    )


def test_holdout_ranks_per_student(spark, odd_dir, dense, holdout_cases):
    expected = []
    for method in METHODS:
        for student, relevant, *history in holdout_cases:
            ranks = dense.hit_ranks(method, student, relevant, *history)
            row = {
                "recommender": method,
                "id_student": student,
                "hidden_module": relevant[0],
            }
            expected.append(
                {**row, "hit_rank": min(ranks, default=None), "ndcg": ndcg(ranks, 1)}
            )
    assert_same_rows(
        collect_records(queries.holdout_student_ndcg(spark, odd_dir)), expected
    )


def test_holdout_metrics(spark, odd_dir, dense, holdout_cases):
    assert_same_rows(
        collect_records(queries.holdout_metrics(spark, odd_dir)),
        dense.quality(holdout_cases),
    )


def test_holdout_metrics_after_refitting(spark, odd, holdout_cases):
    enrolments = odd.enrolments.toPandas()
    holdout_by_student = {
        student: relevant[0] for student, relevant, *_ in holdout_cases
    }
    train_enrolments = enrolments[
        enrolments.id_student.map(holdout_by_student) != enrolments.code_module
    ]
    expected = DenseRecommenders(train_enrolments, odd.courses.toPandas()).quality(
        holdout_cases
    )
    assert_same_rows(
        collect_records(queries.holdout_metrics_refitted(spark, odd.folder)), expected
    )


def test_backtest_trains_only_on_historical_data(spark, odd):
    dense_train, dense_test = (
        DenseRecommenders(enrolments.toPandas(), courses.toPandas())
        for enrolments, courses in zip(
            *map(splits.temporal_split, (odd.enrolments, odd.courses))
        )
    )
    cases = [
        (student, relevant, dense_train.passed(student), None)
        for student in dense_test.passes.index
        if (
            relevant := set(dense_test.passed(student))
            - set(dense_train.passed(student))
        )
    ]
    assert_same_rows(
        collect_records(queries.next_year_backtest(spark, odd.folder)),
        dense_train.quality(cases),
    )


def test_catalog_coverage_counts_every_student(spark, odd_dir, dense):
    num_students, num_modules = dense.passes.shape
    actual = {
        row[0]: row[1:] for row in queries.catalog_coverage(spark, odd_dir).collect()
    }
    for method in METHODS:
        recommendations = [
            dense.recommend(method, student) for student in dense.passes.index
        ]
        num_recommended = len(
            {row["code_module"] for rows in recommendations for row in rows}
        )
        assert actual[method] == (
            num_students,
            num_recommended,
            num_modules,
            num_recommended / num_modules,
        )
