"""Tests for learned engagement weights, sketches, trajectories and archetypes."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import engagement
from cohortlens.operators.weekly import WEEKLY_FEATURES
from cohortlens.plans import engagement as queries
from cohortlens.plans import engagement_sql
from cohortlens.runtime.arrow import create_local_dataframe
from tests.support import fit_logistic_newton, run_sql, table


def compute_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_min_inertia(points, k):
    """Return the lowest k-means inertia over random restarts of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(15):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(40):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        inertias.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def test_weights_match_l2_regularised_optimum(spark, odd_dir):
    training_pdf = pd.DataFrame(
        run_sql(odd_dir, engagement_sql.STANDARDIZED_ENROLMENT_FEATURES)
    )
    features = training_pdf[engagement.STANDARDIZED_COLUMNS].values
    expected_coefs = fit_logistic_newton(
        features, training_pdf.success.values, penalty=1.0
    )[:-1]
    actual_pdf = (
        queries.engagement_weights(spark, odd_dir).toPandas().set_index("feature")
    )
    assert actual_pdf.coefficient[WEEKLY_FEATURES].values == pytest.approx(
        expected_coefs, abs=1e-5
    )
    expected_weights = abs(expected_coefs) / abs(expected_coefs).sum()
    assert actual_pdf.weight[WEEKLY_FEATURES].values == pytest.approx(
        expected_weights, abs=1e-5
    )


def test_weights_are_uniform_for_single_class_training_data(spark):
    schema = ", ".join(
        ["success int", *[f"{name} double" for name in engagement.STANDARDIZED_COLUMNS]]
    )
    training_df = create_local_dataframe(
        spark, [(1, *[sign] * 7) for sign in (-1.0, 1.0)], schema
    )
    weights = engagement.coefficients_to_weights(
        engagement.fit_success_coefficients(training_df)
    )
    assert weights == dict.fromkeys(WEEKLY_FEATURES, 1 / 7)


def test_approx_scaling_bounds_are_within_rank_error_tolerance(spark, medium_dir):
    adjusted_pdf = pd.DataFrame(
        run_sql(medium_dir, engagement_sql.COHORT_ADJUSTED_FEATURES)
    )
    bounds = queries.approx_weekly_scaling_bounds(spark, medium_dir).collect()
    assert len(bounds) == adjusted_pdf.dropna().week.nunique() * len(WEEKLY_FEATURES)
    for row in bounds:
        values = np.sort(
            adjusted_pdf.loc[
                adjusted_pdf.week == row.week, f"{row.feature}_adj"
            ].dropna()
        )
        assert row.value_count == len(values)
        for quantile, estimate in [(0.01, row.low_bound), (0.99, row.high_bound)]:
            min_rank = max(math.floor((quantile - 0.001) * len(values)) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.001) * len(values)), len(values) - 1)
            assert values[min_rank] - 1e-9 <= estimate <= values[max_rank] + 1e-9


def test_approx_distinct_student_counts_are_within_tolerance(spark, odd, odd_dir):
    clicks_pdf = odd.clicks.where("date_clicked BETWEEN 0 AND 272").toPandas()
    clicks_pdf["week"] = clicks_pdf.date_clicked // 7 + 1
    estimates = {
        row[:2]: row for row in queries.approx_active_students(spark, odd_dir).collect()
    }
    students_by_module = {}
    for (module, week), week_pdf in clicks_pdf.groupby(["code_module", "week"]):
        students_by_module.setdefault(module, set()).update(week_pdf.id_student)
        estimate = estimates.pop((module, week))
        assert estimate.total_clicks == week_pdf.sum_click.sum()
        assert estimate.active_students == pytest.approx(
            week_pdf.id_student.nunique(), rel=0.05
        )
        assert estimate.students_so_far == pytest.approx(
            len(students_by_module[module]), rel=0.05
        )
    assert not estimates
