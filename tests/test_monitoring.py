"""Alert evidence, feature drift and fairness metrics, checked against hand-computed values."""

import math

import pytest

from cohortlens.operators import evidence, monitoring
from cohortlens.runtime.arrow import create_local_dataframe
from tests.support import table

ENROLMENT_KEY_SCHEMA = "code_module string, code_presentation string, id_student bigint"


def test_evidence_counts_each_due_assessment_once(spark):
    deadlines = {1: 10, 2: 42, 3: 20, 4: 30, 5: None, 6: 43}
    assessments = [
        (assessment_id, "A", "P", "TMA", day)
        for assessment_id, day in deadlines.items()
    ]
    resubmitted = [(1, 1, 9), (1, 1, 9), (1, 1, 15)]
    banked = [(2, 1, -1, 1)]
    excluded = [(3, 1, None), (4, 1, 43), (5, 1, 5), (6, 1, 5), (99, 1, 5)]
    clicks = [("A", "P", 1, 1, day, 10) for day in (-1, 0, 40, 40, 43)] + [
        ("A", "Q", 7, 1, 2, 10)
    ]
    actual = evidence.build_alert_evidence(
        table(spark, "student_info", [("A", "P", 1), ("A", "P", 2), ("B", "P", 1)]),
        table(spark, "student_vle", clicks),
        table(spark, "student_assessment", resubmitted + banked + excluded),
        table(spark, "assessments", assessments),
    )
    assert sorted(actual.collect()) == [
        ("A", "P", 1, 4, 2, 2, 2, 30, 20.0, 50.0),
        ("A", "P", 2, 4, 0, 4, None, 0, 20.0, -100.0),
        ("B", "P", 1, 0, 0, 0, None, 0, None, None),
    ]


def test_inactivity_period_ends_on_withdrawal_day(spark):
    registrations = [
        ("A", "P", student, 0, day)
        for student, day in enumerate([42, 100, -5, None], start=1)
    ]
    withdrawn_enrolments = [
        ("A", "P", student, *[None] * 8, "Withdrawn") for student in range(1, 6)
    ]
    clicks = [
        ("A", "P", student, 1, day, 1)
        for student, day in [(1, -3), (1, 50), (2, 100), (3, 0)]
    ]
    actual = evidence.compute_withdrawal_warning_time(
        table(spark, "student_info", [*withdrawn_enrolments, ("B", "P", 1)]),
        table(spark, "student_registration", registrations),
        table(spark, "student_vle", clicks),
    )
    assert actual.collect() == [("A", "P", 5, 3, 2, 1, 22.5, 22.5)]


def test_drift_is_zero_for_identical_and_large_for_shifted_distributions(spark):
    cohorts = {"old": range(30), "same": range(30), "shifted": [26.0, 26.1]}
    rows = [(name, value) for name, values in cohorts.items() for value in values]
    features = create_local_dataframe(spark, rows, "code_presentation string, x double")
    expected_psi = 2 * 0.4 * math.log(5) + 8 * (1e-4 - 0.1) * math.log(1e-3)
    assert sorted(
        monitoring.compute_feature_drift(features, ["old"], ["x"]).collect()
    ) == [
        ("same", "x", 30, 14.5, 14.5, 0.0),
        ("shifted", "x", 2, 14.5, 26.05, pytest.approx(expected_psi)),
    ]
    assert monitoring.compute_feature_drift(features, ["absent"], ["x"]).isEmpty()


def test_fairness_audit_groups_are_case_sensitive(spark):
    cases = [("F", 1, 0.5), ("F", 1, 0.2), ("F", 0, 0.2), ("f", 0, 0.9), (None, 1, 0.1)]
    predictions = [("A", "P", student, *case[1:]) for student, case in enumerate(cases)]
    enrolments = [("A", "P", student, case[0]) for student, case in enumerate(cases)]
    actual = monitoring.audit_fairness(
        create_local_dataframe(
            spark, predictions, f"{ENROLMENT_KEY_SCHEMA}, target int, risk double"
        ),
        table(spark, "student_info", enrolments),
    ).collect()
    assert sorted(row[1:] for row in actual if row.attribute == "gender") == [
        ("(missing)", 1, 1, 0.1, 0, 0, 0.0, None, None),
        ("F", 3, 2, pytest.approx(0.3), 1, 1, 0.5, 0.0, 0.75),
        ("f", 1, 0, 0.9, 1, 0, None, 1.0, None),
    ]
    assert sum(row.enrolments for row in actual) == len(cases) * len(
        monitoring.AUDITED_ATTRIBUTES
    )
