"""Weekly, early and all-time features for one enrolment, checked against hand-computed values."""

import pytest
from pyspark.sql.functions import lit

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.operators import early_features, profiles, weekly
from tests.support import assert_same_rows, collect_records, table

KEY = ("AAA", "2013J", 1)


@pytest.fixture(scope="module")
def activity(spark):
    """Return clicks, sites, submissions and assessments. Site 9 is missing from the sites table."""
    visits = [
        (1, -3, 7),
        (1, 0, 2),
        (2, 0, 3),
        (1, 2, 4),
        (9, 6, 10),
        (1, 8, 6),
        (2, 42, 8),
    ]
    deadlines = [(10, "TMA", 5), (11, "CMA", 14), (12, "Exam", None)]
    return (
        table(
            spark, "student_vle", [(*KEY, *visit) for visit in [*visits, (1, 273, 5)]]
        ),
        table(spark, "vle", [(1, *KEY[:2], "forum"), (2, *KEY[:2], "quiz")]),
        table(
            spark,
            "student_assessment",
            [(10, 1, 3, 0, 80.0), (11, 1, 16, 0, 60.0), (12, 1, 8)],
        ),
        table(
            spark,
            "assessments",
            [(assessment_id, *KEY[:2], *rest) for assessment_id, *rest in deadlines],
        ),
    )


def flatten_feature_values(df):
    """Drop the enrolment key, sort the rows and flatten their values into one list."""
    return [value for row in sorted(df.drop(*ENROLMENT_KEY).collect()) for value in row]


def test_weekly_features_skip_weeks_without_clicks(activity):
    week_1 = [1, 19, 3, 2, 13 / 14, 6 / 7, 1, 2]
    week_2 = [2, 6, 1, 1, 0, 1 / 7, 1, 0]
    week_7 = [7, 8, 1, 1, 0, 0, 0, 0]
    assert flatten_feature_values(
        weekly.build_weekly_features(*activity)
    ) == pytest.approx(week_1 + week_2 + week_7)


def test_early_activity_aggregates_click_records(activity):
    expected = [33, 5, 2, 3, 42, 0, 5.5, 3.082207, 42, 0]
    assert flatten_feature_values(
        early_features.aggregate_early_activity(*activity[:2])
    ) == pytest.approx(expected)


def test_early_weekly_clicks_exclude_day_42(activity):
    expected = [19, 6, 0, 0, 0, 0, -3.228571]
    assert flatten_feature_values(
        early_features.aggregate_early_weekly_clicks(activity[0])
    ) == pytest.approx(expected)


def test_early_assessments_skip_null_scores_and_deadlines(activity):
    expected = [3, 70, 14.142136, 0, 1, 1, 1]
    assert flatten_feature_values(
        early_features.aggregate_early_assessments(*activity[2:])
    ) == pytest.approx(expected)


def test_profiles_count_all_days_and_default_to_neutral_score(spark, activity):
    enrolments = table(spark, "student_info", [KEY, ("AAA", "2013J", 2)])
    profiles_df = profiles.student_profiles(enrolments, activity[0], *activity[2:])
    totals = profiles_df.select("total_clicks", "mean_score", "num_assessments")
    assert flatten_feature_values(totals) == [0, 50, 0, 45, 70, 3]


@pytest.mark.parametrize("types", [64, 65])
def test_activity_diversity_is_exact_across_64_bit_boundary(spark, types):
    sites = table(
        spark, "vle", [(site, None, None, f"type {site}") for site in range(types)]
    )
    clicks = table(
        spark, "student_vle", [(*KEY, site, 1, 1) for site in range(types + 1)] * 2
    )
    assert (
        weekly.aggregate_weekly_activity(clicks, sites).first().activity_diversity
        == types
    )


def test_active_days_are_exact_when_bitset_exceeds_64_bits(spark, activity):
    clicks = table(spark, "student_vle", [(*KEY, 1, day, 1) for day in range(200)] * 2)
    actual = early_features.aggregate_early_activity(
        clicks, activity[1], cutoff_day=140
    ).first()
    assert (actual.active_days_w6, actual.recency_from_w6) == (141, 0)


def test_risk_features_do_not_leak_data_after_cutoff(odd):
    def collect_features(enrolments, registrations, clicks, submissions):
        behaviour = early_features.aggregate_early_behaviour(
            clicks, odd.sites, submissions, odd.assessments
        )
        features_df = early_features.build_risk_features(
            enrolments, registrations, behaviour
        )
        return collect_records(features_df.drop("target"))

    as_of_cutoff = collect_features(
        odd.enrolments.withColumn("final_result", lit(None).cast("string")),
        odd.registrations.drop("date_unregistration"),
        odd.clicks.filter("date_clicked <= 42").repartition(5),
        odd.submissions.filter("date_submitted <= 42"),
    )
    with_full_history = collect_features(
        odd.enrolments, odd.registrations, odd.clicks, odd.submissions
    )
    assert len(early_features.RISK_FEATURES) == 38
    assert_same_rows(as_of_cutoff, with_full_history)


def test_adjacent_site_ids_are_counted_in_one_row(spark, activity):
    site_ids = [*range(128), -1, -64, -65, 2**31 - 1, -(2**31)]
    clicks = table(
        spark,
        "student_vle",
        [(*KEY, site, day, 1) for site in site_ids for day in (0, 9)],
    )
    assert early_features.aggregate_early_activity(
        clicks, activity[1]
    ).first().num_sessions_w6 == len(site_ids)
    assert early_features._count_visited_sites(clicks).count() == 6
