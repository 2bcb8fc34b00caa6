"""Independent DuckDB SQL reference implementations of the exact engagement queries."""

from cohortlens.operators.weekly import WEEKLY_FEATURES as FEATURES
from cohortlens.plans.shared_sql import (
    AT_RISK,
    COURSE_SUBMISSIONS,
    KEY,
    SAMPLING_HASH,
    PASSED,
    TYPED_CLICKS,
    expand_template,
    zscore,
)

WEEKLY_ACTIVITY = f"""
SELECT {KEY}, week,
       sum(sum_click)::BIGINT AS total_clicks,
       count(DISTINCT date_clicked) AS active_days,
       count(DISTINCT activity_type) AS activity_diversity,
       max(date_clicked) AS last_active_day,
       (max(date_clicked) % 7) / 7 AS recency_score
FROM ({TYPED_CLICKS}) GROUP BY ALL
"""

WEEKLY_CLICK_SLOPE = f"""
WITH daily AS (
    SELECT {KEY}, date_clicked // 7 + 1 AS week, date_clicked AS x, sum(sum_click) AS y
    FROM student_vle WHERE date_clicked BETWEEN 0 AND 272 GROUP BY ALL
)
SELECT {KEY}, week, count(*) AS active_days,
       CASE WHEN count(*) = 1 THEN 0
            ELSE (count(*) * sum(x * y) - sum(x) * sum(y))
                 / (count(*) * sum(x * x) - sum(x) * sum(x))
       END AS click_trend_slope
FROM daily GROUP BY ALL
"""

WEEKLY_SUBMISSIONS = f"""
SELECT {KEY}, (floor(date_submitted / 7) + 1)::INT AS week,
       count(*) AS assessment_submissions,
       sum(date_due - date_submitted) / count(date_due) AS avg_submission_lead_time
FROM ({COURSE_SUBMISSIONS}) WHERE date_submitted IS NOT NULL GROUP BY ALL
"""

WEEKLY_FEATURES = f"""
SELECT {KEY}, week, total_clicks, active_days, activity_diversity, click_trend_slope, recency_score,
       coalesce(assessment_submissions, 0) AS assessment_submissions,
       coalesce(avg_submission_lead_time, 0) AS avg_submission_lead_time
FROM ({WEEKLY_ACTIVITY})
JOIN ({WEEKLY_CLICK_SLOPE}) USING ({KEY}, week, active_days)
LEFT JOIN ({WEEKLY_SUBMISSIONS}) USING ({KEY}, week)
"""

COHORT_ADJUSTED_FEATURES = f"""
SELECT {KEY}, week, {expand_template(zscore("@", "code_module, week") + " AS @_adj", FEATURES)}
FROM ({WEEKLY_FEATURES})
"""

STANDARDIZED_ENROLMENT_FEATURES = f"""
WITH means AS (
    SELECT {KEY}, {expand_template("avg(@_adj) AS @", FEATURES)} FROM ({COHORT_ADJUSTED_FEATURES}) GROUP BY ALL
)
SELECT {KEY}, {PASSED}::INT AS success,
       {expand_template(zscore("@", deviation="stddev_pop") + " AS @_std", FEATURES)}
FROM means JOIN student_info USING ({KEY})
WHERE {expand_template("@ IS NOT NULL", FEATURES, " AND ")}
"""

_SCALING_TEMPLATE = """
CASE WHEN @_adj IS NULL OR @_ends[1] = @_ends[2] THEN 0.5
     ELSE least(greatest((@_adj - @_ends[1]) / (@_ends[2] - @_ends[1]), 0), 1)
END AS @_scaled"""

WEEKLY_SCALED_FEATURES = f"""
WITH adjusted AS ({COHORT_ADJUSTED_FEATURES}),
ends AS (
    SELECT week, {expand_template("quantile_cont(@_adj, [0.01, 0.99]) AS @_ends", FEATURES)}
    FROM adjusted GROUP BY week
)
SELECT {KEY}, week, {expand_template(_SCALING_TEMPLATE, FEATURES)} FROM adjusted JOIN ends USING (week)
"""

ENGAGEMENT_SCORES = f"""
SELECT {KEY}, week,
       round_even(10 * (100 * (
           0.23 * total_clicks_scaled + 0.19 * active_days_scaled
           + 0.11 * activity_diversity_scaled + 0.13 * recency_score_scaled
           + 0.07 * click_trend_slope_scaled + 0.17 * assessment_submissions_scaled
           + 0.10 * avg_submission_lead_time_scaled
       )), 0) / 10 AS engagement_score
FROM ({WEEKLY_SCALED_FEATURES})
"""

ENGAGEMENT_SCORE_SUMMARY = f"""
SELECT count(*) AS score_rows, count(DISTINCT id_student) AS students,
       min(engagement_score) AS min_score, max(engagement_score) AS max_score,
       avg(engagement_score) AS mean_score, median(engagement_score) AS median_score
FROM ({ENGAGEMENT_SCORES})
"""

_RESAMPLE_TEMPLATE = (
    "sum(engagement_score * greatest(0, 1 - abs(place - @ * (weeks - 1) / 9))) AS t@"
)

ENGAGEMENT_TRAJECTORIES = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY week) - 1 AS place,
           count(*) OVER (PARTITION BY {KEY}) AS weeks
    FROM ({ENGAGEMENT_SCORES})
)
SELECT {KEY}, final_result, count(*) AS scored_weeks, {expand_template(_RESAMPLE_TEMPLATE, range(10))}
FROM placed JOIN student_info USING ({KEY}) WHERE final_result IS NOT NULL GROUP BY ALL
"""

_NEAREST_CENTROID_TEMPLATE = (
    "WHEN distances[@ + 1] <= list_min(distances) + 1e-6 THEN @"
)

ARCHETYPE_ASSIGNMENT = f"""
WITH measured AS (
    SELECT *, [{expand_template("pow(t@ - 25, 2)", range(10), " + ")},
               {expand_template("pow(t@ - (45 - 2 * @), 2)", range(10), " + ")},
               {expand_template("pow(t@ - (27 + 2 * @), 2)", range(10), " + ")},
               {expand_template("pow(t@ - 48, 2)", range(10), " + ")}] AS distances
    FROM ({ENGAGEMENT_TRAJECTORIES})
),
assigned AS (
    SELECT *, CASE {expand_template(_NEAREST_CENTROID_TEMPLATE, range(4), " ")} END AS cluster_id FROM measured
),
shapes AS (
    SELECT cluster_id, avg({expand_template("t@", range(10), " + ")}) AS level,
           round(avg(t7 + t8 + t9 - t0 - t1 - t2), 9) AS trend
    FROM assigned GROUP BY cluster_id
),
named AS (
    SELECT cluster_id, CASE
        WHEN row_number() OVER (ORDER BY trend DESC, cluster_id DESC) = 1 THEN 'Late Recoverer'
        WHEN row_number() OVER (ORDER BY trend, cluster_id) = 1 THEN 'Declining Engager'
        WHEN row_number() OVER (ORDER BY level, cluster_id) = 1 THEN 'Early Dropout'
        ELSE 'Steady Engager' END AS archetype
    FROM shapes
)
SELECT {KEY}, cluster_id, distances[cluster_id + 1] AS squared_distance, archetype
FROM assigned JOIN named USING (cluster_id)
"""

ARCHETYPE_WEEKLY_PROFILES = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY archetype) AS archetype_size FROM ({ARCHETYPE_ASSIGNMENT})
)
SELECT archetype, week, archetype_size, count(*) AS active_members,
       avg(engagement_score) AS mean_score
FROM members JOIN ({ENGAGEMENT_SCORES}) USING ({KEY}) GROUP BY ALL
"""

ARCHETYPE_SAMPLE_SERIES = f"""
WITH drawn AS (
    SELECT * FROM ({ARCHETYPE_ASSIGNMENT})
    QUALIFY row_number() OVER (PARTITION BY archetype ORDER BY {SAMPLING_HASH}, {KEY}) <= 5
)
SELECT archetype, {KEY}, week, engagement_score,
       avg(engagement_score) OVER (PARTITION BY archetype, week) AS sample_mean
FROM drawn JOIN ({ENGAGEMENT_SCORES}) USING ({KEY})
"""

ARCHETYPE_OUTCOME_MIX = f"""
SELECT archetype, final_result, count(*) AS enrolments,
       count(*) / sum(count(*)) OVER (PARTITION BY archetype) AS outcome_share
FROM ({ARCHETYPE_ASSIGNMENT}) JOIN student_info USING ({KEY}) GROUP BY archetype, final_result
"""


def _histogram(source_sql: str, group_by: str, num_bins: int, count_alias: str) -> str:
    return f"""
    WITH observed AS ({source_sql}),
    ranges AS (
        SELECT {group_by}, count(*) AS total, IF(max(v) - min(v) < 1e-12, 0.5, 0) AS padding,
               min(v) - padding AS origin, (max(v) + padding - origin) / {num_bins} AS width
        FROM observed GROUP BY {group_by}
    ),
    counts AS (
        SELECT {group_by}, least(floor((v - origin) / width + 1e-9), {num_bins - 1}) AS bin, count(*) AS n
        FROM observed JOIN ranges USING ({group_by}) GROUP BY ALL
    )
    SELECT {group_by}, bin::INT AS bin_no, origin + bin * width AS bin_low,
           origin + (bin + 1) * width AS bin_high, coalesce(n, 0) AS {count_alias},
           coalesce(n, 0) / (total * width) AS density
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM ranges) LEFT JOIN counts USING ({group_by}, bin)
    """


_SCORES_BY_OUTCOME = f"""
SELECT final_result, week, engagement_score AS v
FROM ({ENGAGEMENT_SCORES}) JOIN student_info USING ({KEY}) WHERE {PASSED} OR {AT_RISK}
"""

SCORE_HISTOGRAM_BY_OUTCOME = _histogram(
    _SCORES_BY_OUTCOME, "final_result", 40, "row_count"
)

WEEKLY_SCORE_BY_OUTCOME = f"""
SELECT final_result, week, count(*) AS enrolments, avg(v) AS mean_score
FROM ({_SCORES_BY_OUTCOME}) WHERE week <= 30 GROUP BY ALL
"""

_FEATURE_MEANS = f"""
SELECT IF({PASSED}, 'Pass/Dist', 'Fail/Wdrn') AS outcome,
       unnest([{expand_template("'@'", FEATURES)}]) AS feature, unnest(means) AS v
FROM (SELECT {KEY}, [{expand_template("avg(@)", FEATURES)}] AS means FROM ({WEEKLY_FEATURES}) GROUP BY ALL)
JOIN student_info USING ({KEY}) WHERE {PASSED} OR {AT_RISK}
"""

FEATURE_HISTOGRAMS_BY_OUTCOME = _histogram(
    _FEATURE_MEANS, "feature, outcome", 30, "enrolments"
)
