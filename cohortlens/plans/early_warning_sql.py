"""Independent DuckDB SQL reference implementations of the exact early-warning queries."""

from cohortlens.operators.early_features import RISK_FEATURES as FEATURES
from cohortlens.plans.shared_sql import (
    AGE_LEVEL,
    AT_RISK,
    COURSE_SUBMISSIONS,
    EDUCATION_LEVEL,
    KEY,
    TYPED_CLICKS,
    expand_template,
    zscore,
)

EARLY_ACTIVITY = f"""
SELECT {KEY},
       sum(sum_click)::BIGINT AS total_clicks_w6,
       count(DISTINCT date_clicked) AS active_days_w6,
       count(DISTINCT activity_type) AS activity_diversity_w6,
       count(DISTINCT id_site) AS num_sessions_w6,
       max(date_clicked) AS last_active_day_w6,
       min(date_clicked) AS first_active_day_w6,
       avg(sum_click) AS mean_daily_clicks,
       coalesce(stddev_samp(sum_click), 0) AS std_daily_clicks,
       max(date_clicked) - min(date_clicked) AS active_span,
       42 - max(date_clicked) AS recency_from_w6
FROM ({TYPED_CLICKS}) WHERE date_clicked <= 42 GROUP BY ALL
"""

_WEEK_CLICKS_TEMPLATE = (
    "sum(IF(date_clicked // 7 + 1 = @, sum_click, 0))::BIGINT AS clicks_week_@"
)

EARLY_WEEKLY_CLICKS = f"""
SELECT {KEY},
       {expand_template(_WEEK_CLICKS_TEMPLATE, range(1, 7))},
       ({expand_template("(@ - 3.5) * clicks_week_@", range(1, 7), " + ")}) / 17.5 AS click_trend_w6
FROM student_vle WHERE date_clicked BETWEEN 0 AND 42 GROUP BY {KEY}
"""

EARLY_ASSESSMENTS = f"""
SELECT {KEY},
       count(*) AS num_submissions_w6,
       avg(score) AS mean_score_w6,
       coalesce(stddev_samp(score), 0) AS std_score_w6,
       avg(date_due - date_submitted) AS mean_lead_time_w6,
       count(*) FILTER (date_submitted > date_due) AS late_submissions_w6,
       count(*) FILTER (assessment_type = 'TMA') AS tma_count,
       count(*) FILTER (assessment_type = 'CMA') AS cma_count
FROM ({COURSE_SUBMISSIONS}) WHERE date_submitted <= 42 GROUP BY ALL
"""

_PEER_FEATURES = [
    "total_clicks_w6",
    "active_days_w6",
    "last_active_day_w6",
    "mean_daily_clicks",
]

EARLY_PEER_ZSCORES = f"""
SELECT {KEY}, {expand_template(zscore("@", "code_module") + " AS @_peer_z", _PEER_FEATURES)},
       {zscore("mean_score_w6", "code_module")} AS score_peer_z
FROM ({EARLY_ACTIVITY}) FULL JOIN ({EARLY_ASSESSMENTS}) USING ({KEY})
"""

ENCODED_DEMOGRAPHICS = f"""
SELECT {KEY}, IF(gender = 'M', 1, 0) AS gender, num_of_prev_attempts, studied_credits,
       IF(disability = 'Y', 1, 0) AS disability, {EDUCATION_LEVEL} AS education_level,
       {AGE_LEVEL} AS age_numeric,
       CASE WHEN regexp_full_match(band_start, '[+]?[0-9]{{1,9}}') THEN band_start::INT / 100
            ELSE 0.5 END AS imd_numeric
FROM (SELECT *, trim(split_part(imd_band, '-', 1), ' ') AS band_start FROM student_info)
"""

REGISTRATION_FEATURES = f"""
SELECT {KEY}, IF(date_registration < -30, 1, 0) AS registered_early,
       IF(date_registration < 0, -date_registration, 0) AS days_before_start
FROM student_registration
"""

RISK_FEATURES = f"""
SELECT {KEY}, {expand_template("coalesce(@, 0) AS @", FEATURES)}, target
FROM (SELECT {KEY}, {AT_RISK}::INT AS target FROM student_info)
JOIN ({ENCODED_DEMOGRAPHICS}) USING ({KEY})
LEFT JOIN ({EARLY_ACTIVITY}) USING ({KEY})
LEFT JOIN ({EARLY_WEEKLY_CLICKS}) USING ({KEY})
LEFT JOIN ({EARLY_PEER_ZSCORES}) USING ({KEY})
LEFT JOIN ({EARLY_ASSESSMENTS}) USING ({KEY})
LEFT JOIN ({REGISTRATION_FEATURES}) USING ({KEY})
"""

_CUTOFFS = "unnest([7, 14, 21, 28, 35, 42]) AS cutoff_day"

EARLY_FEATURE_SNAPSHOTS = f"""
WITH clicked AS (
    SELECT {KEY}, cutoff_day, sum(sum_click) AS clicks, count(DISTINCT date_clicked) AS day_count,
           max(date_clicked) AS last_day
    FROM (SELECT *, {_CUTOFFS} FROM student_vle)
    WHERE date_clicked BETWEEN 0 AND cutoff_day GROUP BY ALL
),
submitted AS (
    SELECT {KEY}, cutoff_day, count(*) AS handed_in, avg(score) AS mean_score,
           count(*) FILTER (assessment_type = 'TMA') AS tutor_marked
    FROM (SELECT *, {_CUTOFFS} FROM ({COURSE_SUBMISSIONS}))
    WHERE date_submitted <= cutoff_day GROUP BY ALL
)
SELECT {KEY}, cutoff_day, coalesce(clicks, 0)::BIGINT AS total_clicks,
       coalesce(day_count, 0) AS active_days, cutoff_day - last_day AS days_since_active,
       coalesce(handed_in, 0) AS submissions, coalesce(tutor_marked, 0) AS tma_count, mean_score
FROM (SELECT {KEY}, {_CUTOFFS} FROM student_info)
LEFT JOIN clicked USING ({KEY}, cutoff_day) LEFT JOIN submitted USING ({KEY}, cutoff_day)
"""

TEMPORAL_SPLIT_SUMMARY = f"""
SELECT IF(code_presentation < '2014', 'train', 'test') AS side, count(*) AS enrolments,
       count(*) FILTER ({AT_RISK}) AS at_risk, avg({AT_RISK}::INT) AS at_risk_rate,
       string_agg(DISTINCT code_presentation, ',' ORDER BY code_presentation) AS presentations
FROM student_info WHERE code_presentation IN ('2013B', '2013J', '2014B', '2014J') GROUP BY ALL
"""

WEIGHTED_TRAINING_ROWS = f"""
SELECT *, IF(target = 0, 1, 1.5 * sum(1 - target) OVER () / sum(target) OVER ()) AS class_weight
FROM (SELECT {KEY}, {AT_RISK}::INT AS target FROM student_info)
WHERE code_presentation IN ('2013B', '2013J')
"""

ALERT_EVIDENCE = f"""
WITH due AS (SELECT * FROM assessments WHERE date_due <= 42),
per_course AS (SELECT code_module, code_presentation, count(*) AS set_work FROM due GROUP BY ALL),
handed_in AS (
    SELECT {KEY}, count(DISTINCT id_assessment) AS done
    FROM student_assessment JOIN due USING (id_assessment) WHERE date_submitted <= 42 GROUP BY ALL
),
clicked AS (
    SELECT {KEY}, sum(sum_click)::BIGINT AS clicks, max(date_clicked) AS last_day
    FROM student_vle WHERE date_clicked BETWEEN 0 AND 42 GROUP BY ALL
),
per_module AS (SELECT code_module, avg(clicks) AS module_mean_clicks FROM clicked GROUP BY ALL)
SELECT {KEY}, coalesce(set_work, 0) AS assessments_due, coalesce(done, 0) AS assessments_submitted,
       assessments_due - assessments_submitted AS assessments_missed,
       42 - last_day AS days_since_click, coalesce(clicks, 0) AS total_clicks_w6,
       module_mean_clicks,
       100 * (total_clicks_w6 / nullif(module_mean_clicks, 0) - 1) AS click_gap_percent
FROM student_info
LEFT JOIN per_course USING (code_module, code_presentation)
LEFT JOIN handed_in USING ({KEY})
LEFT JOIN clicked USING ({KEY})
LEFT JOIN per_module USING (code_module)
"""

WITHDRAWAL_WARNING_TIME = f"""
WITH gone AS (
    SELECT {KEY}, date_unregistration AS leaving_day,
           min(date_unregistration::BIGINT - date_clicked)
               FILTER (date_clicked <= date_unregistration) AS silence
    FROM student_info
    LEFT JOIN student_registration USING ({KEY})
    LEFT JOIN student_vle USING ({KEY})
    WHERE final_result = 'Withdrawn' GROUP BY ALL
)
SELECT code_module, code_presentation, count(*) AS leavers, count(leaving_day) AS dated_leavers,
       count(*) FILTER (leaving_day <= 42) AS left_by_cutoff,
       count(leaving_day) FILTER (silence IS NULL) AS left_without_click,
       avg(silence) AS mean_silence_days, median(silence::DOUBLE) AS median_silence_days
FROM gone GROUP BY ALL
"""

RISK_FEATURE_DRIFT = f"""
WITH cells AS MATERIALIZED (
    SELECT IF(code_presentation IN ('2013B', '2013J'), NULL, code_presentation) AS cohort,
           unnest([{expand_template("'@'", FEATURES)}]) AS feature,
           unnest([{expand_template("@::DOUBLE", FEATURES)}]) AS x
    FROM ({RISK_FEATURES})
),
edges AS (
    SELECT feature, [xs[(j * len(xs) + 9) // 10] FOR j IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE cohort IS NULL GROUP BY ALL)
),
shares AS (
    SELECT cohort, feature, bin, count(*) AS enrolments, avg(x) AS mean,
           greatest(avg((own_bin = bin)::INT), 0.0001) AS share
    FROM (
        SELECT *, len([e FOR e IN edges IF x - e > 1e-7]) AS own_bin, unnest(range(10)) AS bin
        FROM cells JOIN edges USING (feature)
    )
    GROUP BY ALL
)
SELECT p.cohort AS code_presentation, feature, max(p.enrolments) AS enrolments,
       max(q.mean) AS baseline_mean, max(p.mean) AS cohort_mean,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p JOIN shares q USING (feature, bin)
WHERE p.cohort IS NOT NULL AND q.cohort IS NULL GROUP BY ALL
"""
