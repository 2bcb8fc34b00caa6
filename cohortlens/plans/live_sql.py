"""DuckDB SQL references for the exact streaming queries' final output over the full input."""

from cohortlens.plans import early_warning_sql, engagement_sql, recommendation_sql

STREAM_WEEKLY_ACTIVITY = (
    f"SELECT * EXCLUDE recency_score FROM ({engagement_sql.WEEKLY_ACTIVITY})"
)

STREAM_WEEKLY_FEATURES = engagement_sql.WEEKLY_FEATURES

STREAM_ENGAGEMENT_SCORES = engagement_sql.ENGAGEMENT_SCORES

STREAM_EARLY_ACTIVITY = early_warning_sql.EARLY_ACTIVITY

STREAM_REQUEST_RECOMMENDATIONS = recommendation_sql.REQUESTED_CONTENT_RECOMMENDATIONS

STREAM_CLOSED_COURSE_WEEKS = """
WITH dated AS (
    SELECT *, date_clicked // 7 + 1 AS week,
           coalesce(received_at >= (start_date + 7 * week + 7)::TIMESTAMP, false) AS late
    FROM student_vle LEFT JOIN courses USING (code_module, code_presentation)
    WHERE date_clicked BETWEEN 0 AND 272
)
SELECT code_module, code_presentation, week,
       count(*) FILTER (NOT late) AS on_time_rows,
       sum(IF(late, 0, sum_click))::BIGINT AS on_time_clicks,
       count(DISTINCT id_student) FILTER (NOT late) AS active_students,
       count(*) FILTER (late) AS late_rows,
       sum(IF(late, sum_click, 0))::BIGINT AS late_clicks
FROM dated GROUP BY ALL
"""
