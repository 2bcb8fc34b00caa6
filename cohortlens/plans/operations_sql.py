"""Independent DuckDB SQL references for the exact source validation and ingestion queries."""

from collections.abc import Collection

from cohortlens.plans.engagement_sql import ENGAGEMENT_SCORES, WEEKLY_ACTIVITY
from cohortlens.plans.shared_sql import (
    AT_RISK,
    KEY,
    PASSED,
    TYPED_CLICKS,
    expand_template,
)
from cohortlens.sources.schemas import CLICK_FILE_FIELDS, CORE_TABLES, SCHEMAS, Schema

_TABLE_SIZE_TEMPLATE = """
SELECT 'rows' AS measure, '@' AS item, count(*) AS amount FROM @
UNION ALL SELECT 'columns', '@', count(*) FROM (DESCRIBE @)"""

DATASET_OVERVIEW = f"""
{expand_template(_TABLE_SIZE_TEMPLATE, CORE_TABLES, " UNION ALL ")}
UNION ALL SELECT 'modules', 'student_info', count(DISTINCT code_module) FROM student_info
UNION ALL SELECT 'students', 'student_info', count(DISTINCT id_student) FROM student_info
UNION ALL SELECT 'at_risk', 'student_info', count(*) FROM student_info WHERE {AT_RISK}
UNION ALL SELECT 'outcome', final_result, count(*) FROM student_info
WHERE final_result IS NOT NULL GROUP BY ALL
"""


def _missing_from(table: str, key: str) -> str:
    join_condition = expand_template("other.@ = checked.@", key.split(", "), " AND ")
    return f"NOT EXISTS (SELECT 1 FROM {table} other WHERE {join_condition})"


_CHECKS = {
    "student_vle": {
        "click_unknown_site": _missing_from("vle", "id_site"),
        "click_unknown_enrolment": _missing_from("student_info", KEY),
        "click_outside_weeks": "date_clicked NOT BETWEEN 0 AND 272",
    },
    "vle": {
        "site_repeated": "(SELECT count(*) FROM vle WHERE vle.id_site = checked.id_site) > 1",
    },
    "student_assessment": {
        "submission_unknown_assessment": _missing_from("assessments", "id_assessment"),
        "submission_no_day": "date_submitted IS NULL",
        "submission_no_score": "score IS NULL OR isnan(score)",
    },
    "student_info": {
        "enrolment_no_clicks": _missing_from("student_vle", KEY),
        "enrolment_no_registration": _missing_from("student_registration", KEY),
        "enrolment_unknown_course": _missing_from(
            "courses", "code_module, code_presentation"
        ),
        "enrolment_no_outcome": f"NOT ({PASSED} OR {AT_RISK})",
    },
}

SOURCE_VALIDATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS checked_rows,
           count(*) FILTER (flagged) AS flagged_rows
    FROM (SELECT {condition} AS flagged FROM {table} checked)"""
    for table, checks in _CHECKS.items()
    for name, condition in checks.items()
)


def _column_profile(table: str, column: str, data_type: str) -> str:
    is_string = data_type == "string"
    value_expr = f"nullif({column}, '')" if is_string else column
    length_expr = f"coalesce(sum(length({column})), 0)" if is_string else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_count,
           {length_expr}::BIGINT AS total_length
    FROM {table}"""


SOURCE_CSV_ROUND_TRIP = " UNION ALL ".join(
    _column_profile(table, *column)
    for table in CORE_TABLES
    for column in SCHEMAS[table].items()
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _parsed_lines(table: str, schema: Schema, required_columns: Collection[str]) -> str:
    headers = {name: "date" if name == "date_clicked" else name for name in schema}
    raw_field_exprs = [
        f"nullif(line.fields[list_position(header.fields, '{header}')], '') AS {name}"
        for name, header in headers.items()
    ]
    error_conditions = [f"{name} IS NULL" for name in required_columns] + [
        f"""{name} IS NOT NULL
        AND (NOT regexp_full_match({name}, '-?[0-9]+') OR try_cast({name} AS {data_type}) IS NULL)"""
        for name, data_type in schema.items()
        if data_type != "string"
    ]
    cast_exprs = [
        f"IF(status = 'loaded', try_cast({name} AS {data_type}), NULL) AS {name}"
        for name, data_type in schema.items()
    ]
    return rf"""
    WITH cleaned AS (
        SELECT file_name, line_no, regexp_replace(
            IF(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', ''
        ) || ',' AS body
        FROM {table}
    ),
    split AS (
        SELECT file_name, line_no, CASE WHEN regexp_full_match(body, '({_CSV_FIELD_PATTERN},)*') THEN [
            IF(part[1] = '"', replace(part[2:-2], '""', '"'), part)
            FOR part IN regexp_extract_all(body, '{_CSV_FIELD_PATTERN},', 1)
        ] END AS fields
        FROM cleaned
    ),
    bound AS (
        SELECT line.file_name, line.line_no, {", ".join(raw_field_exprs)},
               list_has_all(header.fields, [{expand_template("'@'", headers.values())}]) AS header_ok,
               len(header.fields) = len(line.fields) AS shape_ok
        FROM split line
        LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
        WHERE line.line_no <> 1
    )
    SELECT file_name, line_no,
           CASE WHEN header_ok IS NOT TRUE THEN 'bad_header'
                WHEN shape_ok IS NOT TRUE THEN 'bad_shape'
                WHEN {" OR ".join(error_conditions)} THEN 'bad_value' ELSE 'loaded' END AS status,
           {", ".join(cast_exprs)}
    FROM bound
    """


LOAD_CLICK_FILES = _parsed_lines(
    "vle_export_lines", CLICK_FILE_FIELDS, CLICK_FILE_FIELDS
)

MERGE_ENROLMENT_FILES = f"""
WITH winners AS (
    SELECT {expand_template("@", SCHEMAS["student_info"])}, file_name AS source_file
    FROM ({_parsed_lines("info_export_lines", SCHEMAS["student_info"], KEY.split(", "))})
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM student_info ANTI JOIN winners USING ({KEY})
"""

INCREMENTAL_WEEKLY_REFRESH = f"""
SELECT {KEY}, week, sum(sum_click)::BIGINT AS total_clicks,
       count(DISTINCT date_clicked) AS active_days,
       count(DISTINCT activity_type) AS activity_diversity,
       max(date_clicked) AS last_active_day, min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN received_at < '2014-11-05' THEN 1 WHEN received_at < '2015-11-03' THEN 2
                   ELSE 3 END AS load_no
    FROM ({TYPED_CLICKS})
)
GROUP BY ALL
"""

DELIVERY_REFRESH_JOB = f"""
WITH loaded AS MATERIALIZED (SELECT * FROM ({LOAD_CLICK_FILES}) WHERE status = 'loaded'),
all_clicks AS (SELECT * FROM student_vle UNION ALL BY NAME SELECT * FROM loaded),
scores AS (
    WITH student_vle AS (FROM all_clicks)
    FROM ({ENGAGEMENT_SCORES}) JOIN ({WEEKLY_ACTIVITY}) USING ({KEY}, week)
),
delivered AS (
    SELECT {KEY}, (floor(date_clicked / 7) + 1)::INT AS week, count(*) AS lines,
           max(try_cast(regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE))
               AS last_delivery
    FROM loaded GROUP BY ALL
)
SELECT {KEY}, week, total_clicks, active_days, engagement_score, coalesce(lines, 0) AS loaded_rows,
       last_delivery, final_result
FROM scores
LEFT JOIN delivered USING ({KEY}, week)
LEFT JOIN ({MERGE_ENROLMENT_FILES}) USING ({KEY})
"""

_COUNT_AGGREGATES = """count(*) AS row_count, count(DISTINCT code_module) AS module_count,
count(DISTINCT id_student) AS student_count"""

FULL_ANALYTICS_RUN = f"""
WITH weeks AS (SELECT DISTINCT {KEY}, week FROM ({TYPED_CLICKS}))
SELECT 'weekly_scores' AS output_name, {_COUNT_AGGREGATES} FROM weeks
UNION ALL SELECT 'archetypes', {_COUNT_AGGREGATES} FROM student_info SEMI JOIN weeks USING ({KEY})
WHERE final_result IS NOT NULL
UNION ALL SELECT 'risk_features', {_COUNT_AGGREGATES} FROM student_info
UNION ALL SELECT 'student_profiles', {_COUNT_AGGREGATES} FROM student_info
UNION ALL SELECT 'course_profiles', count(DISTINCT code_module), count(DISTINCT code_module), NULL
FROM student_info
"""
