"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

KEY = "code_module, code_presentation, id_student"
PASSED = "coalesce(final_result IN ('Pass', 'Distinction'), false)"
AT_RISK = "coalesce(final_result IN ('Fail', 'Withdrawn'), false)"
SAMPLING_HASH = (
    "md5('42|' || code_module || '|' || code_presentation || '|' || id_student)"
)

EDUCATION_LEVEL = """
CASE highest_education
    WHEN 'No Formal quals' THEN 0 WHEN 'A Level or Equivalent' THEN 2
    WHEN 'HE Qualification' THEN 3 WHEN 'Post Graduate Qualification' THEN 4 ELSE 1
END"""
AGE_LEVEL = "CASE age_band WHEN '35-55' THEN 1 WHEN '55<=' THEN 2 ELSE 0 END"
RESULT_LEVEL = (
    "(list_position(['Withdrawn', 'Fail', 'Pass', 'Distinction'], final_result) - 1)"
)

TYPED_CLICKS = """
SELECT *, (floor(date_clicked / 7) + 1)::INT AS week
FROM student_vle
LEFT JOIN (SELECT id_site, max(activity_type) AS activity_type FROM vle GROUP BY id_site)
    USING (id_site)
WHERE date_clicked BETWEEN 0 AND 272
"""

COURSE_SUBMISSIONS = f"""
SELECT {KEY}, assessment_type, date_due, date_submitted,
       CASE WHEN NOT isnan(score) THEN score END AS score
FROM student_assessment JOIN assessments USING (id_assessment)
"""


def zscore(column: str, partition_by: str = "", deviation: str = "stddev_samp") -> str:
    """Build a z-score window expression: null if stddev is undefined, 0 for a constant column."""
    over = f"OVER ({'PARTITION BY ' + partition_by if partition_by else ''})"
    return f"""
    CASE WHEN {column} IS NULL OR {deviation}({column}) {over} IS NULL THEN NULL
         WHEN min({column}) {over} = max({column}) {over} THEN 0
         ELSE ({column} - avg({column}) {over}) / {deviation}({column}) {over}
    END"""


def expand_template(template: str, items: Iterable, separator: str = ", ") -> str:
    """Substitute each item for every ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(item)) for item in items)
