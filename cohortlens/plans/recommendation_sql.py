"""Independent DuckDB SQL reference implementations of the exact profile and recommendation queries.

Queries that depend on latent factors are not included; the tests validate them with NumPy.
"""

from cohortlens.operators.profiles import MODULE_FEATURES, STUDENT_FEATURES
from cohortlens.plans.shared_sql import (
    AGE_LEVEL,
    COURSE_SUBMISSIONS,
    EDUCATION_LEVEL,
    KEY,
    SAMPLING_HASH,
    PASSED,
    RESULT_LEVEL,
    expand_template,
    zscore,
)

STUDENT_PROFILES = f"""
SELECT {KEY}, {EDUCATION_LEVEL} AS edu_level, {AGE_LEVEL} AS age_num,
       IF(gender = 'M', 1, 0) AS gender_num, IF(disability = 'Y', 1, 0) AS disability_num,
       num_of_prev_attempts, studied_credits, {RESULT_LEVEL} AS result_num,
       coalesce(clicks, 0)::BIGINT AS total_clicks, coalesce(mark, 50) AS mean_score,
       coalesce(handed_in, 0) AS num_assessments
FROM student_info
LEFT JOIN (SELECT {KEY}, sum(sum_click) AS clicks FROM student_vle GROUP BY ALL) USING ({KEY})
LEFT JOIN (
    SELECT {KEY}, avg(score) AS mark, count(*) AS handed_in FROM ({COURSE_SUBMISSIONS}) GROUP BY ALL
) USING ({KEY})
"""

_MODULE_OUTCOMES = f"""
SELECT code_module,
       count(*) FILTER ({PASSED}) / count(*) AS avg_pass_rate,
       count(*) FILTER (final_result = 'Distinction') / count(*) AS avg_distinction_rate,
       count(*) FILTER (final_result = 'Withdrawn') / count(*) AS withdrawal_rate,
       count(*) AS total_students,
       avg(num_of_prev_attempts) AS avg_prev_attempts,
       avg(studied_credits) AS avg_credits,
       CASE WHEN avg_pass_rate >= 0.60 THEN 'easy' WHEN avg_pass_rate >= 0.45 THEN 'medium'
            ELSE 'hard' END AS difficulty,
       0.6 * avg_pass_rate - 0.4 * withdrawal_rate AS safety,
       count(DISTINCT id_student) FILTER ({PASSED})
       / (SELECT count(DISTINCT id_student) FROM student_info) AS popularity
FROM student_info GROUP BY code_module
"""

COURSE_PROFILES = f"""
SELECT code_module, {expand_template("@", MODULE_FEATURES)}, difficulty
FROM ({_MODULE_OUTCOMES})
LEFT JOIN (
    SELECT code_module, avg(module_presentation_length) AS avg_length FROM courses GROUP BY ALL
) USING (code_module)
"""

_HISTORIES = f"""
SELECT id_student, count(*) AS enrolments, avg({RESULT_LEVEL}) AS mean_result,
       CASE WHEN mean_result >= 2.5 THEN 'strong' WHEN mean_result >= 1.5 THEN 'average'
            ELSE 'struggling' END AS ability,
       list(DISTINCT code_module) FILTER ({PASSED}) AS passed
FROM student_info GROUP BY id_student
"""

STUDENT_ABILITY = f"""
SELECT id_student, coalesce(enrolments, 0) AS enrolments, mean_result,
       coalesce(ability, 'unknown') AS ability
FROM ({_HISTORIES})
FULL JOIN (SELECT DISTINCT id_student FROM recommendation_requests) USING (id_student)
"""

STUDENT_FEATURE_VECTORS = f"""
SELECT id_student, {expand_template(zscore("@", deviation="stddev_pop") + " AS @_std", STUDENT_FEATURES)}
FROM (
    SELECT id_student, {expand_template("coalesce(avg(@), 0) AS @", STUDENT_FEATURES)}
    FROM ({STUDENT_PROFILES}) GROUP BY id_student
)
"""

INTERACTION_MATRIX = f"""
SELECT id_student, code_module, max({PASSED}::INT) AS success, count(*) AS enrolments
FROM student_info GROUP BY ALL
"""

_MODULE_VECTORS = f"""
SELECT code_module,
       [{expand_template(zscore("coalesce(@, 0)", deviation="stddev_pop"), MODULE_FEATURES)}] AS vector
FROM ({COURSE_PROFILES})
"""

_UNNEST_MODULES = (
    "unnest((SELECT list(DISTINCT code_module) FROM student_info)) AS code_module"
)


def _cosine(left: str, right: str) -> str:
    return f"""
    CASE WHEN least(list_dot_product({left}, {left}), list_dot_product({right}, {right})) < 1e-18
         THEN 0 ELSE list_cosine_similarity({left}, {right}) END"""


COURSE_SIMILARITY = f"""
WITH vectors AS ({_MODULE_VECTORS})
SELECT a.code_module, b.code_module AS other_module, {_cosine("a.vector", "b.vector")} AS similarity
FROM vectors a JOIN vectors b ON a.code_module <> b.code_module
"""

_LOGGED_REQUESTS = f"""
SELECT request_id, id_student, coalesce(list_size, 3) AS n, exclude_modules, passed,
       coalesce(known_modules, passed) AS history, coalesce(ability, 'unknown') AS ability
FROM (SELECT DISTINCT * FROM recommendation_requests) LEFT JOIN ({_HISTORIES}) USING (id_student)
"""

_STUDENT_REQUESTS = f"""
SELECT id_student AS request_id, id_student, 3 AS n, []::VARCHAR[] AS exclude_modules,
       passed AS history, ability
FROM ({_HISTORIES})
"""

_ABILITY_FILTER = "NOT (ability = 'struggling' AND difficulty = 'hard')"


def _eligible_modules(requests_sql: str) -> str:
    return f"""
    SELECT * FROM (SELECT *, {_UNNEST_MODULES} FROM ({requests_sql}))
    JOIN ({_MODULE_OUTCOMES}) USING (code_module)
    WHERE list_contains(exclude_modules, code_module) IS NOT TRUE
    """


def _top_n(candidates_sql: str, score_col: str) -> str:
    return f"""
    SELECT request_id, id_student,
           row_number() OVER (
               PARTITION BY request_id ORDER BY round({score_col}, 9) DESC, code_module
           )::INT AS rec_rank,
           code_module, {score_col} AS score
    FROM ({candidates_sql}) QUALIFY rec_rank <= n
    """


def _round_scores(query: str) -> str:
    return (
        f"SELECT * REPLACE (round_even(score * 1e4, 0) / 1e4 AS score) FROM ({query})"
    )


def _content_scores(requests_sql: str) -> str:
    return f"""
    WITH vectors AS ({_MODULE_VECTORS}),
    tastes AS (
        SELECT request_id, [{expand_template("avg(vector[@])", range(1, len(MODULE_FEATURES) + 1))}] AS taste
        FROM (SELECT DISTINCT request_id, unnest(history) AS code_module FROM ({requests_sql}))
        JOIN vectors USING (code_module) GROUP BY request_id
    )
    SELECT request_id, code_module, {_cosine("taste", "vector")} AS fit
    FROM (SELECT *, {_UNNEST_MODULES} FROM tastes) JOIN vectors USING (code_module)
    """


def _content_recommendations(requests_sql: str) -> str:
    fallback_sql = "SELECT * FROM offered WHERE request_id NOT IN (SELECT request_id FROM personal)"
    return _round_scores(f"""
    WITH offered AS ({_eligible_modules(requests_sql)}),
    scored AS (
        SELECT * FROM offered JOIN ({_content_scores(requests_sql)}) USING (request_id, code_module)
        WHERE {_ABILITY_FILTER}
    ),
    personal AS ({_top_n("SELECT * FROM scored", "fit")}),
    overlap AS (
        SELECT a.request_id, a.rec_rank, max(similarity) AS closest
        FROM personal a
        JOIN personal b ON a.request_id = b.request_id AND b.rec_rank < a.rec_rank
        JOIN ({COURSE_SIMILARITY}) s
            ON s.code_module = a.code_module AND s.other_module = b.code_module
        GROUP BY ALL
    )
    SELECT request_id, id_student, rec_rank, code_module,
           score * (1 - 0.3 * coalesce(closest, 0)) AS score, 'content' AS method
    FROM personal LEFT JOIN overlap USING (request_id, rec_rank)
    UNION ALL
    SELECT *, 'cold_start' FROM ({_top_n(fallback_sql, "safety")})
    """)


CONTENT_SCORES = f"""
SELECT request_id AS id_student, code_module, fit AS score
FROM ({_content_scores(_STUDENT_REQUESTS)})
"""

ELIGIBLE_COURSES = f"""
SELECT request_id, id_student, code_module, difficulty, ability
FROM ({_eligible_modules(_LOGGED_REQUESTS)}) WHERE {_ABILITY_FILTER}
"""

COLD_START_SAFE_COURSES = _round_scores(
    _top_n(f"{_eligible_modules(_LOGGED_REQUESTS)} AND passed IS NULL", "safety")
)

COLD_START_POPULAR_COURSES = _round_scores(
    _top_n(
        f"{_eligible_modules(_LOGGED_REQUESTS)} AND ability = 'unknown'", "popularity"
    )
)

CONTENT_RECOMMENDATIONS = (
    f"SELECT * EXCLUDE request_id FROM ({_content_recommendations(_STUDENT_REQUESTS)})"
)

REQUESTED_CONTENT_RECOMMENDATIONS = _content_recommendations(_LOGGED_REQUESTS)

HOLDOUT_SPLIT = f"""
WITH passes AS (
    SELECT id_student, code_module,
           first_value(code_module) OVER (
               PARTITION BY id_student ORDER BY {SAMPLING_HASH}, code_module
           ) AS hidden_module
    FROM student_info WHERE {PASSED}
)
SELECT id_student, count(*) AS successes, hidden_module,
       count(DISTINCT visible) AS visible_count,
       coalesce(string_agg(DISTINCT visible, ',' ORDER BY visible), '') AS visible_modules
FROM (SELECT *, nullif(code_module, hidden_module) AS visible FROM passes)
GROUP BY ALL HAVING count(*) >= 2
"""
