"""Student and module profiles used by the recommenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
)

from cohortlens.domain import ENROLMENT_KEY
from cohortlens.functions import encoding
from cohortlens.functions.encoding import assign_band, encode_flag, is_success
from cohortlens.operators.activity import course_submissions
from cohortlens.operators.joins import join_lookup, union_by_name
from cohortlens.operators.scaling import standardize
from cohortlens.runtime.scratch import materialize

# Minimum pass rate for each module difficulty band, and minimum mean result level for each student
# ability band. Below the lowest bound, a module is labelled hard and a student struggling.
DIFFICULTY_BOUNDS = {"easy": 0.60, "medium": 0.45}
ABILITY_BOUNDS = {"strong": 2.5, "average": 1.5}
HARD = "hard"
STRUGGLING = "struggling"
UNKNOWN = "unknown"

DEFAULT_SCORE = 50.0

# Feature columns for the module and student vectors.
MODULE_FEATURES = [
    "avg_pass_rate",
    "avg_distinction_rate",
    "withdrawal_rate",
    "total_students",
    "avg_prev_attempts",
    "avg_credits",
    "avg_length",
]
STUDENT_FEATURES = [
    "edu_level",
    "age_num",
    "total_clicks",
    "mean_score",
    "num_of_prev_attempts",
    "studied_credits",
]
STUDENT_VECTOR_COLUMNS = [f"{name}_std" for name in STUDENT_FEATURES]


def student_profiles(
    enrolments: DataFrame,
    clicks: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Encode each enrolment's demographics and outcome, and add all-time click and score metrics."""
    submitted = course_submissions(submissions, assessments).withColumn(
        "handed_in", lit(True)
    )
    activity_totals = (
        union_by_name([clicks, submitted])
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.sum("sum_click").alias("total_clicks"),
            avg("score").alias("mean_score"),
            count("handed_in").alias("num_assessments"),
        )
    )
    encoded_enrolments = enrolments.select(
        *ENROLMENT_KEY,
        encoding.education_level().alias("edu_level"),
        encoding.age_level().alias("age_num"),
        encoding.gender_flag().alias("gender_num"),
        encoding.disability_flag().alias("disability_num"),
        "num_of_prev_attempts",
        "studied_credits",
        encoding.result_level().alias("result_num"),
    )
    defaults = {"total_clicks": 0, "mean_score": DEFAULT_SCORE, "num_assessments": 0}
    return encoded_enrolments.join(activity_totals, ENROLMENT_KEY, "left").fillna(
        defaults
    )


def aggregate_module_outcomes(enrolments: DataFrame) -> DataFrame:
    """Aggregate outcome rates, size, mean workload and difficulty per module, across presentations.

    ``total_students`` counts enrolments. Rate denominators include enrolments without an outcome.
    """
    result = col("final_result")
    pass_rate = avg(encode_flag(is_success()))
    return enrolments.groupBy("code_module").agg(
        pass_rate.alias("avg_pass_rate"),
        avg(encode_flag(result == "Distinction")).alias("avg_distinction_rate"),
        avg(encode_flag(result == "Withdrawn")).alias("withdrawal_rate"),
        count("*").alias("total_students"),
        avg("num_of_prev_attempts").alias("avg_prev_attempts"),
        avg("studied_credits").alias("avg_credits"),
        assign_band(pass_rate, DIFFICULTY_BOUNDS, below=HARD).alias("difficulty"),
    )


def build_course_profiles(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return outcome metrics and mean presentation length for each module with enrolments."""
    avg_length = avg("module_presentation_length").alias("avg_length")
    module_lengths = courses.groupBy("code_module").agg(avg_length)
    profiles = aggregate_module_outcomes(enrolments).join(
        module_lengths, "code_module", "left"
    )
    return profiles.select("code_module", *MODULE_FEATURES, "difficulty")


def build_student_histories(enrolments: DataFrame) -> DataFrame:
    """Aggregate each student's mean result, ability, and ``passed`` and ``taken`` modules.

    Both sets are bounded by the catalog size. Students with no graded result count as struggling.
    """
    mean_result = avg(encoding.result_level())
    return enrolments.groupBy("id_student").agg(
        count("*").alias("enrolments"),
        mean_result.alias("mean_result"),
        assign_band(mean_result, ABILITY_BOUNDS, below=STRUGGLING).alias("ability"),
        collect_set(when(is_success(), col("code_module"))).alias("passed"),
        collect_set("code_module").alias("taken"),
    )


def with_histories(df: DataFrame, histories: DataFrame) -> DataFrame:
    """Join student history to each row. New students get 0 enrolments and ``unknown`` ability."""
    return join_lookup(df, histories, ["id_student"]).fillna(
        {"enrolments": 0, "ability": UNKNOWN}
    )


def classify_student_ability(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Assign an ability band to every student in ``students`` or ``enrolments``."""
    student_ids = (
        students.select("id_student").union(enrolments.select("id_student")).distinct()
    )
    classified = with_histories(student_ids, build_student_histories(enrolments))
    return classified.select("id_student", "enrolments", "mean_result", "ability")


def build_student_vectors(profiles: DataFrame) -> DataFrame:
    """Average the six student features over each student's enrolments and standardise them."""
    means = profiles.groupBy("id_student").agg(
        *[coalesce(avg(name), lit(0.0)).alias(name) for name in STUDENT_FEATURES]
    )
    vectors = standardize(
        materialize(means), dict(zip(STUDENT_FEATURES, STUDENT_VECTOR_COLUMNS))
    )
    return vectors.select("id_student", *STUDENT_VECTOR_COLUMNS)


def build_interaction_matrix(enrolments: DataFrame) -> DataFrame:
    """Build a sparse matrix of whether a student ever passed a module; missing pairs imply 0."""
    return enrolments.groupBy("id_student", "code_module").agg(
        F.max(encode_flag(is_success())).alias("success"),
        count("*").alias("enrolments"),
    )


def count_passing_students(histories: DataFrame) -> DataFrame:
    """Count the distinct students who have passed each module in the catalog."""
    attempts = histories.select("passed", explode("taken").alias("code_module"))
    pass_count = count_if(array_contains("passed", col("code_module")))
    return attempts.groupBy("code_module").agg(pass_count.alias("passers"))
