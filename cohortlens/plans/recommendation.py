"""Queries on profiles, course recommendations and recommender evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, size

from cohortlens.operators import evaluation, factors, neighbours, profiles, recommend
from cohortlens.operators.recommend import CollaborativeRecommender, ContentRecommender
from cohortlens.sources.tables import Tables


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment's demographics, outcome, total clicks and mean assessment score."""
    tables = Tables(spark, data_dir)
    inputs = tables.require(
        "student_info", "student_vle", "student_assessment", "assessments"
    )
    return profiles.student_profiles(*inputs.values())


def course_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module's outcome rates, size, typical study load, duration and difficulty."""
    tables = Tables(spark, data_dir)
    return profiles.build_course_profiles(tables.enrolments, tables.courses)


def student_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each enrolled or requesting student as strong, average, struggling or unknown."""
    tables = Tables(spark, data_dir)
    return profiles.classify_student_ability(tables.requests, tables.enrolments)


def student_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector of six standardised features for each student."""
    return profiles.build_student_vectors(student_profiles(spark, data_dir))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student-module interaction matrix, with a pass indicator per module taken."""
    return profiles.build_interaction_matrix(Tables(spark, data_dir).enrolments)


def course_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between module profiles."""
    return _fit_content_recommender(Tables(spark, data_dir)).module_similarity()


def course_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four latent module factors and report the explained variance of each."""
    return factors.fit_course_factors(Tables(spark, data_dir).enrolments).report(spark)


def student_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each student onto the four latent factors, for grouping students by interest."""
    tables = Tables(spark, data_dir)
    return CollaborativeRecommender.fit(tables.enrolments).student_factors(
        _load_histories(tables)
    )


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every module by content similarity for each student with at least one pass."""
    tables = Tables(spark, data_dir)
    return _fit_content_recommender(tables).scores(_build_student_requests(tables))


def collaborative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an affinity score for every student-module pair from the latent factors."""
    tables = Tables(spark, data_dir)
    return CollaborativeRecommender.fit(tables.enrolments).scores(
        _build_student_requests(tables)
    )


def eligible_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's candidate modules after applying exclusion and ability filters."""
    tables = Tables(spark, data_dir)
    eligible = recommend.get_eligible_modules(
        _load_logged_requests(tables), tables.enrolments
    )
    return eligible.select(
        "request_id", "id_student", "code_module", "difficulty", "ability"
    )


def cold_start_safe_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the lowest-risk modules for requests from students with no passed modules."""
    tables = Tables(spark, data_dir)
    no_pass_requests = _load_logged_requests(tables).filter(get("passed", 0).isNull())
    return recommend.recommend_safest_modules(
        no_pass_requests, tables.enrolments, key="request_id"
    )


def cold_start_popular_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the modules with the most passes for requests from new students."""
    tables = Tables(spark, data_dir)
    new_student_requests = _load_logged_requests(tables).filter(
        col("ability") == profiles.UNKNOWN
    )
    return recommend.recommend_most_passed_modules(
        new_student_requests, _load_histories(tables), key="request_id"
    )


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three content-based recommendations per student."""
    tables = Tables(spark, data_dir)
    return _fit_content_recommender(tables).recommend(_build_student_requests(tables))


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three collaborative filtering recommendations per student."""
    tables = Tables(spark, data_dir)
    return CollaborativeRecommender.fit(tables.enrolments).recommend(
        _build_student_requests(tables)
    )


def requested_content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content-based recommendations for each logged request."""
    tables = Tables(spark, data_dir)
    return _fit_content_recommender(tables).recommend(
        _load_logged_requests(tables), key="request_id"
    )


def requested_collaborative_recommendations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return collaborative filtering recommendations for each logged request."""
    tables = Tables(spark, data_dir)
    recommender = CollaborativeRecommender.fit(tables.enrolments)
    return recommender.recommend(_load_logged_requests(tables), key="request_id")


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three modules not yet passed to each student with at least one pass.

    Modules are ranked by a blend of the content-based and collaborative filtering scores.
    """
    tables = Tables(spark, data_dir)
    return recommend.recommend_hybrid(
        _load_histories(tables), *_fit_recommenders(tables)
    )


def similar_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's ten nearest neighbours by background, activity and assessment scores."""
    return neighbours.find_similar_students(student_feature_vectors(spark, data_dir))


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three untaken modules per student that their nearest neighbours passed."""
    histories = _load_histories(Tables(spark, data_dir))
    return neighbours.recommend_from_neighbours(
        similar_students(spark, data_dir), histories
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out module and visible history for each student with multiple passes."""
    split = evaluation.holdout_split(Tables(spark, data_dir).enrolments)
    return split.select(
        "id_student",
        "successes",
        "hidden_module",
        size("visible").cast("bigint").alias("visible_count"),
        concat_ws(",", "visible").alias("visible_modules"),
    )


def holdout_student_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out module's rank and the resulting NDCG per recommender and student."""
    tables = Tables(spark, data_dir)
    split = evaluation.holdout_split(tables.enrolments)
    requests = evaluation.holdout_requests(split, tables.enrolments)
    held_out_module = get("relevant", 0).alias("hidden_module")
    metrics = evaluation.measure_lists(requests, _fit_recommenders(tables))
    return metrics.select(
        "recommender", "id_student", held_out_module, "hit_rank", "ndcg"
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout hit rate and NDCG per recommender, fitted on all enrolments."""
    tables = Tables(spark, data_dir)
    return evaluation.holdout_quality(tables.enrolments, _fit_recommenders(tables))


def holdout_metrics_refitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout hit rate and NDCG per recommender, refitted without the held-out data."""
    tables = Tables(spark, data_dir)
    return evaluation.refitted_holdout_quality(tables.enrolments, tables.courses)


def next_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations from past cohorts against modules passed the following year."""
    tables = Tables(spark, data_dir)
    return evaluation.next_year_backtest(tables.enrolments, tables.courses)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the catalog that each recommender suggests at least once."""
    tables = Tables(spark, data_dir)
    recommenders = _fit_recommenders(tables)
    recommendations = evaluation.all_lists(_load_histories(tables), recommenders)
    return evaluation.catalog_coverage(recommendations, recommenders)


def _load_histories(tables: Tables) -> DataFrame:
    return profiles.build_student_histories(tables.enrolments)


def _build_student_requests(tables: Tables) -> DataFrame:
    return recommend.build_student_requests(_load_histories(tables))


def _load_logged_requests(tables: Tables) -> DataFrame:
    return recommend.prepare_requests(tables.requests, _load_histories(tables))


def _fit_content_recommender(tables: Tables) -> ContentRecommender:
    return ContentRecommender.fit(tables.enrolments, tables.courses)


def _fit_recommenders(
    tables: Tables,
) -> tuple[ContentRecommender, CollaborativeRecommender]:
    return evaluation.fit_recommenders(tables.enrolments, tables.courses)
