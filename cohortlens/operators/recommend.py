"""Recommend modules to students using content-based and collaborative filtering.

Both recommenders represent modules as vectors, derive a student's preference vector (``taste``)
from the passed modules, and score each module against it. They take a DataFrame of requests with:

* ``id_student``, plus a key column if a student can have multiple requests
* ``list_size``: the number of modules to recommend
* ``exclude_modules``: modules that must not be recommended; nullable
* ``known_modules``: if not null, overrides the passed modules for the content recommender
* ``ability`` and ``passed``, from the student's history

Use :func:`prepare_requests` or :func:`build_student_requests` to build it. Most students share a
request context with many others, so each distinct context is ranked once and then joined back.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    count,
    first,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cohortlens.functions.numeric import TIE_DECIMALS, clip, round_half_even
from cohortlens.functions.vectors import dot, inverse_norm
from cohortlens.operators import profiles
from cohortlens.operators.catalog import Catalog
from cohortlens.operators.factors import CourseFactors, fit_course_factors
from cohortlens.operators.joins import materialize_summary, compute_per_distinct_key
from cohortlens.operators.scaling import standardize
from cohortlens.runtime.arrow import create_local_dataframe

DEFAULT_LIST_SIZE = 3
DIVERSITY_PENALTY = 0.3
SCORE_DECIMALS = 4
COLD_START = "cold_start"

# The request columns that fully determine a personalised recommendation list.
_REQUEST_CONTEXT_COLUMNS = ["history", "exclude_modules", "list_size", "ability"]


def prepare_requests(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Deduplicate retried requests, fill in the default list size and join student history."""
    deduplicated = requests.dropDuplicates(["request_id"]).fillna(
        {"list_size": DEFAULT_LIST_SIZE}
    )
    request_cols = [
        "request_id",
        "id_student",
        "list_size",
        "exclude_modules",
        "known_modules",
    ]
    return profiles.with_histories(deduplicated, histories).select(
        *request_cols, "ability", "passed"
    )


def build_student_requests(
    histories: DataFrame,
    list_size: int = DEFAULT_LIST_SIZE,
    exclude: str | None = None,
    known: str | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one request per student. ``exclude`` and ``known`` name array columns like ``taken``."""
    null_array = lit(None).cast("array<string>")
    return histories.select(
        "id_student",
        lit(list_size).alias("list_size"),
        (col(exclude) if exclude else null_array).alias("exclude_modules"),
        (col(known) if known else null_array).alias("known_modules"),
        "ability",
        "passed",
        *extra_cols,
    )


def is_excluded(module: Column) -> Column:
    """Return whether the module is in the request's ``exclude_modules``."""
    return array_contains("exclude_modules", module["code_module"]).eqNullSafe(True)


def suits_ability(module: Column) -> Column:
    """Return true unless the student is struggling and the module is hard."""
    return (col("ability") != profiles.STRUGGLING) | (
        module["difficulty"] != profiles.HARD
    )


def get_eligible_modules(requests: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return one row per request and module that is neither excluded nor too hard."""
    catalog = Catalog(
        profiles.aggregate_module_outcomes(enrolments).select(
            "code_module", "difficulty"
        )
    )
    module = col("module")
    eligible = catalog.unfold(requests).filter(
        ~is_excluded(module) & suits_ability(module)
    )
    return eligible.select(*requests.columns, "module.*")


def safety_score() -> Column:
    """Score a module for cold starts, favouring high pass rates and low withdrawal rates."""
    return 0.6 * col("avg_pass_rate") - 0.4 * col("withdrawal_rate")


def recommend_safest_modules(
    requests: DataFrame, enrolments: DataFrame, key: str
) -> DataFrame:
    """Recommend the modules with the highest :func:`safety_score` for each request."""
    scores = profiles.aggregate_module_outcomes(enrolments).select(
        "code_module", safety_score().alias("score")
    )
    return _recommend_cold_start(requests, scores, key)


def recommend_most_passed_modules(
    requests: DataFrame, histories: DataFrame, key: str
) -> DataFrame:
    """Recommend the modules passed by the largest share of all students for each request."""
    pass_share = col("passers") / histories.agg(count("*")).scalar()
    scores = profiles.count_passing_students(histories).select(
        "code_module", pass_share.alias("score")
    )
    return _recommend_cold_start(requests, scores, key)


class Recommender(ABC):
    """Base class for ranking modules. Subclasses define the preference vector and scoring.

    ``modules`` must have ``code_module``, ``difficulty``, the cold-start ``fallback`` score and
    the columns listed in ``vector_cols``.
    """

    name: str

    def __init__(self, modules: DataFrame, vector_cols: Sequence[str]):
        self.axes = list(vector_cols)
        inv_norm = inverse_norm(struct("code_module", *vector_cols), vector_cols).alias(
            "to_unit"
        )
        attributes = modules.select(
            "code_module", "difficulty", "fallback", *vector_cols, inv_norm
        )
        self.catalog = Catalog(attributes)

    @abstractmethod
    def history(self) -> Column:
        """Return the modules used to build a request's preference vector."""

    @abstractmethod
    def taste(self) -> Column:
        """Aggregate the history's ``module`` rows into a preference vector; null on cold start."""

    @abstractmethod
    def affinity(self, preference: Column, module: Column) -> Column:
        """Return the module's raw score for a preference vector."""

    def similarity(self, vector: Column, other: Column) -> Column:
        """Return the cosine similarity of two vectors."""
        return dot(vector, other, self.axes) * (vector["to_unit"] * other["to_unit"])

    def tastes(self, requests: DataFrame, key: str = "id_student") -> DataFrame:
        """Return each request's preference vector (``taste``), excluding cold starts."""
        request_histories = requests.select(
            key, "ability", _normalize_codes(self.history()).alias("history")
        )
        preferences = self.catalog.summarize(
            request_histories, "history", self.taste().alias("taste")
        )
        return preferences.select(key, "taste").dropna()

    def scores(self, requests: DataFrame, key: str = "id_student") -> DataFrame:
        """Return the raw score of every module for each request, excluding cold starts."""
        preference = col("taste")
        module = col("module")
        pairs = self.catalog.unfold(self.tastes(requests, key))
        return pairs.select(
            key, "module.code_module", self.affinity(preference, module).alias("score")
        )

    def with_suggestions(
        self, requests: DataFrame, penalty: float = DIVERSITY_PENALTY
    ) -> DataFrame:
        """Add ``suggestions``: each request's ranked modules, with their score and method.

        A request with no preference vector or no eligible module is a cold start and is ranked by
        fallback score. Short lists are not padded. Ties are broken by ascending module code.
        """

        def rank_modules(contexts: DataFrame) -> DataFrame:
            preferences = self.catalog.summarize(
                contexts, "history", self.taste().alias("taste")
            )
            top_modules = self.catalog.shortlist(preferences, self._rate)
            return top_modules.select(
                *_REQUEST_CONTEXT_COLUMNS,
                self._suggestions(penalty).alias("suggestions"),
            )

        return compute_per_distinct_key(
            _with_request_context(requests, self.history()),
            _REQUEST_CONTEXT_COLUMNS,
            rank_modules,
        )

    def recommend(
        self,
        requests: DataFrame,
        key: str = "id_student",
        penalty: float = DIVERSITY_PENALTY,
    ) -> DataFrame:
        """Return one row per request and recommended module, with its rank, score and method."""
        return _explode_recommendations(self.with_suggestions(requests, penalty), key)

    def _rate(self, module: Column) -> Column:
        """Build a sort key that ranks personalised candidates ahead of cold-start fallbacks."""
        preference = col("taste")
        use_fallback = preference.isNull() | ~suits_ability(module)
        score = when(use_fallback, module["fallback"]).otherwise(
            self.affinity(preference, module)
        )
        negated_score = round_half_even(-score, TIE_DECIMALS)
        sort_key = struct(
            use_fallback.alias("cold"), negated_score, module.alias("module")
        )
        return when(~is_excluded(module), sort_key)

    def _suggestions(self, penalty: float) -> Column:
        """Return the candidates with the same cold-start flag as the first, with final scores.

        From rank 2 on, a score is discounted by the module's maximum similarity to higher-ranked
        modules. This signals low diversity but never re-ranks. Cold starts are not discounted.
        """

        def build_suggestion(candidate: Column, index: Column) -> Column:
            module = candidate["module"]
            use_fallback = candidate["cold"]
            higher_ranked = F.slice("picks", 1, index)["module"]
            max_similarity = array_max(
                transform(higher_ranked, lambda other: self.similarity(module, other))
            )
            discount = 1 - penalty * coalesce(max_similarity, lit(0.0))
            discounted_score = self.affinity(col("taste"), module) * discount
            score = when(use_fallback, module["fallback"]).otherwise(discounted_score)
            return struct(
                module["code_module"].alias("code_module"),
                round_half_even(score, SCORE_DECIMALS).alias("score"),
                when(use_fallback, COLD_START).otherwise(self.name).alias("method"),
            )

        is_cold_start = get("picks", 0)["cold"]
        return transform(
            F.filter("picks", lambda candidate: candidate["cold"] == is_cold_start),
            build_suggestion,
        )


class ContentRecommender(Recommender):
    """Recommends modules with profiles similar to those the student has passed.

    Cold starts fall back to the modules with the highest safety score.
    """

    name = "content"

    def __init__(self, course_profiles: DataFrame):
        scaled_cols = {name: f"{name}_std" for name in profiles.MODULE_FEATURES}
        imputed, _ = materialize_summary(
            course_profiles.fillna(0, profiles.MODULE_FEATURES)
        )
        modules = standardize(imputed, scaled_cols).withColumn(
            "fallback", safety_score()
        )
        super().__init__(modules, list(scaled_cols.values()))

    @classmethod
    def fit(cls, enrolments: DataFrame, courses: DataFrame) -> "ContentRecommender":
        """Build the recommender from the profiles of all modules with enrolments."""
        return cls(profiles.build_course_profiles(enrolments, courses))

    def history(self) -> Column:
        """Return ``known_modules`` if not null (even if empty), otherwise the passed modules."""
        return coalesce("known_modules", "passed")

    def taste(self) -> Column:
        """Average the vectors of the history's modules, ignoring any not in the catalog."""
        mean = struct(
            *[avg(f"module.{col_name}").alias(col_name) for col_name in self.axes]
        )
        vector = mean.withField("to_unit", inverse_norm(mean, self.axes))
        return when(count("module") > 0, vector)

    def affinity(self, preference: Column, module: Column) -> Column:
        """Return the cosine similarity of the preference vector and the module vector."""
        return self.similarity(preference, module)

    def module_similarity(self) -> DataFrame:
        """Return the cosine similarity, from -1 to 1, of every pair of distinct modules."""
        left, right = col("this"), col("module")
        pairs = self.catalog.unfold(
            self.catalog.modules.select(struct("*").alias("this"))
        )
        return pairs.filter(left["code_module"] != right["code_module"]).select(
            "this.code_module",
            right["code_module"].alias("other_module"),
            clip(self.similarity(left, right), -1.0, 1.0).alias("similarity"),
        )


class CollaborativeRecommender(Recommender):
    """Recommends modules that tend to be passed together with those the student has passed.

    Known students with no passes score 0 on every module. New students get the most passed modules.
    """

    name = "collaborative"

    def __init__(self, factors: CourseFactors, module_outcomes: DataFrame):
        self.factors = factors
        factor_cols = [
            f"factor_{index + 1}" for index in range(factors.loadings.shape[1])
        ]
        columns_ddl = ", ".join(f"{name} double" for name in ["fallback", *factor_cols])
        rows = zip(factors.modules, factors.popularity, *factors.loadings.T)
        vectors = create_local_dataframe(
            module_outcomes.sparkSession, rows, f"code_module string, {columns_ddl}"
        )
        super().__init__(module_outcomes.join(vectors, "code_module"), factor_cols)

    @classmethod
    def fit(
        cls, enrolments: DataFrame, num_factors: int = 4
    ) -> "CollaborativeRecommender":
        """Build the recommender by factorising the student-module interaction matrix."""
        return cls(
            fit_course_factors(enrolments, num_factors),
            profiles.aggregate_module_outcomes(enrolments),
        )

    def history(self) -> Column:
        """Return the passed modules, ignoring ``known_modules``."""
        return col("passed")

    def taste(self) -> Column:
        """Compute the student's latent factors by summing those of the passed modules."""
        factor_sums = [
            coalesce(F.sum(f"module.{col_name}"), lit(0.0)).alias(col_name)
            for col_name in self.axes
        ]
        vector = struct(count("module").alias("passed_modules"), *factor_sums)
        return when(first("ability") != profiles.UNKNOWN, vector)

    def affinity(self, preference: Column, module: Column) -> Column:
        """Return the student-module entry of the reconstructed interaction matrix."""
        return dot(preference, module, self.axes)

    def student_factors(self, histories: DataFrame) -> DataFrame:
        """Return each student's value for each latent factor, numbered as in the factor report."""
        factor_values = array(*[f"taste.{col_name}" for col_name in self.axes]).cast(
            "array<double>"
        )
        preferences = self.tastes(build_student_requests(histories))
        exploded = preferences.select(
            "id_student", posexplode(factor_values).alias("component", "position")
        )
        return exploded.withColumn("component", col("component") + 1)


def recommend_hybrid(
    histories: DataFrame,
    content: ContentRecommender,
    collaborative: CollaborativeRecommender,
    list_size: int = DEFAULT_LIST_SIZE,
    content_weight: float = 0.3,
) -> DataFrame:
    """Recommend modules not yet passed by blending both scores, for students with at least one pass.

    Cosine similarities get less weight as they have several times the spread of collaborative scores.
    """
    factors = collaborative.catalog.modules.select("code_module", *collaborative.axes)
    catalog = Catalog(content.catalog.modules.join(factors, "code_module"))

    def build_sort_key(module: Column) -> Column:
        content_score = content.affinity(col("content"), module)
        collaborative_score = collaborative.affinity(col("collaborative"), module)
        sort_key = struct(
            (
                -content_weight * content_score
                - (1 - content_weight) * collaborative_score
            ).alias("cost"),
            module["code_module"].alias("code_module"),
            content_score.alias("content_score"),
            collaborative_score.alias("collaborative_score"),
        )
        return when(~is_excluded(module) & suits_ability(module), sort_key)

    def rank_modules(contexts: DataFrame) -> DataFrame:
        preference_exprs = content.taste().alias(
            "content"
        ), collaborative.taste().alias("collaborative")
        top_modules = catalog.shortlist(
            catalog.summarize(contexts, "history", *preference_exprs), build_sort_key
        )
        return top_modules.select(
            *_REQUEST_CONTEXT_COLUMNS, col("picks").alias("suggestions")
        )

    requests = build_student_requests(
        histories.filter(size("passed") > 0), list_size, exclude="passed"
    )
    recommendations = compute_per_distinct_key(
        _with_request_context(requests, col("passed")),
        _REQUEST_CONTEXT_COLUMNS,
        rank_modules,
    )
    ranked = _explode_recommendations(recommendations, "id_student")
    return ranked.withColumn("blended_score", -col("cost")).drop("cost")


def _recommend_cold_start(
    requests: DataFrame, scores: DataFrame, key: str
) -> DataFrame:
    def build_sort_key(module: Column) -> Column:
        sort_key = struct(
            round_half_even(-module["score"], TIE_DECIMALS).alias("cost"),
            module["code_module"].alias("code_module"),
            round_half_even(module["score"], SCORE_DECIMALS).alias("score"),
        )
        return when(~is_excluded(module), sort_key)

    def rank_modules(contexts: DataFrame) -> DataFrame:
        return (
            Catalog(scores)
            .shortlist(contexts, build_sort_key)
            .withColumnRenamed("picks", "suggestions")
        )

    normalized_requests = requests.withColumn(
        "exclude_modules", _normalize_codes(col("exclude_modules"))
    )
    recommendations = compute_per_distinct_key(
        normalized_requests, ["exclude_modules", "list_size"], rank_modules
    )
    return _explode_recommendations(recommendations, key).drop("cost")


def _normalize_codes(codes: Column) -> Column:
    """Return a sorted, deduplicated, non-null array of module codes so equal sets compare equal."""
    return sort_array(array_distinct(array_compact(coalesce(codes, array()))))


def _with_request_context(requests: DataFrame, history: Column) -> DataFrame:
    return requests.withColumns(
        {
            "history": _normalize_codes(history),
            "exclude_modules": _normalize_codes(col("exclude_modules")),
        }
    )


def _explode_recommendations(recommendations: DataFrame, key: str) -> DataFrame:
    """Explode ``suggestions`` into one row per recommendation, with its ``rec_rank``.

    An inner explode would make Spark add an empty-array filter that recomputes the whole ranking.
    """
    id_cols = list(dict.fromkeys([key, "id_student"]))
    exploded = recommendations.select(
        *id_cols, posexplode_outer("suggestions").alias("place", "suggestion")
    )
    rank = (col("place") + 1).alias("rec_rank")
    return exploded.filter(isnotnull("place")).select(*id_cols, rank, "suggestion.*")
