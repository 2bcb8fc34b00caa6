"""Heuristic quality rules, run as a short-circuit cascade of built-in Spark functions.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of
rejections per unit cost, stopping at a document's first failure. The order affects runtime and
which failed rule is reported, but never whether a document is kept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    reflect,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortlens.llm.columns import (
    WORD_PATTERN,
    let,
    unique_column_name,
    text_or_empty,
    split_words,
)

REPEAT_WINDOW = 8
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class TextMetrics:
    """A text and its words. Indexing by name returns one of :data:`METRICS`, computed on demand."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name] if name in self.known else METRICS[name](self).cast("long")
        )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_non_alpha_words(text: Column) -> Column:
    return regexp_count(concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)"))


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Hashing a subset of each n-gram's words is enough to rule out repeats in most texts. Full
    n-grams are only built and compared for the remaining texts.
    """

    def hash_ngram(word: Column, i: Column) -> Column:
        return xxhash64(
            word, *(get(words, i + offset) for offset in range(1, REPEAT_WINDOW, 2))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)
            after = get(sorted_ngrams, i + 1)
            return (ngram["window"] == before["window"]) | (
                ngram["window"] == after["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        ngram = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(ngram.alias("window"), start.alias("start"))

    ngrams = transform(sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_ngram)
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    may_repeat = let(transform(words, hash_ngram), _count_duplicates) > 0
    return when((size(words) > REPEAT_WINDOW) & may_repeat, exact_count).otherwise(0)


METRICS: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda t: size(t.words),
    "word_chars": lambda t: length(array_join(t.words, "")),
    "n_symbols": lambda t: regexp_count(t.text, lit("[#*$%&|<>]")),
    "n_capitals": lambda t: regexp_count(t.text, lit(r"\p{Lu}")),
    "n_letterless": lambda t: _count_non_alpha_words(t.text),
    "n_lines": lambda t: size(_non_blank_lines(t.text)),
    "n_dup_lines": lambda t: let(_non_blank_lines(t.text), _count_duplicates),
    "n_echoed_words": lambda t: _count_consecutive_repeats(t.words),
    "n_repeat_words": lambda t: _count_repeated_ngram_words(t.words),
}


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true when a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[TextMetrics], Column]:
    return lambda text: 100 * text[numerator] > percent * text[denominator]


BASE_RULES = (
    QualityRule("too_few_words", lambda text: text["n_words"] < 20),
    QualityRule("repeated_phrases", _exceeds_percent("n_repeat_words", 30, "n_words")),
)
# Based on the filters of Rae et al. (2021), with looser thresholds to support multiple languages.
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("too_many_symbols", _exceeds_percent("n_symbols", 20, "n_words")),
    QualityRule("repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    QualityRule("echoed_words", _exceeds_percent("n_echoed_words", 30, "n_words")),
    QualityRule(
        "words_without_letters", _exceeds_percent("n_letterless", 35, "n_words")
    ),
    QualityRule("mostly_capitals", _exceeds_percent("n_capitals", 50, "word_chars")),
    QualityRule(
        "odd_word_length",
        lambda t: ~try_divide(t["word_chars"], t["n_words"]).between(2, 15),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean runtime per document, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    nanoseconds: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
    seed: int = 42,
) -> list[RuleProfile]:
    """Profile each rule on a random sample and sort by rejections per unit cost, descending.

    Metrics in ``report`` are computed for every document anyway, so they are excluded from rule
    cost. Rates are smoothed so that rules with no rejections in the sample are ordered by cost.
    """

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: QualityRule, text: TextMetrics) -> Column:
        is_rejected = rule.rejects(text).alias("rejects")
        return struct(
            nano_time().alias("began"), is_rejected, nano_time().alias("ended")
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)
    trials = _with_text_metrics(
        text_col, report, lambda text: array(*(time_rule(r, text) for r in rules))
    )
    stats = (
        sample.select(posexplode(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(
            expr("(count_if(trial.rejects) + 0.5D) / (count(*) + 1)"),
            expr("greatest(avg(trial.ended - trial.began), 1D)"),
        )
    )
    stats_by_rule = {rule_idx: (rate, cost) for rule_idx, rate, cost in stats.collect()}
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(i, (0.0, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda profile: -profile.rejection_rate / profile.nanoseconds
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> DataFrame:
    """Add the metrics named in ``report`` and a ``failed_rule`` column (null if all rules pass).

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows and
    nulls in other columns have no effect. Null text has no words, and a rule that evaluates to null
    passes. Output columns replace existing columns of the same name; empty input yields no rows.
    """
    ordered_rules = [
        profile.rule
        for profile in profile_rules(docs, rules, report, sample_rows, text_col)
    ]

    def build_result(text: TextMetrics) -> Column:
        first_failed = coalesce(
            *(when(rule.rejects(text), rule.name) for rule in ordered_rules)
        )
        metrics = (text[name].alias(name) for name in report)
        return array(struct(*metrics, first_failed.alias("failed_rule")))

    # Use a generator (explode) so the result is computed once, regardless of downstream filters.
    result_col = unique_column_name(docs, "outcome")
    evaluated = docs.withColumn(
        result_col, explode_outer(_with_text_metrics(text_col, report, build_result))
    )
    fields = {name: col(result_col)[name] for name in (*report, "failed_rule")}
    return evaluated.withColumns(fields).drop(result_col)


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass all rules in :func:`evaluate_rules`, with their columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    evaluated = evaluate_rules(wrapped, rules, sample_rows=sample_rows)
    return evaluated.filter("failed_rule IS NULL").select("row.*")


def _with_text_metrics(
    text_col: str, report: Sequence[str], body: Callable[[TextMetrics], Column]
) -> Column:
    """Evaluate ``body`` with the text's words and reported metrics computed only once."""
    text = text_or_empty(text_col)

    def bind_words(words: Column) -> Column:
        def bind_metrics(values: Column) -> Column:
            return body(
                TextMetrics(
                    text, words, {name: values[i] for i, name in enumerate(report)}
                )
            )

        return let(
            array(*(TextMetrics(text, words)[name] for name in report)), bind_metrics
        )

    return let(split_words(text), bind_words)
