import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true

from cohortlens.llm import quality_rules
from cohortlens.llm.quality_rules import QualityRule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    split,
    table,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_measures(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    covered = {i + offset for i in repeat_starts for offset in range(8)}
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "a ", "b\n", "#é😀 ", "\n", " \n", "a\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(1, 30_000) + " " + generate_text(1, 20_000),
    ]
    result_df = quality_rules.evaluate_rules(
        table(spark, enumerate(texts)), report=METRIC_COLUMNS
    )
    assert result_df.select(*METRIC_COLUMNS).collect() == list(
        map(plain_measures, texts)
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_counts_words_without_letters_at_any_position(spark):
    texts = ["1 2\t3", "1", "a1 1a -\n", "12  é 😀", *EDGE_CASE_TEXTS]
    result_df = quality_rules.evaluate_rules(
        table(spark, enumerate(texts)), report=["n_letterless"]
    )
    expected = [
        sum(not any(map(str.isalpha, word)) for word in split(text)) for text in texts
    ]
    assert [row.n_letterless for row in result_df.collect()] == expected


def test_filter_drops_low_quality_texts_and_preserves_columns(spark):
    clean = generate_text(1, 60)
    # One synthetic low-quality text per rule.
    low_quality = [
        generate_text(1, 19),
        f"{clean} {clean}",
        clean.replace(" ", "$$ "),
        "\n".join(f"{generate_text(n, 1)}\nmenu\nhome" for n in range(30)),
        " ".join(f"{word} {word}" for word in clean.split()),
        " ".join(f"{word} {i}" for i, word in enumerate(clean.split())),
        clean.upper(),
        " ".join(word * 5 for word in clean.split()),
    ]
    rows = [
        (None, text, "kept as is", None)
        for text in [clean, clean, *low_quality, *EDGE_CASE_TEXTS]
    ]
    docs = table(spark, rows, "doc_id long, text string, failed_rule string, row int")
    assert quality_rules.filter_by_rules(docs).collect() == rows[:2]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        QualityRule(
            "dear",
            lambda text: (text["n_repeat_words"] >= 0) & (text["n_words"] % 2 == 0),
        ),
        QualityRule("dear_and_idle", lambda text: text["n_repeat_words"] < 0),
        QualityRule("cheap", lambda text: text["n_words"] % 2 == 0),
    ]
    docs = table(
        spark, [(n, generate_text(n, 5000 + n)) for n in range(80)], partitions=1
    )
    profiles = quality_rules.profile_rules(docs, rules)
    assert [profile.rule.name for profile in profiles] == [
        "cheap",
        "dear",
        "dear_and_idle",
    ]
    assert [round(profile.rejection_rate, 1) for profile in profiles] == [0.5, 0.5, 0.0]


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    raising_rule = QualityRule(
        "trap", lambda text: assert_true(text["n_words"] >= 20).isNotNull()
    )
    docs = table(spark, [(1, "short"), (2, generate_text(1, 30))])
    result_df = quality_rules.evaluate_rules(
        docs, [quality_rules.BASE_RULES[0], raising_rule], sample_rows=0
    )
    assert [row.failed_rule for row in result_df.collect()] == ["too_few_words", None]
