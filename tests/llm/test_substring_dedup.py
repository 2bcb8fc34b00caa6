import random
from collections import Counter

import pytest

from cohortlens.llm.count_min import filter_probable_duplicates
from cohortlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split, table


def brute_force_dedup(rows, window):
    def enumerate_ngrams(text):
        words = split(text)
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_indices
        ]
        yield doc_id, tuple(remaining_words), len(split(text)), len(removed_indices)


def assert_equals_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(table(spark, rows), window, **options).collect()
    actual = (
        (row.doc_id, tuple(split(row.text)), row.n_words, row.n_removed)
        for row in result
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))
    assert all(row[:2] in rows for row in result if row.n_removed == 0)


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(20_000)]
    keys_df = table(
        spark, [(key,) for key in keys + keys[:300] + keys[:1] * 9000], "key long"
    )
    candidates = {
        row.key
        for row in filter_probable_duplicates(
            keys_df, "key", blocks_per_tile=256
        ).collect()
    }
    assert set(keys[:300]) <= candidates and len(candidates) < 400


def test_dedup_matches_brute_force(spark):
    passage = generate_text(0, 120).split()
    texts = [
        f"{generate_text(n, n)}\n{' '.join(passage[n : n + length])}\t{generate_text(-n, 7)}"
        for n, length in enumerate([49, 49, 50, 50, 51, 100, 49, 50, 51, 110], start=1)
    ]
    repeated_text = f"{generate_text(50, 60)} and {generate_text(50, 60)}"
    texts += [*EDGE_CASE_TEXTS, repeated_text, repeated_text, "la " * 70, "la " * 60]
    texts += [generate_text(60, 20_000), generate_text(60, 30_000)]
    rows = [*enumerate(texts), (5, texts[5]), (None, repeated_text)]
    rows += [(5, generate_text(70, 80)), (99, generate_text(70, 80))]
    assert_equals_brute_force(spark, rows[::-1], 50)


@pytest.mark.parametrize("window, keys_per_block", [(1, 8), (7, 100_000)])
def test_dedup_is_exact_across_window_sizes_and_with_saturated_sketch(
    spark, window, keys_per_block
):
    rng = random.Random(window)
    rows = [
        (n - 20, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(60)
    ]
    assert_equals_brute_force(spark, rows, window, keys_per_block=keys_per_block)


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "b c d", "k", None, 1, 9), (2, " a\n\nb  c\td é\nf", None, "r", 2, 9)]
    schema = "doc_id int, text string, key string, runs string, owned int, n_words int"
    docs_df = table(spark, rows, schema)
    assert sorted(remove_repeated_passages(docs_df, window=3).collect()) == [
        (1, "b c d", "k", None, 1, 3, 0),
        (2, " a\n\né\nf", None, "r", 2, 6, 3),
    ]
