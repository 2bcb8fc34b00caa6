"""All addresses, numbers, names and credentials in this module are synthetic test data."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from cohortlens.llm.identifiers import find_identifiers
from cohortlens.llm.sanitise import DisclosureLimits, sanitise
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, generate_text, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return sorted(
        (match.start(), priority, match.end(), pii_type)
        for priority, (pii_type, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    )


def find_pii_spans(spark, texts):
    rows = (
        table(spark, enumerate(texts)).select(find_identifiers(col("text"))).collect()
    )
    return [[span[:4] for span in row[0]] for row in rows]


def test_pii_spans_match_reference_regexes(spark):
    fragments = "a@b.c _d @ . 1.2.3.4 256 0007 4111111111111111 +1 (274) 555-9629 😀 é - 9 x".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, *"\n  "], k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "+1 (274) 555-9629",
        "1.2.3.99999999999",
        "+4111 1111 1117",
    ]
    expected = list(map(plain_spans, texts))
    assert {span[3] for spans in expected for span in spans} == set(PATTERNS)
    assert find_pii_spans(spark, texts) == expected


def test_long_inputs_avoid_overflow_and_excessive_backtracking(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    assert find_pii_spans(spark, texts) == [[], [], [], [(0, 0, 200_003, "email")]]


def test_masks_credentials_without_false_positives(spark):
    # These credentials are fake and only match the format of real ones.
    pem_label = "RSA PRIVATE KEY-----"
    expected_by_input = {
        'é😀 token = "0123456789abcdef"### on': 'é😀 token = "[SECRET]"### on',
        "DB_PASSWORD=made-up-1; go": "DB_PASSWORD=[SECRET]; go",
        "{'api-key': 'bWFkZSB1cA=='}": "{'api-key': '[SECRET]'}",
        f"id AKIA{'X' * 16}, ghp_{'x' * 36}.": "id [SECRET], [SECRET].",
        f"secret: xoxb-{'x1' * 6}": "secret: [SECRET]",
        "Bearer eyJmade.eyJup.sign": "Bearer [SECRET]",
        f"a\n-----BEGIN {pem_label}\nProc-Type: x\nmadeup\n-----END {pem_label}\nb": "a\n[SECRET]\nb",
    }
    non_secret_texts = [
        "Password: forgotten, 1 token = 4 letters",
        f"the monkey = 1234abcd and ASIA{'X' * 17}",
        f"It starts with -----BEGIN {pem_label} and goes on",
        "1 " + "token=" * 50_000,
        "eyJ-" * 50_000,
        f"-----BEGIN {pem_label}" + "a-" * 100_000,
    ]
    expected_by_input |= {text: text for text in non_secret_texts}
    actual = (
        sanitise(table(spark, enumerate(expected_by_input))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == list(expected_by_input.values())


@pytest.fixture(scope="module")
def corpus():
    email_texts = [
        f"😀 Write to jane@x.org, the Zyxwv of Springfield. {generate_text(n, 8)}"
        for n in range(4)
    ]
    clean_texts = [
        f"write to the spring of {generate_text(n, 8)}" for n in range(10, 50)
    ]
    duplicates = [f"Only here: Qwertz bob@y.org {generate_text(99, 8)}"] * 5
    many_ips = "é".join(f" {n % 256}.{n // 256}.0.1 " for n in range(3000))
    return [
        *email_texts,
        *clean_texts,
        *duplicates,
        "+4111 1111 1117 or 1.2.3.4@z.org!",
        many_ips,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def sanitised(spark, corpus):
    rows = [(i, None, text, "f", i, "s") for i, text in enumerate(corpus)]
    schema = "at int, doc_id long, text string, found string, digest int, spans string"
    docs_df = table(spark, rows, schema)
    result_df = sanitise(docs_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert result_df.columns == docs_df.columns
    return result_df.orderBy("at").collect()


def test_quasi_identifiers_are_generalised_or_redacted(sanitised):
    assert (
        sanitised[0].text
        == f"😀 Write to [EMAIL], the [REDACTED] of Spr*. {generate_text(0, 8)}"
    )
    assert [span.kind for span in sanitised[0].spans] == [
        "email",
        "removed",
        "generalised",
    ]


def test_added_spans_match_terms_reaching_pmi_threshold(sanitised, corpus):
    doc_terms = [set(re.findall(r"[^\W_]+", (text or "").lower())) for text in corpus]
    email_indices = [i for i, text in enumerate(corpus) if "jane@" in (text or "")]
    information_content = math.log(len(corpus) / len(email_indices))

    def compute_pmi(term):
        cooccurrences = sum(term in doc_terms[i] for i in email_indices)
        return cooccurrences >= 3 and information_content + math.log(
            cooccurrences / sum(term in t for t in doc_terms)
        )

    pmi_threshold = DisclosureLimits().threshold * information_content
    expected = {term for term in doc_terms[0] if compute_pmi(term) >= pmi_threshold}
    for i, row in enumerate(sanitised):
        added_terms = {
            corpus[i][s.start : s.end].lower()
            for s in row.spans
            if s.kind not in PATTERNS
        }
        assert added_terms == (
            expected - {"jane", "x"} if i in email_indices else set()
        )


def test_preserves_pii_spans_and_clean_rows(sanitised, corpus):
    assert len(sanitised) == len(corpus)
    for i, (row, text) in enumerate(zip(sanitised, corpus, strict=True)):
        pii_spans = [(s.start, s.end, s.kind) for s in row.spans if s.kind in PATTERNS]
        assert pii_spans == [
            (start, end, pii_type) for start, _, end, pii_type in plain_spans(text)
        ]
        assert (row.found, row.digest, row.doc_id) == ("f", i, None)
        assert not plain_spans(row.text) and (pii_spans or row.text == text)


def test_overlapping_and_numerous_spans_are_masked(sanitised):
    overlapping, many_ips = (
        row.text for row in sanitised[-len(EDGE_CASE_TEXTS) - 2 : -len(EDGE_CASE_TEXTS)]
    )
    assert overlapping == "[PHONE] or [EMAIL]!"
    assert many_ips == "é".join([" [IP] "] * 3000)


def test_masks_rare_identifier_fragments_even_in_single_document(spark):
    expected_by_input = {
        "Ask Qwertz Annabel: annabel.qwertz@mail.org": "Ask [REDACTED] Ann*: [EMAIL]",
        "Ring +1 (274) 555-9629, or 12745559629": "Ring [PHONE], or [REDACTED]",
        "Uniquely, mail the office at office@mail.org": "Uniquely, mail the office at [EMAIL]",
    }
    expected_by_input |= {
        text: text
        for text in (f"annual office mail {generate_text(n, 5)}" for n in range(30))
    }
    actual = (
        sanitise(table(spark, enumerate(expected_by_input))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == list(expected_by_input.values())
