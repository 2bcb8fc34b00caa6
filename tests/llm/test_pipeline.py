"""Tests for the corpus pipeline and queries. All documents and email addresses are synthetic."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import queries
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
}


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, byte_bpe):
    clean = generate_text(1, 80)
    passage = generate_text(2, 60)
    prefix = generate_text(3, 70)
    texts = [
        clean,
        clean.title(),
        passage,
        f"{prefix} {passage}",
        f"{generate_text(4, 30)} ann@x.org",
    ]
    rows = [
        (i, text, None, "web", None, "n", "s")
        for i, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [rows[0], (None, generate_text(5, 30), "en", None, 1, None, None)]
    docs = input_df = table(
        spark, rows, SCHEMAS["documents"] + ", n_words string, spans string"
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        row_counts.append(docs.count())
    assert row_counts == [7, 4, 4, 4]
    expected = {
        0: clean,
        2: passage,
        3: f"{prefix} ",
        4: f"{generate_text(4, 30)} [EMAIL]",
    }
    assert sorted(docs.collect()) == [
        (doc_id, text, None, "web", len(text), "n", "s")
        for doc_id, text in expected.items()
    ]

    tokenizer = Tokenizer.from_file(byte_bpe)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces} == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)
    all_queries = [
        corpus_pipeline.run,
        queries.near_duplicate_components,
        queries.nearest_embeddings,
        queries.quality_scores,
        queries.personal_data_spans,
        queries.page_main_texts,
        queries.quality_rule_verdicts,
        queries.repeated_passage_cuts,
        queries.piece_round_trips,
        queries.packed_pieces,
    ]
    tasks = [
        lambda query=query: query(spark, data_dir).collect() for query in all_queries
    ]
    assert run_concurrently(spark, tasks) == [[]] * len(all_queries)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_credentials_add_spans_without_changing_digest(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    data_dir = write_tables(
        spark, tmp_path, documents=[(1, "token=madeup12 a@b.c", None, None, 20)]
    )
    assert queries.personal_data_spans(spark, data_dir).collect() == [
        (
            1,
            1,
            0,
            0,
            0,
            sha256("email:15:20"),
            "secret:6:14,email:15:20",
            "token=[SECRET] [EMAIL]",
        )
    ]


@pytest.mark.parametrize(
    "query, of_null, of_text",
    [
        (
            queries.repeated_passage_cuts,
            (0, 0, sha256("")),
            (3, 0, sha256("é\xa0 a@b.c #")),
        ),
        (
            queries.quality_rule_verdicts,
            (0, 0, 0, 0, 0, True, False),
            (3, 8, 1, 0, 0, True, False),
        ),
        (
            queries.personal_data_spans,
            (0, 0, 0, 0, sha256(""), "", None),
            (1, 0, 0, 0, sha256("email:5:10"), "email:5:10", "\té\xa0 \n[EMAIL]\x0b# "),
        ),
    ],
)
def test_digest_columns(spark, tmp_path, query, of_null, of_text):
    rows = [(1, None, None, None, None), (2, "\té\xa0 \na@b.c\x0b# ", None, None, None)]
    result_df = query(spark, write_tables(spark, tmp_path, documents=rows))
    assert sorted(result_df.collect()) == [(1, *of_null), (2, *of_text)]
