import pytest
from tokenizers import Tokenizer

from cohortlens.llm.token_counts import (
    TokenTotals,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from cohortlens.llm.tokenizing import resolve_tokenizer_path
from cohortlens.runtime import files
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long, n_bytes long"


def test_counts_match_reference_tokenizers(spark, byte_bpe):
    tokenizer_paths = {
        "v1": byte_bpe,
        "v2": resolve_tokenizer_path("word_bpe_49k.json"),
    }
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 20_000)]
    rows = [(i or None, text, None, "en", -1) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, n_tokens int"
    docs_df = table(spark, rows, schema, partitions=1)
    expected = set()
    for version, path in tokenizer_paths.items():
        reference_tokenizer = Tokenizer.from_file(path)
        for doc_id, text, source, lang, _ in rows:
            n_tokens = len(
                reference_tokenizer.encode(text or "", add_special_tokens=False)
            )
            expected.add(
                (doc_id, source, lang, version, n_tokens, len((text or "").encode()))
            )
    assert set(count_tokens(docs_df, tokenizer_paths).collect()) == expected


def test_deltas_are_applied_exactly_once(spark, tmp_path, monkeypatch):
    def build_counts_df(*rows):
        return table(spark, rows, TOKEN_COUNTS_SCHEMA)

    doc1 = (1, "web", "en", "v1", 10, 40)
    doc2 = (2, "web", None, "v1", 5, 20)
    doc3 = (3, "books", "de", "v2", 7, None)
    updated_doc2 = (2, "web", "en", "v1", 8, 30)
    store = TokenTotals(spark, tmp_path)
    assert store.totals().isEmpty()
    assert store.commit(
        "day_1", build_insert_deltas(build_counts_df(doc1, doc1, doc2, doc3))
    )
    deltas_df = build_update_deltas(
        build_counts_df(doc2), build_counts_df(updated_doc2)
    ).union(build_delete_deltas(build_counts_df(doc3)))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        store.commit("day_2", deltas_df)
    assert store.totals().count() == 3

    restarted_store = TokenTotals(spark, tmp_path)
    assert restarted_store.commit("day_2", deltas_df) and not restarted_store.commit(
        "day_2", deltas_df
    )
    assert restarted_store.commit("day_3", build_insert_deltas(build_counts_df()))
    with pytest.raises(ValueError, match="never inserted"):
        restarted_store.commit("day_4", build_delete_deltas(build_counts_df(doc3)))
    assert restarted_store.batches() == ["day_1", "day_2", "day_3"]
    assert restarted_store.totals().collect() == [("web", "en", "v1", 3, 28, 110)]
    assert ("books", "de", "v2", 1, 7, 0) in restarted_store.totals(
        as_of="day_1"
    ).collect()
    assert (
        None,
        None,
        "v1",
        "tokenizer",
        3,
        28,
        110,
    ) in restarted_store.rollup().collect()
