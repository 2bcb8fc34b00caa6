from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import token_memo
from cohortlens.llm.tokenizing import BYTE_BPE_FILE, TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "<|endoftext|>",
]
COMMON_FRAGMENTS = [" the", "é", " É", "12", "!", "x"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + COMMON_FRAGMENTS) | st.text(max_size=3)
)


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def assert_same_ids(request):
    path = resolve_tokenizer_path(request.param)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    reference_tokenizer = Tokenizer.from_file(path)

    def assert_ids_match(texts):
        batches = encoder.encode(pa.array(texts, pa.string()))
        assert [ids for _, id_lists in batches for ids in id_lists.to_pylist()] == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]

    return assert_ids_match


@given(texts=st.lists(TEXT_STRATEGY.map("".join), max_size=6))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encodes_edge_case_and_long_texts_with_full_cache(assert_same_ids, monkeypatch):
    monkeypatch.setattr(token_memo, "MAX_REMEMBERED", 50)
    for seed in (1, 2, 1):
        assert_same_ids(
            [*EDGE_CASE_TEXTS, generate_text(seed, 5000), " " + "ab" * 5000, " " * 3000]
        )
