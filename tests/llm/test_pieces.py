import random
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import pieces
from cohortlens.llm.double_array import DoubleArrayTrie
from cohortlens.llm.token_memo import TokenCache
from cohortlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.from_file(
        resolve_tokenizer_path(pieces.PIECE_MODEL_FILE), ranked=True
    )


def encode(model, texts):
    return model.encode(pa.array(texts, pa.string()), TokenCache())


def build_unigram_model_proto(scores):
    """Build a SentencePiece unigram model protobuf with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal, unknown, byte = 1, 2, 6
    entries = [
        encode_piece("<unk>", 0, unknown),
        *(encode_piece(f"<0x{n:02X}>", 0, byte) for n in range(256)),
    ]
    entries += [encode_piece(text, score, normal) for text, score in scores.items()]
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=40), st.binary(max_size=10))
@settings(deadline=None)
def test_trie_finds_all_matches_at_every_offset(keys, noise):
    values = {key: i for i, key in enumerate(keys)}
    data = noise + b"".join(keys)
    offsets = np.arange(len(data))
    limits = np.full(len(data), len(data))
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(data, "u1"), offsets, limits
    )
    assert {edge for edges in matches for edge in zip(*edges, strict=True)} == {
        (offset, offset + len(key), values[key])
        for key in keys
        for offset in offsets
        if data.startswith(key, offset)
    }


@pytest.mark.parametrize("inner_letters", ["abcé", "abcé▁"])
def test_ids_match_sentencepiece_on_unigram_model(tmp_path, inner_letters):
    rng = random.Random(3)
    candidates = [
        rng.choice("▁abc") + "".join(rng.sample(inner_letters, n % 4))
        for n in range(150)
    ]
    # Exclude pieces with repeated letters: they can produce tied splits decided by rounding.
    vocabulary = sorted(
        text for text in {*candidates, "▁"} if len(set(text)) == len(text)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model_proto({text: -rng.uniform(1, 9) for text in vocabulary})
    )
    texts = [
        "".join(rng.choices("aabbccé  z😀", k=rng.randint(0, 30))) for _ in range(400)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode(pieces.PieceModel.from_file(str(path)), texts).to_pylist() == expected


def test_encoding_selects_highest_scoring_segmentation(model):
    scores = dict(
        zip(model.spellings.to_pylist()[259:-1], model.scores[259:-1], strict=True)
    )

    @cache
    def best_score(suffix):
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in scores
        ]
        return (
            max(
                scores[prefix] + best_score(suffix[len(prefix) :])
                for prefix in prefixes
            )
            if suffix
            else 0.0
        )

    texts = [generate_text(n, 5) for n in range(50)] + [
        "internationalisation   of  the Straße"
    ]
    for text, ids in zip(texts, encode(model, texts).to_pylist(), strict=True):
        assert model.scores[ids].sum() == pytest.approx(best_score(f" {text}".encode()))


@given(texts=st.lists(st.text() | st.text(" ▁a\n"), max_size=5))
@settings(deadline=None)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(encode(model, texts)).to_pylist() == texts


def test_invalid_ids_decode_to_replacement_character(model):
    id_lists = pa.array(
        [[1, 2], [0], [None], [-4], [10**6], [3 + 0xE4], None], pa.list_(pa.int64())
    )
    assert model.decode(id_lists).to_pylist() == ["", *["�"] * 5, None]


def test_round_trip_with_spark_and_sentencepiece_decoders(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "  two  ",
        generate_text(1, 50_000),
        "ab" * 10_000,
    ]
    docs = table(
        spark, [(None, t, "x") for t in texts], "doc_id long, text string, ids string"
    )
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert [row.text for row in rows] == texts
    assert [row.ids for row in rows[:2]] == [None, []]
    processor = sentencepiece.SentencePieceProcessor(
        resolve_tokenizer_path(pieces.PIECE_MODEL_FILE)
    )
    assert [processor.decode(row.ids) for row in rows[2:]] == texts[2:]
