from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import packing
from cohortlens.llm.packing_plan import plan_layouts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def assert_gapless(pieces, capacity):
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@given(st.dictionaries(st.integers(1, 40), st.integers(0, 9) | st.integers(0, 10**12)))
@settings(deadline=None, max_examples=300)
def test_every_piece_is_assigned_exactly_once(histogram):
    assigned_counts = Counter()
    for layout, num_sequences in plan_layouts(histogram, 40).items():
        assert 0 < sum(layout) <= 40 and num_sequences > 0
        for length in layout:
            assigned_counts[length] += num_sequences
    assert assigned_counts == +Counter(histogram)


def test_exact_complements_outperform_plain_best_fit():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [22] * 6 + [24] * 6
    assert sum(plan_layouts(Counter(lengths), 100).values()) == 9
    lengths = [44, 44, 24, 24, 32, 32]
    assert plan_layouts(Counter(lengths), 100) == {(44, 32, 24): 2}
    assert best_fit_decreasing(lengths, 100) == 3


def test_short_pieces_fill_gaps_before_opening_new_sequences():
    assert plan_layouts({600: 100, 256: 100}, 1024) == {(600, 256): 100}


@pytest.mark.parametrize(
    "median, spread", [(700, 1.0), (400, 0.3), (60, 0.8), (300, 0.6)]
)
def test_plans_need_no_more_sequences_than_best_fit(median, spread):
    samples = np.random.default_rng(0).lognormal(np.log(median), spread, 2000)
    lengths = (samples.astype(int) % 1024 + 1).tolist()
    assert sum(plan_layouts(Counter(lengths), 1024).values()) <= best_fit_decreasing(
        lengths, 1024
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, 0, 7 if n % 2 else 1 + n % 64, -1) for n in range(3000)]
    pieces = table(spark, rows, "doc_id long, piece int, length long, rank int")
    packed = packing.pack_pieces(pieces, 64).collect()
    assert assert_gapless(packed, 64) == sum(
        plan_layouts(Counter(r[2] for r in rows), 64).values()
    )
    assert sorted(row[:4] for row in packed) == rows
    assert sorted(packing.pack_pieces(pieces.repartition(5), 64).collect()) == sorted(
        packed
    )


def test_documents_round_trip_through_packed_sequences(spark, byte_bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (30, 31, 32, 63, 64)),
        generate_text(1, 5000),
    ]
    rows = [(i, text, None, "o") for i, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", 1, None)]
    docs = table(spark, rows, "doc_id long, text string, length int, offset string", 1)
    packed = packing.pack_documents(docs, byte_bpe, capacity=32)
    pieces = packed.collect()
    assert_gapless(pieces, 32)

    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -32))):
            expected[
                doc_id,
                piece_index,
                max(0, end - 32),
                tuple(ids[max(0, end - 32) : end]),
            ] += 1
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed).collect()
    }
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset :][: p.length]),
        )
        for p in pieces
    )


def test_piece_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="1..8"):
        plan_layouts({9: 1}, 8)
