"""SentencePiece-style encoding by unigram Viterbi search (Kudo, 2018), with lossless decoding.

Each text is prefixed with a space and segmented to maximise the sum of its pieces' log scores.
The whitespace marker in a piece represents a space. Out-of-vocabulary characters fall back to byte
pieces. Texts are not normalised, so decoding reproduces the input exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cohortlens.llm.buffers import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
    slice_texts,
)
from cohortlens.llm.double_array import DoubleArrayTrie
from cohortlens.llm.token_memo import MEMO_SLICE_BYTES, TokenCache, to_id_lists
from cohortlens.runtime.arrow import broadcast_with_code

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_REPLACEMENT_BYTES = "�".encode()
_FALLBACK_ID = -1
_DECODE_SLICE_IDS = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary stored as flat arrays; its size is independent of the corpus."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    spans_words: bool

    @classmethod
    def from_file(cls, path: str, ranked: bool = False) -> "PieceModel":
        """Load the vocabulary of a SentencePiece model with byte fallback.

        A BPE model's scores only encode merge order. With ``ranked``, the n-th piece is instead
        assigned the log of a probability proportional to 1/n, following Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_bytes, byte_ids, normal_ids = [], {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[piece_bytes[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(
                    _REPLACEMENT_BYTES if model.is_unknown(piece_id) else b""
                )
            else:
                piece_bytes.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_ids += [] if model.is_unused(piece_id) else [piece_id]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte pieces to fall back on")

        scores = np.zeros(len(model))
        zipf = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = (
            np.log(zipf / zipf.sum()) if ranked else model.get_score(normal_ids)
        )
        return cls(
            DoubleArrayTrie.build(
                {piece_bytes[piece_id]: piece_id for piece_id in normal_ids}
            ),
            np.append(scores, scores.min() - FALLBACK_PENALTY),
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            pa.array([*piece_bytes, _REPLACEMENT_BYTES], pa.large_binary()),
            any(b" " in piece_bytes[piece_id].lstrip(b" ") for piece_id in normal_ids),
        )

    def encode(self, texts: pa.Array, cache: TokenCache) -> pa.Array:
        """Encode each text as token ids. ``cache`` must not be shared with another model."""
        chunks = []
        for rows in slice_texts(texts, MEMO_SLICE_BYTES):
            data, offsets = to_utf8_buffers(texts[rows])
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], 0x20)
            splits = np.zeros(len(data), bool)
            splits[1:] = (
                (data[1:] == 0x20) & (data[:-1] != 0x20) & (not self.spans_words)
            )
            chunks.append(
                cache.encode(
                    data,
                    offsets + lengths_to_offsets(non_empty),
                    splits,
                    self.best_paths,
                )
            )
        return _concat_with_null_mask(chunks, texts.is_null())

    def best_paths(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's best segmentation, using a Viterbi search vectorised across words."""
        data, offsets = to_utf8_buffers(words)
        word_start = np.repeat(offsets[:-1], np.diff(offsets))
        starts, ends, pieces = self._lattice(data, offsets)
        depths = starts - word_start[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        scores = self.scores[pieces]
        depth_offsets = np.unique(lengths_to_offsets(np.bincount(depths)))

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for lo, hi in pairwise(depth_offsets.tolist()):
            path_scores = scores[lo:hi] + (best_scores[starts[lo:hi]] if lo else 0.0)
            improved = np.flatnonzero(path_scores > best_scores[ends[lo:hi]])
            improved_ends = ends[lo + improved]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                lo + improved,
            )

        on_path = np.zeros(len(data) + 1, bool)
        cursors = offsets[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = starts[backpointers[cursors]]
            cursors = cursors[cursors > word_start[cursors]]
        path = backpointers[on_path]
        starts = starts[path]
        ends = ends[path]
        pieces = pieces[path]
        counts = np.where(pieces == _FALLBACK_ID, ends - starts, 1)
        positions = concat_ranges(starts, counts)
        ids = np.repeat(pieces, counts)
        ids = np.where(ids == _FALLBACK_ID, self.byte_ids[data[positions]], ids)
        return to_id_lists(ids, np.searchsorted(positions, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        for rows in slice_by_size(lengths_to_offsets(counts), _DECODE_SLICE_IDS):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
            replacement_id = len(self.spellings) - 1
            piece_bytes = self.spellings.take(
                np.where((ids < 0) | (ids > replacement_id), replacement_id, ids)
            )
            data, offsets = to_utf8_buffers(piece_bytes)
            joined = to_binary_array(
                data, offsets[lengths_to_offsets(counts[rows])]
            ).to_pylist()
            texts += [
                text.removeprefix(b" ").decode(errors="replace") for text in joined
            ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every lattice edge, including byte-fallback edges."""
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        edges = list(self.trie.matches(data, char_starts, word_ends))
        fallback_ends = np.zeros(len(data), np.int64)
        fallback_ends[char_starts] = np.append(char_starts[1:], len(data))
        for starts, ends, _ in edges[:4]:
            fallback_ends[starts[fallback_ends[starts] == ends]] = 0
        fallback_starts = np.flatnonzero(fallback_ends)
        fallback_ids = np.full(len(fallback_starts), _FALLBACK_ID, np.int32)
        edges.append((fallback_starts, fallback_ends[fallback_starts], fallback_ids))
        return [np.concatenate(column) for column in zip(*edges, strict=True)]


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text as ``ids_col``, replacing any column of that name.

    Null text yields null, and empty text yields an empty array. A literal whitespace marker is
    encoded as bytes so that it does not decode to a space. Ties go to the segmentation with the
    longest final piece. Rows are processed independently, without a shuffle.
    """
    broadcast_state = broadcast_with_code(docs.sparkSession, (model, TokenCache()))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        piece_model, cache = broadcast_state.value
        return piece_model.encode(texts, cache)

    return docs.withColumn(ids_col, encode(col(text_col).cast("string")))


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each list of token ids into ``text_col``, replacing any column of that name.

    A null list yields null, and control pieces are skipped. The unknown piece, null ids,
    out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_model = broadcast_with_code(df.sparkSession, model)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(id_lists)

    return df.withColumn(text_col, decode(col(ids_col)))


def _concat_with_null_mask(
    chunks: Sequence[pa.LargeListArray], is_null: pa.Array
) -> pa.ListArray:
    id_lists = pa.chunked_array(chunks, pa.large_list(pa.int32())).combine_chunks()
    offsets = lengths_to_offsets(id_lists.value_lengths()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, id_lists.flatten(), mask=is_null)
