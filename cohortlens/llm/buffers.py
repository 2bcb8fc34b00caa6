"""Zero-copy NumPy views of Arrow buffers for vectorised text processing within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working memory is tens of times the input text size, so batches are split to about this size.
SLICE_BYTES = 2 << 20


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and n + 1 offsets of n texts, treating null as empty."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and its offsets in an Arrow binary array without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous items to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes without splitting any text."""
    return slice_by_size(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), size
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of text."""
    for batch in batches:
        for row_slice in slice_texts(batch[text_col], size):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows. Larger batches are not split."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffered)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, where word i is ``data[starts[i]:ends[i]]``.

    Text t contains the words from index ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    strings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace."""
        data, offsets = to_utf8_buffers(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        strings = to_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts))
        return cls(data, starts, ends, np.searchsorted(starts, offsets), strings)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Return space-joined phrases of ``lengths`` words from the word indices in ``starts``."""
        space = pa.scalar(b" ", pa.large_binary())
        empty = pa.scalar(b"", pa.large_binary())
        joined, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(self.strings, empty, space)
        )
        joined = joined.tobytes()
        spans = zip(
            offsets[starts].tolist(),
            (offsets[starts + lengths] - 1).tolist(),
            strict=True,
        )
        return (joined[start:end] for start, end in spans)
