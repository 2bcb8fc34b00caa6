"""Cache token ids per worker. Most words repeat, so this avoids tokenising them again."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortlens.llm.buffers import to_binary_array, slice_by_size, to_utf8_buffers

MAX_REMEMBERED = 250_000
# Every call re-indexes the cached words, so use large slices to amortise that cost.
MEMO_SLICE_BYTES = 2 << 20

_FRESH_SLICE_BYTES = 256 << 10


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
    """Split a flat array of token ids into lists at the given offsets."""
    return pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


class TokenCache:
    """A bounded cache mapping byte strings to token ids for a single tokenizer."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        tokenize: Callable[[pa.Array], pa.LargeListArray],
    ) -> pa.LargeListArray:
        """Encode the texts delimited by ``offsets``. ``split_mask`` flags each word's first byte."""
        bounds = np.append(split_mask, True)
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, bounds)]
        ).dictionary_encode()
        cache_misses = encoded.dictionary[n_cached:]
        chunks = slice_by_size(to_utf8_buffers(cache_misses)[1], _FRESH_SLICE_BYTES)
        ids = pa.concat_arrays(
            [self._ids, *(tokenize(cache_misses[chunk]) for chunk in chunks)]
        )
        # Keep the earliest entries, since the words seen first tend to be the most frequent.
        capacity = (
            np.searchsorted(to_utf8_buffers(encoded.dictionary)[1], 16 * MAX_REMEMBERED)
            - 1
        )
        capacity = min(capacity, MAX_REMEMBERED)
        self._words, self._ids = encoded.dictionary[:capacity], ids[:capacity]

        ids_by_word = ids.take(encoded.indices[n_cached:])
        return to_id_lists(
            ids_by_word.values,
            ids_by_word.offsets.take(np.searchsorted(bounds, offsets)),
        )
