"""Hashed binary features for word n-grams and word-shape n-grams.

Words capture topic and phrasing. Shapes, such as "capitalised, ends in a comma" or "repeats the
previous word", capture surface form in any language, even when every word is out of vocabulary.
"""

import numpy as np
import pyarrow as pa

from cohortlens.llm.buffers import Words, mix64, to_utf8_buffers

# Maximum n-gram order for each feature family: words, then shapes.
FAMILY_ORDERS = (2, 3)

# ASCII character classes. All other bytes are treated as lowercase letters.
_CHAR_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"#$%&*+/<=>@\\^_`{|}~",
)
_CHAR_CLASS_BITS = np.ones(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES, start=1):
    _CHAR_CLASS_BITS[list(_members)] = 1 << _number


def feature_count(hash_bits: int) -> int:
    """Return the number of features. Feature f belongs to family ``f >> hash_bits``."""
    return len(FAMILY_ORDERS) << hash_bits


def ngram_indicators(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs of whole texts, in ascending order."""
    words = Words.of(texts)
    hashes = words.hashes()
    rows = words.owners
    dim = feature_count(hash_bits)
    pairs = []
    for family, tokens in enumerate((hashes, _word_shapes(words, hashes, rows))):
        ngrams = mix64(tokens)
        for offset in range(FAMILY_ORDERS[family]):
            ngrams = mix64(ngrams[:-1] + tokens[offset:]) if offset else ngrams
            features = (ngrams >> np.uint64(64 - hash_bits)).astype(np.int64) + (
                family << hash_bits
            )
            pairs.append(
                (rows[offset:] * dim + features)[rows[offset:] == rows[: len(ngrams)]]
            )
    pairs = np.sort(
        np.concatenate(pairs).astype(np.min_scalar_type(-len(texts) * dim - 1))
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], dim)


def _word_shapes(words: Words, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Encode each word's first, last and combined character classes, plus a repeated-word flag."""
    data, offsets = to_utf8_buffers(words.strings)
    char_classes = _CHAR_CLASS_BITS[data]
    shapes = np.zeros((len(hashes), 8), np.uint8)
    shapes[:, 0], shapes[:, 1] = (
        char_classes[offsets[:-1]],
        char_classes[offsets[1:] - 1],
    )
    shapes[:, 2] = np.bitwise_or.reduceat(char_classes, offsets[:-1])
    shapes[1:, 3] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    return shapes.view("<u8").ravel()
