"""Fuzzy hash keys based on the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its one-bit neighbours gives one or six codeword indices. Two words within distance 2 share a
neighbour, and therefore an index (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations, product

import numpy as np

from cohortlens.llm.buffers import mix64

CODE_BITS, CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
MAX_INDICES = 6
# The bit offset and width of each segment of a 64-bit fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A segment with at least this many bit errors cannot be matched and is excluded from the key.
_UNCORRECTABLE_ERRORS = 3
_MISSING_INDEX = 1 << CODE_BITS


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with up to ``max_flips`` bits set, ordered by popcount."""
    subsets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in bits) for bits in subsets]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


_CORRECTABLE_MASKS = np.array(bit_flip_masks(CODE_BITS, 3), np.int32)
_ERROR_BY_SYNDROME = _CORRECTABLE_MASKS[
    np.argsort(_compute_syndromes(_CORRECTABLE_MASKS))
]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _ERROR_BY_SYNDROME[_compute_syndromes(words)]) >> CHECK_BITS


def error_splits(max_distance: int) -> list[tuple[int, ...]]:
    """Enumerate the ways to distribute ``max_distance`` bit errors across the segments."""
    splits = product(range(max_distance + 1), repeat=len(SEGMENTS))
    valid = (split for split in splits if sum(split) == max_distance)
    return sorted(
        {
            tuple(min(errors, _UNCORRECTABLE_ERRORS) for errors in split)
            for split in valid
        }
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, key) arrays such that any two fingerprints within ``max_distance`` share a key.

    For each error split, a key combines the raw error-free segments with a Golay index of each
    remaining segment. At distance 2 this produces about 45 keys of 45 to 55 bits, so unrelated
    fingerprints rarely collide, even among billions.
    """
    key_parts = [
        _parts_by_errors(
            (fingerprints >> np.uint64(shift)) & np.uint64((1 << width) - 1), width
        )
        for shift, width in SEGMENTS
    ]
    all_rows, all_keys = [], []
    for split_id, split in enumerate(error_splits(max_distance), start=1):
        rows = np.arange(len(fingerprints))
        keys = np.full(len(fingerprints), split_id, np.uint64)
        for segment_parts, errors in zip(key_parts, split, strict=True):
            candidates = segment_parts[errors][rows]
            row, column = np.nonzero(candidates != _MISSING_INDEX)
            rows = rows[row]
            keys = mix64(keys)[row] ^ candidates[row, column].astype(np.uint64)
        all_rows.append(rows)
        all_keys.append(keys)
    return np.concatenate(all_rows), np.concatenate(all_keys)


def _parts_by_errors(segments: np.ndarray, width: int) -> list[np.ndarray]:
    """Return key parts for 0, 1, 2 and 3+ errors. Segments at that distance share at least one."""
    segments = segments.astype(np.int32)[:, None]
    decoded = decode(segments ^ np.array(bit_flip_masks(width, 1), np.int32))
    # Exactly one of two words at distance 1 has odd parity, so only it needs to probe neighbours.
    odd_parity = ((segments >> np.arange(width)) & 1).sum(
        axis=1, keepdims=True
    ) % 2 == 1
    one_error = _deduplicate_indices(np.where(odd_parity, decoded, decoded[:, :1]))
    return [segments, one_error, _deduplicate_indices(decoded), np.zeros_like(segments)]


def _deduplicate_indices(indices: np.ndarray) -> np.ndarray:
    indices = np.sort(indices, axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _MISSING_INDEX
    return np.sort(indices, axis=1)[:, :MAX_INDICES]
