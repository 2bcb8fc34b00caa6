"""Reproduce the seeded sampling and feature binning of Spark ML's trees.

Large fits use the same samples and bins, so a model does not depend on how its rows are aggregated.
"""

import math
import struct
from collections.abc import Iterator
from itertools import accumulate, islice, takewhile

import numpy as np

MAX_BINS = 32
BINNING_SAMPLE_SIZE = 10_000

_INT, _LONG = 2**32 - 1, 2**64 - 1


def sample_feature_subsets(
    seed: int, num_features: int, fraction: float
) -> Iterator[list[int]]:
    """Yield the candidate split features for each tree node, using reservoir sampling."""
    size = math.ceil(fraction * num_features)
    for node_seed in _generate_seeds(seed):
        reservoir = list(range(size))
        for feature, draw in zip(range(size, num_features), _uniform(node_seed)):
            if (index := int(draw * (feature + 1))) < size:
                reservoir[index] = feature
        yield reservoir


def sample_binning_rows(
    seed: int, partition_id: int, size: int, fraction: float
) -> Iterator[int]:
    """Sample a small ``fraction`` of a partition's ``size`` row indices for binning."""
    partition_seed = next(
        islice(_generate_seeds(_to_int32(next(_xorshift(seed)))), partition_id, None)
    )
    gaps = (
        int(math.log(max(draw, 5e-11)) / math.log1p(-fraction))
        for draw in _uniform(partition_seed)
    )
    return takewhile(
        lambda index: index < size, accumulate(gaps, lambda index, gap: index + gap + 1)
    )


def compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split a feature's sampled values into bins of roughly equal weight.

    Any ``expected_weight`` not accounted for by non-zero values is assigned to zero.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 0:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    thresholds = []
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        target_weight = (len(thresholds) + 1) * expected_weight / MAX_BINS
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _generate_seeds(seed: int) -> Iterator[int]:
    """Yield the same sequence as ``java.util.Random.nextLong``."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield (_to_int32(high >> 16) << 32) + _to_int32(state >> 16)


def _uniform(seed: int) -> Iterator[float]:
    """Generate the same sequence as Spark's ``rand(seed)``."""
    states = _xorshift(seed)
    return (
        (high % 2**26 * 2**27 + low % 2**27) / 2**53
        for high, low in zip(states, states)
    )


def _xorshift(seed: int) -> Iterator[int]:
    low = _murmur_hash(seed, 0x3C074A61)
    state = _murmur_hash(seed, low) << 32 | low
    while True:
        state ^= state << 21 & _LONG
        state ^= state >> 35
        state ^= state << 4 & _LONG
        yield state


def _murmur_hash(value: int, state: int) -> int:
    for word in struct.unpack("<2I", struct.pack(">Q", value & _LONG)):
        word = word * 0xCC9E2D51 & _INT
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _INT
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _INT
    state ^= 8
    state = (state ^ state >> 16) * 0x85EBCA6B & _INT
    state = (state ^ state >> 13) * 0xC2B2AE35 & _INT
    return state ^ state >> 16


def _to_int32(value: int) -> int:
    return (value + 2**31) % 2**32 - 2**31
