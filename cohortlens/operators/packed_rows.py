"""Bit-pack binned training rows into blocks and compute their histograms.

Several features share a 10-bit code, so one ``bincount`` covers them all. Weights and residuals are
quantised to the precision their total can represent, making all sums exact and order-independent.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

from cohortlens.operators.trees import ROOT
from cohortlens.runtime.arrow import register_pickle_by_value

_CODE_BITS = 10

# A feature's bit field: (code index, bit offset, bit width).
Field = tuple[int, int, int]
# Node position -> (code index, bit mask, maximum masked value routed to the left child).
Splits = Mapping[int, tuple[int, int, int]]
# A tree's splits and its leaf values, both keyed by node position.
PackedTree = tuple[Splits, Mapping[int, float]]
Block = dict[str, np.ndarray]


def allocate_bit_fields(thresholds: Sequence[np.ndarray]) -> list[Field]:
    """Allocate a bit field for each feature's bin index using first-fit decreasing packing."""
    bit_widths = [len(edges).bit_length() for edges in thresholds]
    used_bits, fields = [0] * len(bit_widths), {}
    for feature, bits in sorted(enumerate(bit_widths), key=lambda entry: -entry[1]):
        code_index = next(
            index for index, used in enumerate(used_bits) if used + bits <= _CODE_BITS
        )
        fields[feature] = code_index, used_bits[code_index], bits
        used_bits[code_index] += bits
    return [fields[feature] for feature in sorted(fields)]


def encode_split(field: Field, last_bin: int) -> tuple[int, int, int]:
    """Encode a split that routes bins up to and including ``last_bin`` to the left child."""
    code_index, shift, bits = field
    return code_index, (2**bits - 1) << shift, last_bin << shift


def pack_block(
    fields: Sequence[Field],
    bins: Iterable[np.ndarray],
    targets: np.ndarray,
    weights: np.ndarray,
    samples: Iterable[np.ndarray],
    total_weight: float,
) -> Block:
    """Build a block from per-feature bin indices (``bins``) and per-tree row masks (``samples``)."""
    codes = np.zeros((max(fields)[0] + 1, len(targets)), np.uint16)
    for (code_index, shift, _), bin_indices in zip(fields, bins):
        codes[code_index] |= bin_indices.astype(np.uint16) << shift
    unit = math.ulp(2 * total_weight)
    unique_weights, bin_indices = np.unique(
        _round_to_unit(weights, 2 * unit), return_inverse=True
    )
    return {
        "codes": codes,
        "kinds": (2 * bin_indices + targets).astype(
            np.min_scalar_type(2 * len(unique_weights))
        ),
        "kind_weights": unique_weights.repeat(2),
        "unit": np.array(unit),
        "margins": np.zeros(len(targets)),
        "samples": np.array([np.packbits(sample_mask) for sample_mask in samples]),
    }


def advance(trees: Sequence[PackedTree], samples: int, block: Block) -> Block:
    """Return the block with ``trees`` applied, keeping only the next ``samples`` row sample masks."""
    return {
        **block,
        "margins": _update_margins(trees, block["codes"], block["margins"]),
        "samples": block["samples"][len(trees) :][:samples],
    }


def bin_sums(
    fields: Sequence[Field],
    trees: Sequence[PackedTree],
    splits: Splits,
    positions: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Sum weights and weighted residuals per bin over the rows sampled for the tree after ``trees``.

    ``splits`` holds that tree's splits so far. Yields one array of shape (position, sum, feature, bin).
    """
    _exempt_loaded_modules()
    code_histograms = np.zeros((max(fields)[0] + 1, 2, len(positions) << _CODE_BITS))
    for block in blocks:
        bitsets = _compute_node_bitsets(
            splits, block["codes"], block["samples"][len(trees)]
        )
        node_rows = [
            np.flatnonzero(np.unpackbits(bitsets[position]).view(bool))
            for position in positions
        ]
        offsets = np.repeat(
            np.arange(len(node_rows)) << _CODE_BITS, list(map(len, node_rows))
        )
        row_indices = np.concatenate(node_rows)
        codes = block["codes"].take(row_indices, axis=1)
        weight_target_codes = block["kinds"].take(row_indices)
        margins = _update_margins(trees, codes, block["margins"].take(row_indices))
        weights = block["kind_weights"].take(weight_target_codes)
        residuals = _round_to_unit(
            weights * ((weight_target_codes & 1) - 1 / (1 + np.exp(-margins))),
            block["unit"],
        )
        for code, histograms in zip(codes, code_histograms):
            buckets = offsets + code
            for histogram, values in zip(histograms, (weights, residuals)):
                histogram += np.bincount(buckets, values, len(histogram))
    feature_histograms = np.zeros(
        (2, len(positions), len(fields), 2 ** max(bits for *_, bits in fields))
    )
    for feature, (code, shift, bits) in enumerate(fields):
        buckets = code_histograms[code].reshape(
            2, len(positions), -1, 2**bits, 2**shift
        )
        feature_histograms[:, :, feature, : 2**bits] = np.einsum("spabc->spb", buckets)
    yield feature_histograms.swapaxes(0, 1)


def _round_to_unit(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit) * unit


def _compute_node_bitsets(
    splits: Splits, codes: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Route the ``rows`` bitset through the splits and return the row bitset at each node position."""
    bitsets = {ROOT: rows}
    for position, (code_index, mask, threshold) in sorted(splits.items()):
        right_rows = bitsets[position] & np.packbits(
            (codes[code_index] & mask) > threshold
        )
        bitsets[2 * position], bitsets[2 * position + 1] = (
            bitsets[position] ^ right_rows,
            right_rows,
        )
    return bitsets


def _update_margins(
    trees: Sequence[PackedTree], codes: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    all_rows = np.packbits(np.ones(len(margins), bool))
    for splits, leaves in trees:
        bitsets, leaf_indices = _compute_node_bitsets(
            splits, codes, all_rows
        ), np.zeros(len(margins), np.uint16)
        leaf_bitsets = np.array([bitsets[position] for position in leaves])
        for bit in reversed(range((len(leaves) - 1).bit_length())):
            rows_with_bit = np.bitwise_or.reduce(
                leaf_bitsets[np.arange(len(leaves)) >> bit & 1 == 1]
            )
            leaf_indices += leaf_indices + np.unpackbits(
                rows_with_bit, count=len(margins)
            )
        margins = margins + np.array(list(leaves.values())).take(leaf_indices)
    return margins


def _exempt_loaded_modules() -> None:
    """Freeze live objects, including loaded modules, so the garbage collector skips them.

    Workers run GC after each task, and scanning the modules takes longer than a short task itself.
    """
    if len(gc.get_objects()) > 20_000:
        gc.collect()
        gc.freeze()


register_pickle_by_value(__name__)
