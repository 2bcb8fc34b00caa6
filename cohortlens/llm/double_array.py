"""A byte-level double-array trie (Aoe, 1989) with vectorised prefix search."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT, _NONE = 0, -1
# The search for free slots starts this far before the last occupied slot.
_SEARCH_SPAN = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node n has child ``c = base[n] + byte`` if ``check[c] == n``. Terminal nodes hold a value."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01")
        queue = deque([(_ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = _allocate_slots(occupied, list(children))
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, child_keys))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, _NONE), to_dense(value, _NONE))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, values) of keys that prefix each ``data[start:limit]``, by length."""
        nodes = np.full(len(starts), _ROOT, np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            length += 1
            has_child = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(has_child & (values != _NONE))
            yield starts[matched], starts[matched] + length, values[matched]
            active = np.flatnonzero(has_child & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Find a base with a free slot for each label and reserve them. Labels must be ascending."""
    slot = max(labels[0], occupied.rfind(1) - _SEARCH_SPAN)
    occupied.extend(bytes(max(0, occupied.rfind(1) + 513 - len(occupied))))
    while True:
        slot = occupied.index(0, slot)
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base
        slot += 1
