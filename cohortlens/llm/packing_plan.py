"""Plan sequence packing from a histogram of piece lengths.

Planning cost depends on the sequence capacity, not the corpus size: each layout is applied to as
many sequences as the counts allow, which almost always exhausts one of its lengths.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

# The lengths of the pieces in one sequence, in order.
Layout = tuple[int, ...]


class PackingStrategy(NamedTuple):
    """Maximum pieces used to fill a gap next to long or short pieces, and the search order."""

    beside_long: int
    beside_short: int
    even_first: bool


PACKING_STRATEGIES = (
    PackingStrategy(3, 3, even_first=True),
    PackingStrategy(3, 3, even_first=False),
    PackingStrategy(1, 3, even_first=True),
    PackingStrategy(1, 2, even_first=False),
    PackingStrategy(1, 0, even_first=False),
)


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Return the number of sequences per layout, assigning every piece exactly once.

    Gaps are first filled exactly with up to three pieces, and the rest are packed by best fit.
    When short pieces are scarce, using several on one gap can leave a remainder that packs poorly,
    so :data:`PACKING_STRATEGIES` are tried in turn until one reaches the lower bound. The plan with
    the fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie in 1..{capacity}")
    volume_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    num_long_pieces = sum(
        count for length, count in histogram.items() if 2 * length > capacity
    )
    plans = []
    for strategy in PACKING_STRATEGIES:
        plans.append(_plan_with_strategy(histogram, capacity, strategy))
        if plans[-1].total() == max(volume_bound, num_long_pieces):
            break
    return min(plans, key=Counter.total)


def _plan_with_strategy(
    histogram: Mapping[int, int], capacity: int, strategy: PackingStrategy
) -> Counter[Layout]:
    """Build a plan, starting with pieces over half the capacity since no two can share a sequence."""
    index = ComplementIndex(histogram, strategy.beside_long, strategy.even_first)
    plan, unfilled = Counter(), Counter()
    for length in [
        length for length in reversed(index.lengths) if 2 * length > capacity
    ]:
        gap = capacity - length
        while (
            index.counts[length]
            and (complement := index.filling((length,), gap)) is not None
        ):
            plan[(length, *complement)] += index.take((length, *complement))
        unfilled[(length,)] = index.take((length,))
    plan += _pack_best_fit(index, +unfilled, capacity, may_open=False)

    index = ComplementIndex(index.counts, strategy.beside_short, strategy.even_first)
    for length in index.lengths[::-1] if strategy.beside_short else ():
        while index.counts[length] and (
            layout := _find_exact_layout(index, length, capacity)
        ):
            plan[layout] += index.take(layout)
    return plan + _pack_best_fit(index, Counter(), capacity, may_open=True)


class ComplementIndex:
    """Remaining piece counts, with a hash index from a target sum to combinations of lengths.

    Each entry lists singles, then pairs, then triples, up to ``max_pieces``. Entries are generated
    lazily, and a combination is permanently evicted once its pieces are exhausted.
    """

    def __init__(self, histogram: Mapping[int, int], max_pieces: int, even_first: bool):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)
        self._most_pieces = max_pieces
        self._even_first = even_first
        self._entries: dict[int, tuple[list[Layout], Iterator[Layout]]] = {}

    def times(self, layout: Layout) -> int:
        """Return how many copies of a layout can be built from the remaining pieces."""
        return min(
            self.counts[length] // needed for length, needed in Counter(layout).items()
        )

    def take(self, layout: Layout, count: int | None = None) -> int:
        """Consume ``count`` copies of a layout (default: as many as possible) and return the count."""
        count = self.times(layout) if count is None else count
        for length in layout if count else ():
            self.counts[length] -= count
            if not self.counts[length]:
                self.lengths.remove(length)
        return count

    def filling(self, prefix: Layout, gap: int) -> Layout | None:
        """Find lengths that sum to ``gap`` and remain available after reserving ``prefix``."""
        if gap == 0:
            return ()
        if gap not in self._entries:
            self._entries[gap] = [], self._combinations(gap)
        cached, pending = self._entries[gap]
        cached[:] = filter(self.times, cached)
        for combination in cached:
            if self.times(prefix + combination):
                return combination
        for combination in pending:
            cached.append(combination)
            if self.times(prefix + combination):
                return combination
        return None

    def _combinations(self, total: int) -> Iterator[Layout]:
        by_size = [(total,)], self._pairs(total, 1), self._triples(total)
        return chain.from_iterable(by_size[: self._most_pieces])

    def _pairs(self, total: int, min_length: int) -> Iterator[Layout]:
        shorter = self._shortest_parts(min_length, total // 2)
        return (
            (total - length, length)
            for length in shorter
            if self.counts.get(total - length)
        )

    def _triples(self, total: int) -> Iterator[Layout]:
        for shortest in self._shortest_parts(
            total - 2 * max(self.lengths, default=0), total // 3
        ):
            for pair in self._pairs(total - shortest, shortest):
                if not self.counts[shortest]:
                    break
                yield (*pair, shortest)

    def _shortest_parts(self, min_length: int, max_length: int) -> list[int]:
        lengths = self.lengths
        in_range = lengths[
            bisect_left(lengths, min_length) : bisect_right(lengths, max_length)
        ]
        return in_range[::-1] if self._even_first else in_range


def _find_exact_layout(
    index: ComplementIndex, first_length: int, capacity: int
) -> Layout | None:
    """Find a layout that starts with ``first_length`` and fills the capacity exactly.

    Greedily adds the longest piece that fits until a combination fills the remaining gap.
    """
    prefix, gap = (first_length,), capacity - first_length
    while (complement := index.filling(prefix, gap)) is None:
        candidates = reversed(index.lengths[: bisect_right(index.lengths, gap)])
        longest = next(
            (n for n in candidates if index.counts[n] > prefix.count(n)), None
        )
        if longest is None:
            return None
        prefix, gap = (*prefix, longest), gap - longest
    return prefix + complement


def _pack_best_fit(
    index: ComplementIndex,
    partial_layouts: Counter[Layout],
    capacity: int,
    may_open: bool,
) -> Counter[Layout]:
    """Pack by best-fit decreasing: longest piece first, into the smallest gap that fits it."""
    by_gap: dict[int, Counter[Layout]] = defaultdict(Counter)
    gaps: list[int] = []

    def add_layout(layout: Layout, count: int) -> None:
        gap = capacity - sum(layout)
        if count:
            if not by_gap[gap]:
                insort(gaps, gap)
            by_gap[gap][layout] += count

    for layout, count in partial_layouts.items():
        add_layout(layout, count)
    for length in index.lengths[::-1]:
        while remaining := index.counts[length]:
            best_gap_idx = bisect_left(gaps, length)
            if best_gap_idx < len(gaps):
                gap = gaps[best_gap_idx]
                layout, num_sequences = by_gap[gap].popitem()
                if not by_gap[gap]:
                    del gaps[best_gap_idx]
            elif may_open:
                gap, layout, num_sequences = capacity, (), remaining
            else:
                break
            added = (length,) * min(remaining, gap // length)
            num_extended = index.take(
                added, min(num_sequences, remaining // len(added))
            )
            add_layout(layout + added, num_extended)
            add_layout(layout, num_sequences - num_extended if layout else 0)
    return Counter(
        {layout: n for layouts in by_gap.values() for layout, n in layouts.items()}
    )
