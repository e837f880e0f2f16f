"""Bin packing for training sequences, based on a histogram of item lengths.

Items of equal length are interchangeable, so a plan is a list of patterns, each with a bin count. The size of the
plan and the cost of computing it depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A bin layout, given as ``(length, copies per bin)`` pairs, and the number of bins that use it."""

    content: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins known to be part of an optimal packing, then pack the remaining items by best-fit decreasing."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    fixed_patterns, remaining_histogram = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth reduction and return the fixed bin patterns and the remaining histogram.

    Bin A dominates bin B if B's items can be partitioned into groups that are each no longer than a distinct item
    of A. A bin that dominates all others containing the same item can be fixed without losing optimality.
    Removing items only removes alternatives, so such a bin is repeated until its items run out. Passes continue
    until the instance stops shrinking.

    See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
    """
    unpacked = _UnpackedItems(histogram)
    fixed_patterns = []
    while True:
        previous_count = len(fixed_patterns)
        for length in unpacked.lengths[::-1]:
            while (
                unpacked.counts[length]
                and (items := _find_dominant_items(unpacked, length, capacity))
                is not None
            ):
                fixed_patterns.append(unpacked.take_all((length, *items)))
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, {
                length: unpacked.counts[length] for length in unpacked.lengths
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are processed together."""
    patterns_by_residual: dict[int, list[BinPattern]] = {
        capacity: [BinPattern((), sum(histogram.values()) + 1)]
    }
    residuals = [capacity]

    def add_pattern(residual: int, pattern: BinPattern) -> None:
        if residual not in patterns_by_residual:
            insort(residuals, residual)
        patterns_by_residual.setdefault(residual, []).append(pattern)

    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            index = bisect_left(residuals, length)
            residual = residuals[index]
            content, num_bins = patterns_by_residual[residual].pop()
            if not patterns_by_residual[residual]:
                del patterns_by_residual[residual], residuals[index]
            # The best-fit bin remains the best fit until its residual capacity is too small for another copy.
            copies = min(residual // length, num_remaining)
            num_filled = min(num_bins, num_remaining // copies)
            num_remaining -= num_filled * copies
            add_pattern(
                residual - copies * length,
                BinPattern((*content, (length, copies)), num_filled),
            )
            if num_bins > num_filled:
                add_pattern(residual, BinPattern(content, num_bins - num_filled))
    return [
        pattern
        for residual in residuals[:-1]
        for pattern in patterns_by_residual[residual]
    ]


class _UnpackedItems:
    """Multiset of items not yet assigned to a bin. Lookups skip the items listed in ``exclude``."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = Counter(histogram)
        self.lengths = sorted(+self.counts)

    def shortest(
        self, exclude: tuple[int, ...], count: int, longer_than: int = 0
    ) -> list[int]:
        def iter_ascending() -> Iterator[int]:
            for length in islice(
                self.lengths, bisect_right(self.lengths, longer_than), None
            ):
                yield from [length] * min(
                    count, self.counts[length] - exclude.count(length)
                )

        return list(islice(iter_ascending(), count))

    def longest(self, exclude: tuple[int, ...], max_length: int) -> int | None:
        candidates = (
            self.lengths[index]
            for index in reversed(range(bisect_right(self.lengths, max_length)))
        )
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > exclude.count(length)
            ),
            None,
        )

    def take_all(self, items: tuple[int, ...]) -> BinPattern:
        content = Counter(items)
        num_bins = min(
            self.counts[length] // copies for length, copies in content.items()
        )
        for length, copies in content.items():
            self.counts[length] -= num_bins * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return BinPattern(tuple(content.items()), num_bins)


def _find_dominant_items(
    unpacked: _UnpackedItems, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return up to two items that form a dominant bin with an item of ``length``, or None if dominance is unproven."""
    residual = capacity - length

    def can_fit(count: int, longer_than: int = 0) -> bool:
        items = unpacked.shortest((length,), count, longer_than)
        return len(items) == count and sum(items) <= residual

    def any_pair_exceeds(total: int) -> bool:
        candidates = (
            item
            for item in unpacked.lengths
            if item <= residual // 2 and unpacked.counts[item] > (item == length)
        )
        return any(
            item + (unpacked.longest((length, item), residual - item) or 0) > total
            for item in candidates
        )

    first = unpacked.longest((length,), residual)
    if first is None:
        return ()
    if first == residual:
        return (first,)
    if can_fit(3):
        return None
    if not any_pair_exceeds(first):
        return (first,)
    # If no two items longer than the second fit together, this pair dominates every feasible pair element-wise.
    second = unpacked.longest((length, first), residual - first)
    return (
        (first, second)
        if second is not None and not can_fit(2, longer_than=second)
        else None
    )
