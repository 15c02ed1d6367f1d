"""Plan a bin packing from a histogram of item sizes using dominance reduction, then best-fit decreasing.

Items of the same size are interchangeable, so identical bins are represented as one pattern with a count. Time and
memory depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins, whose ``contents`` are (size, count per bin) pairs."""

    n_bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in ``counts``. Sizes must be from 1 to ``capacity``."""
    if not all(size is not None and 0 < size <= capacity for size in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins proven to belong to an optimal packing, and the remaining item counts.

    Implements the reduction of Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem"
    (1990). Bin A dominates bin B if B's items can be grouped so that each group is no larger than a distinct item of
    A. A bin of up to three items is fixed if it dominates every other bin containing a given item. Removing items only
    removes alternatives, so that bin is repeated until its items run out. Passes continue until no new bin is fixed.
    """
    unpacked = _UnpackedItems(counts)
    fixed_patterns: list[BinPattern] = []
    n_before = -1
    while len(fixed_patterns) > n_before:
        n_before = len(fixed_patterns)
        for size in unpacked.sizes[::-1]:
            while unpacked.counts[size] and (
                items := _find_dominant_bin(unpacked, size, capacity)
            ):
                fixed_patterns.append(unpacked.remove_all(items))
    return fixed_patterns, {size: unpacked.counts[size] for size in unpacked.sizes}


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack items in descending size order, placing each in the fullest bin that can fit it."""
    open_bins = [(capacity, BinPattern(sum(counts.values()), ()))]
    for size, n_items in sorted(counts.items(), reverse=True):
        while n_items:
            free_space, (n_bins, contents) = open_bins.pop(
                bisect_left(open_bins, (size,))
            )
            n_per_bin = min(free_space // size, n_items)
            n_filled = min(n_bins, n_items // n_per_bin)
            n_items -= n_filled * n_per_bin
            insort(
                open_bins,
                (
                    free_space - n_per_bin * size,
                    BinPattern(n_filled, (*contents, (size, n_per_bin))),
                ),
            )
            if n_filled < n_bins:
                insort(open_bins, (free_space, BinPattern(n_bins - n_filled, contents)))
    return [pattern for _, pattern in open_bins if pattern.contents]


class _UnpackedItems:
    """Multiset of the item sizes not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self.sizes = sorted(self.counts)

    def rising(self, lower_bound: int, *excluded: int) -> Iterator[int]:
        """Iterate over items above ``lower_bound`` in ascending order, skipping one per entry in ``excluded``."""
        return self._items(
            range(bisect_right(self.sizes, lower_bound), len(self.sizes)), excluded
        )

    def falling(self, upper_bound: int, *excluded: int) -> Iterator[int]:
        """Iterate over items of at most ``upper_bound`` in descending order, skipping one per entry in ``excluded``."""
        return self._items(
            reversed(range(bisect_right(self.sizes, upper_bound))), excluded
        )

    def remove_all(self, items: tuple[int, ...]) -> BinPattern:
        """Remove this combination of items as many times as possible and return the resulting pattern."""
        contents = Counter(items)
        n_bins = min(
            self.counts[size] // n_per_bin for size, n_per_bin in contents.items()
        )
        for size, n_per_bin in contents.items():
            self.counts[size] -= n_bins * n_per_bin
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinPattern(n_bins, tuple(contents.items()))

    def _items(
        self, indices: Iterable[int], excluded: tuple[int, ...]
    ) -> Iterator[int]:
        """Yield up to three items of each size, the most that any dominance check needs."""
        for size in map(self.sizes.__getitem__, indices):
            yield from repeat(size, min(self.counts[size] - excluded.count(size), 3))


def _find_dominant_bin(
    unpacked: _UnpackedItems, size: int, capacity: int
) -> tuple[int, ...]:
    """Return the items of a bin that provably dominates all others containing ``size``, or an empty tuple."""
    free_space = capacity - size
    second_size = next(unpacked.falling(free_space, size), None)
    if second_size is None:
        return (size,)
    if second_size == free_space:
        return size, second_size
    if _fit_together(unpacked.rising(0, size), 3, free_space):
        return ()
    third_size = next(
        unpacked.falling(free_space - second_size, size, second_size), None
    )
    if third_size is None:
        return (
            ()
            if _has_better_pair(unpacked, size, free_space, second_size)
            else (size, second_size)
        )
    return (
        ()
        if _fit_together(unpacked.rising(third_size, size), 2, free_space)
        else (size, second_size, third_size)
    )


def _fit_together(items: Iterator[int], n: int, free_space: int) -> bool:
    first_items = list(islice(items, n))
    return len(first_items) == n and sum(first_items) <= free_space


def _has_better_pair(
    unpacked: _UnpackedItems, size: int, free_space: int, second_size: int
) -> bool:
    """Return whether two items fit in ``free_space`` with a combined size greater than ``second_size``."""
    return any(
        smaller + next(unpacked.falling(free_space - smaller, size, smaller), -smaller)
        > second_size
        for smaller in unpacked.falling(free_space // 2, size)
    )
