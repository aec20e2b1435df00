"""Bin packing by bin completion (Korf, 2003): branch and bound over whole bins instead of single items."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack(sizes: Sequence[int], capacity: int, max_fillings: int) -> list[Bin]:
    """Pack `sizes`, each from 1 to `capacity`, into as few bins as possible.

    Best-fit decreasing provides the initial incumbent. The search then branches on every undominated completion
    of the bin holding the largest remaining item, pruning those that waste too much to beat the incumbent. The
    result is optimal unless the search budget (one completion per best-fit bin, plus `max_fillings`) runs out.
    In that case the best solution found is returned, which is never worse than best fit.
    """
    best = pack_best_fit(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    inventory = _ItemInventory(sizes, capacity, budget=len(best) + max_fillings)
    branches: list[Iterator[Bin]] = []
    bins: list[Bin] = []
    waste = 0
    while len(best) > min_bins and inventory.budget > 0:
        max_waste = (len(best) - 1) * capacity - total_size - waste
        if len(branches) == len(bins):
            branches.append(inventory.completions(max_waste))
        candidate = next(branches[-1], None)
        if candidate is not None and capacity - sum(candidate) <= max_waste:
            inventory.take(candidate)
            bins.append(candidate)
            waste += capacity - sum(candidate)
            if not inventory.sizes:
                best = list(bins)
        elif bins:
            branches.pop()
            waste -= capacity - sum(bins[-1])
            inventory.put_back(bins.pop())
        else:
            break
    return min(
        best, bins + pack_best_fit(inventory.counts.elements(), capacity), key=len
    )


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        residual = residuals.pop(index) if index < len(residuals) else capacity
        items = bins_by_residual[residual].pop() if residual < capacity else []
        items.append(size)
        bins_by_residual[residual - size].append(items)
        insort(residuals, residual - size)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste next to large items."""
    counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
    size_range = np.arange(capacity + 1)
    is_large = 2 * size_range > capacity
    cum_residuals = np.cumsum((counts * is_large)[::-1] * size_range)
    cum_small_sizes = np.cumsum(counts * ~is_large * size_range)
    return -(-(sum(sizes) + int((cum_residuals - cum_small_sizes).max())) // capacity)


class _ItemInventory:
    """Multiset of unpacked items. Sets of sizes or sums are integer bitsets, where bit s represents the value s."""

    def __init__(self, sizes: Sequence[int], capacity: int, budget: int):
        self.capacity, self.budget = capacity, budget
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self._present = sum(1 << size for size in self.sizes)

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self._present ^= 1 << size

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
                self._present ^= 1 << size
            self.counts[size] += 1

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most `max_waste`, fullest first.

        The caller must restore the inventory to its previous state before resuming the generator.
        """
        if not self.sizes or max_waste < 0:
            return
        largest = self.sizes[-1]
        residual = self.capacity - largest
        if self._left(residual, (largest,)):
            self.budget -= 1
            yield largest, residual
            return
        sums = self._subset_sums(residual, largest)
        for waste in range(min(max_waste, residual) + 1):
            for completion in self._subsets(
                residual - waste, len(self.sizes), sums, largest
            ):
                self.budget -= 1
                if not self._is_dominated(largest, completion, waste):
                    yield largest, *completion
                if self.budget <= 0:
                    return

    def _left(self, size: int, used: Bin) -> int:
        return self.counts[size] - used.count(size)

    def _subset_sums(self, residual: int, largest: int) -> list[int]:
        """Return bitsets of the subset sums up to `residual` of the k smallest sizes, from k = 0 until saturated."""
        sums, full_mask = [1], (2 << residual) - 1
        for size in self.sizes:
            reachable = sums[-1]
            if reachable >> size == full_mask >> size:
                break
            for _ in range(min(self._left(size, (largest,)), residual // size)):
                reachable |= reachable << size
            sums.append(reachable & full_mask)
        return sums

    def _subsets(
        self, target: int, n_sizes: int, sums: list[int], largest: int
    ) -> Iterator[Bin]:
        """Yield the subsets that sum to `target` using the `n_sizes` smallest sizes, largest items first."""
        if not target:
            yield ()
        for index in reversed(range(min(n_sizes, bisect_right(self.sizes, target)))):
            if not sums[min(index + 1, len(sums) - 1)] >> target & 1:
                return
            size = self.sizes[index]
            for copies in range(
                min(self._left(size, (largest,)), target // size), 0, -1
            ):
                if sums[min(index, len(sums) - 1)] >> target - copies * size & 1:
                    for rest in self._subsets(
                        target - copies * size, index, sums, largest
                    ):
                        yield (size,) * copies + rest

    def _is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Check whether an unused item fits in place of one smaller item, or of several whose sum is no larger."""
        single_sums = multi_sums = 0
        for size in completion:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        replacements = _expand_sums(multi_sums, waste) | (
            _expand_sums((single_sums | 1) << 1, waste - 1) if waste else 0
        )
        exhausted = sum(
            1 << size
            for size, n in Counter((largest, *completion)).items()
            if n == self.counts[size]
        )
        return bool(replacements & self._present & ~exhausted)


def _expand_sums(sums: int, max_offset: int) -> int:
    """Return the bitset of every value in `sums` plus every offset from 0 to `max_offset`."""
    offset = 0
    while offset < max_offset:
        step = min(offset + 1, max_offset - offset)
        sums, offset = sums | sums << step, offset + step
    return sums
