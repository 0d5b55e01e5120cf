"""Bin packing by bin completion (Korf, 2002), a branch-and-bound search over whole bins.

Each node opens a bin for the largest remaining item and branches over its undominated
completions, fullest first. Branches that waste too much capacity to beat the incumbent are pruned.
Best-fit decreasing provides the initial incumbent and extends the deepest partial solution into
new candidate packings.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np

Bin = list[int]

# Step cost of trying or tabulating one size, charged so that the step budget bounds the runtime.
_STEPS_PER_SIZE = 1 / 16


def pack_sizes(sizes: np.ndarray, capacity: int, steps_per_item: int) -> list[Bin]:
    """Pack sizes from 1 to `capacity` into bins, never using more than best-fit decreasing.

    The packing is optimal unless the search exhausts its budget of `steps_per_item` steps per item.
    """
    search = _BinCompletionSearch(sizes, capacity, steps_per_item * len(sizes))
    search.run()
    return search.incumbent


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins_by_residual: dict[int, list[Bin]] = {}
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, size)
        if idx == len(residuals):
            residual, target_bin = capacity, []
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[idx]
        target_bin.append(size)
        if residual - size not in bins_by_residual:
            insort(residuals, residual - size)
        bins_by_residual.setdefault(residual - size, []).append(target_bin)
    return [items for bins in bins_by_residual.values() for items in bins]


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space next to large items."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return -(-int(sizes.sum() + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: np.ndarray, capacity: int, max_steps: int):
        self.incumbent = best_fit(sizes.tolist(), capacity)
        self._capacity, self._steps = capacity, max_steps
        self._total = int(sizes.sum())
        self._fewest = lower_bound(sizes, capacity)
        self._counts = np.bincount(sizes, minlength=capacity + 1).tolist()
        # Bit s is set while an item of size s remains unpacked.
        self._left = sum(1 << size for size in set(sizes.tolist()))
        # Entry s is the bitset of subset sums over items of size <= s, computed lazily.
        self._sums = [1]
        self._path: list[Bin] = []
        self._wasted = 0

    def run(self) -> None:
        stack, max_depth = [self._completions()], 0
        while stack and self._steps > 0 and len(self.incumbent) > self._fewest:
            completion = next(stack[-1], None)
            if completion:
                self._close(completion)
                stack.append(self._completions())
                continue
            if len(self._path) > max_depth or not self._left:
                max_depth = len(self._path)
                self._complete_by_best_fit()
            stack.pop()
            if self._path:
                self._reopen()
        self._complete_by_best_fit()

    def _spare_waste(self) -> int:
        return (len(self.incumbent) - 1) * self._capacity - self._total - self._wasted

    def _complete_by_best_fit(self) -> None:
        sizes = np.repeat(np.arange(self._capacity + 1), self._counts).tolist()
        self._steps -= len(sizes)
        self.incumbent = min(
            self.incumbent, self._path + best_fit(sizes, self._capacity), key=len
        )

    def _close(self, items: Bin) -> None:
        self._path.append(items)
        self._wasted += self._capacity - sum(items)
        for size in items:
            self._forget_sums(size)
            self._counts[size] -= 1
            if not self._counts[size]:
                self._left ^= 1 << size

    def _reopen(self) -> None:
        items = self._path.pop()
        self._wasted -= self._capacity - sum(items)
        for size in items:
            self._counts[size] += 1
            self._left |= 1 << size
            self._forget_sums(size)

    def _forget_sums(self, size: int) -> None:
        """Invalidate cached subset sums; they stay valid while this size alone overfills a bin."""
        if self._counts[size] * size <= self._capacity:
            del self._sums[size:]

    def _reaches(self, target: int, max_size: int) -> bool:
        """Return whether a subset of the unpacked items of size <= `max_size` sums to `target`."""
        if not target or target <= max_size and self._counts[target]:
            return True
        max_size = min(max_size, target)
        for size in range(len(self._sums), max_size + 1):
            self._steps -= _STEPS_PER_SIZE
            self._sums.append(
                _extend_subset_sums(
                    self._sums[-1], size, self._counts[size], self._capacity
                )
            )
        return bool(self._sums[max_size] >> target & 1)

    def _completions(self) -> Iterator[Bin]:
        """Yield undominated completions of the largest item's bin within the waste bound."""
        if not self._left:
            return
        max_size = self._left.bit_length() - 1
        residual = self._capacity - max_size
        for waste in range(residual + 1):
            for items in self._fillings([max_size], residual - waste, max_size):
                if waste <= self._spare_waste() and not self._dominated(items, waste):
                    yield items
            if waste >= self._spare_waste() or self._steps <= 0:
                return

    def _fillings(self, items: Bin, target: int, max_size: int) -> Iterator[Bin]:
        """Yield each extension of `items` by exactly `target`, using sizes from `max_size` down."""
        self._steps -= 1
        if not target:
            yield items
            return
        for size in _iter_set_bits_descending(self._left, min(target, max_size)):
            if self._steps <= 0 or not self._reaches(target, size):
                return
            available = self._counts[size] - (size == items[0])
            for copies in range(min(available, target // size), 0, -1):
                self._steps -= _STEPS_PER_SIZE
                remainder = target - copies * size
                if self._reaches(remainder, size - 1):
                    yield from self._fillings(
                        items + [size] * copies, remainder, size - 1
                    )

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added, or replace a subset of no larger sum."""
        excluded = self._left
        for size in set(items):
            if self._counts[size] == items.count(size):
                excluded ^= 1 << size
        single_sums = multi_sums = 0
        for size in items[1:]:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        dominating = (1 | single_sums | multi_sums) << 1 if waste else 0
        covered = 1
        while covered < waste:
            step = min(covered, waste - covered)
            dominating = dominating | dominating << step
            covered = covered + step
        return bool((dominating | multi_sums) & excluded)


def _extend_subset_sums(sums: int, size: int, count: int, limit: int) -> int:
    """Return the bitset of subset sums up to `limit` after adding up to `count` items of `size`."""
    copies, step = min(count, limit // size), 1
    while copies:
        step = min(step, copies)
        sums |= sums << step * size & (2 << limit) - 1
        copies, step = copies - step, 2 * step
    return sums


def _iter_set_bits_descending(bits: int, max_position: int) -> Iterator[int]:
    """Yield the positions of the set bits, from `max_position` down."""
    bits &= (2 << max_position) - 1
    while bits:
        position = bits.bit_length() - 1
        yield position
        bits ^= 1 << position
