"""Bin completion: a branch-and-bound search that fills one bin at a time, starting with the largest remaining item.

See Korf, "An Improved Algorithm for Optimal Bin Packing", 2003. Items of equal size are interchangeable, so the search
tracks counts per size and can apply one bin pattern to many bins in a single step.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

BinPattern = tuple[int, ...]
Plan = list[tuple[BinPattern, int]]

BEST_FIT_INTERVAL = 32


class Packing(NamedTuple):
    """A packing solution: bin patterns with their bin counts, and whether it is proven optimal."""

    plan: Plan
    is_optimal: bool


def count_bins(plan: Plan) -> int:
    """Return the number of bins that a plan uses."""
    return sum(num_bins for _, num_bins in plan)


def best_fit(counts: Mapping[int, int], capacity: int) -> Plan:
    """Pack with best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    bins_by_residual = defaultdict(list)
    residuals = []

    def add_bins(pattern: BinPattern, num_bins: int, residual: int) -> None:
        if num_bins:
            if not bins_by_residual[residual]:
                insort(residuals, residual)
            bins_by_residual[residual].append((pattern, num_bins))

    add_bins((), sum(counts.values()), capacity)
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(residuals, size)
            residual = residuals[index]
            pattern, num_bins = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
            items_per_bin = min(residual // size, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            add_bins(pattern, num_bins - bins_used, residual)
            add_bins(
                pattern + (size,) * items_per_bin,
                bins_used,
                residual - size * items_per_bin,
            )
            remaining -= bins_used * items_per_bin
    return [
        (pattern, num_bins)
        for bins in bins_by_residual.values()
        for pattern, num_bins in bins
        if pattern
    ]


def bin_count_lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Compute the wasted-space lower bound. Waste is unfillable space in bins with an item over half the capacity."""
    sizes, item_counts = (
        np.fromiter(values, np.int64, len(counts))
        for values in (counts, counts.values())
    )
    size_or_residual = np.minimum(sizes, capacity - sizes)
    waste_deltas = (
        np.where(sizes > size_or_residual, size_or_residual, -sizes) * item_counts
    )
    waste = np.cumsum(
        waste_deltas[np.argsort(2 * size_or_residual + (sizes > size_or_residual))]
    ).max(initial=0)
    return int(-(-(sizes @ item_counts + waste) // capacity))


def pack(counts: Mapping[int, int], capacity: int, max_steps: int) -> Packing:
    """Pack ``counts[size]`` items of each size, stopping the search after about ``max_steps`` size evaluations.

    Even if the search stops early, all items are packed and the plan never uses more bins than best fit.
    """
    return _Search(counts, capacity, max_steps).run()


class _Search:
    def __init__(self, counts: Mapping[int, int], capacity: int, max_steps: int):
        self.left = {size: count for size, count in counts.items() if count}
        self.capacity = capacity
        self.steps_left = max_steps
        self.path: Plan = []
        self.used = 0
        self.volume = sum(size * count for size, count in counts.items())
        self.best = best_fit(self.left, capacity)
        self.best_bins = count_bins(self.best)

    def run(self) -> Packing:
        """Search depth first, periodically completing partial plans with best fit to tighten the upper bound early."""
        lower_bound = bin_count_lower_bound(self.left, self.capacity)
        branch_stack = [self._branches()]
        while branch_stack and self.best_bins > lower_bound and self.steps_left > 0:
            if len(self.path) == len(branch_stack):
                pattern, num_bins = self.path.pop()
                self._take(pattern, -num_bins)
            if (branch := next(branch_stack[-1], None)) is None:
                branch_stack.pop()
                continue
            self.path.append(branch)
            self._take(*branch)
            self.steps_left -= len(self.left) + 1
            if (
                self.used + bin_count_lower_bound(self.left, self.capacity)
                < self.best_bins
            ):
                if not self.left or len(self.path) % BEST_FIT_INTERVAL == 0:
                    self._offer(self.path + best_fit(self.left, self.capacity))
                if self.left:
                    branch_stack.append(self._branches())
        return Packing(self.best, self.best_bins == lower_bound or self.steps_left > 0)

    def _offer(self, plan: Plan) -> None:
        if count_bins(plan) < self.best_bins:
            self.best, self.best_bins = plan, count_bins(plan)

    def _take(self, pattern: BinPattern, num_bins: int) -> None:
        self.used += num_bins
        self.volume -= sum(pattern) * num_bins
        for size in pattern:
            self.left[size] = self.left.get(size, 0) - num_bins
            if not self.left[size]:
                del self.left[size]

    def _spare(self) -> int:
        """Return how much more space a plan can waste and still improve on the best plan so far."""
        return (self.best_bins - 1 - self.used) * self.capacity - self.volume

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns containing the largest item, fullest first, each with descending bin counts."""
        largest = max(self.left)
        residual = self.capacity - largest
        sizes = sorted(
            size
            for size, count in self.left.items()
            if size <= residual and count > (size == largest)
        )
        counts = [self.left[size] - (size == largest) for size in sizes]
        for waste, completion in completions(sizes, counts, residual):
            self.steps_left -= len(sizes) + 1
            if waste > self._spare() or self.steps_left <= 0:
                return
            if completion is not None:
                pattern = (largest, *completion)
                max_bins = min(
                    self.left[size] // count for size, count in Counter(pattern).items()
                )
                for num_bins in range(
                    min(max_bins, self._spare() // waste) if waste else max_bins, 0, -1
                ):
                    yield pattern, num_bins


def completions(
    sizes: list[int], counts: list[int], residual: int
) -> Iterator[tuple[int, BinPattern | None]]:
    """Yield undominated completions of ``residual`` by increasing waste, larger items first; None per pruned branch.

    Each candidate tracks three bitsets of sizes: those ``included``, those with an item still ``excluded``, and the
    ``dominating`` sizes that could be added, replace a smaller item, or replace several. Sizes are tried in
    descending order, so a skipped dominating size stays excluded and dominates every extension of the candidate.
    """
    subset_sums = _subset_sums(sizes, counts, residual)
    all_sizes = sum(1 << size for size in sizes)

    def extend(
        pattern: BinPattern,
        end_index: int,
        target_sum: int,
        included: int,
        excluded: int,
        dominating: int,
    ):
        if not target_sum:
            yield None if dominating & excluded else pattern
        for index in reversed(range(bisect_right(sizes, target_sum, hi=end_index))):
            if not subset_sums[index + 1] >> target_sum & 1:
                return
            size, available = sizes[index], counts[index]
            for count in range(min(available, target_sum // size), 0, -1):
                if subset_sums[index] >> (remainder := target_sum - size * count) & 1:
                    next_included = included
                    next_dominating = dominating
                    for _ in range(count):
                        next_dominating |= (next_dominating | next_included) << size
                        next_included |= 1 << size
                    next_excluded = (
                        excluded - (1 << size) if count == available else excluded
                    )
                    if (next_dominating & next_excluded) >> size:
                        yield None
                    else:
                        yield from extend(
                            pattern + (size,) * count,
                            index,
                            remainder,
                            next_included,
                            next_excluded,
                            next_dominating,
                        )

    for waste in range(residual + 1):
        if subset_sums[-1] >> (residual - waste) & 1:
            for completion in extend(
                (), len(sizes), residual - waste, 0, all_sizes, (2 << waste) - 2
            ):
                yield waste, completion


def _subset_sums(sizes: list[int], counts: list[int], limit: int) -> list[int]:
    """Return a bitset of the reachable subset sums up to ``limit`` for each prefix of ``sizes``."""
    sums, mask = [1], (2 << limit) - 1
    for size, count in zip(sizes, counts):
        reachable = sums[-1]
        for _ in range(min(count, limit // size) if reachable != mask else 0):
            reachable |= (reachable << size) & mask
        sums.append(reachable)
    return sums
