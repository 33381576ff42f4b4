"""Bin packing by bin completion (Korf, AAAI 2002), on a histogram of item lengths.

Items of equal length are interchangeable, so the search only tracks a count per length. Its cost
depends on the capacity rather than on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np

BinContents = tuple[int, ...]
# Pairs of (item lengths in a bin, number of bins with those contents).
Packing = list[tuple[BinContents, int]]

# Step budget after which the search returns its best packing without proving it optimal.
MAX_SEARCH_STEPS = 300_000

# Bin completions are generated and ranked one page at a time (Schreiber and Korf, IJCAI 2013).
_PAGE_STEPS = 96


def count_bins(packing: Packing) -> int:
    """Return the number of bins in a packing."""
    return sum(n_bins for _, n_bins in packing)


def pack_best_fit(histogram: Mapping[int, int], capacity: int) -> Packing:
    """Pack items with best-fit decreasing, processing bins with identical contents as a group."""
    free_spaces: list[int] = []
    bins_by_space: dict[int, Packing] = {}

    def add_bins(contents: BinContents, n_bins: int) -> None:
        free_space = capacity - sum(contents)
        if n_bins:
            if free_space not in bins_by_space:
                insort(free_spaces, free_space)
            bins_by_space.setdefault(free_space, []).append((contents, n_bins))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(free_spaces, length)
            free_space = free_spaces[idx] if idx < len(free_spaces) else capacity
            contents, n_available = (
                bins_by_space[free_space].pop()
                if free_space in bins_by_space
                else ((), remaining)
            )
            if contents and not bins_by_space[free_space]:
                del bins_by_space[free_space], free_spaces[idx]
            items_per_bin = min(free_space // length, remaining)
            n_used = min(n_available, remaining // items_per_bin)
            add_bins(contents + (length,) * items_per_bin, n_used)
            add_bins(contents, n_available - n_used if contents else 0)
            remaining -= n_used * items_per_bin
    return [entry for entries in bins_by_space.values() for entry in entries]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return the wasted-space lower bound on the bin count; ``counts`` is indexed by length.

    Every item longer than half the capacity needs its own bin. Gaps up to a given size can only be
    filled by items up to that size, so any space those items cannot cover is wasted.
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    volumes = counts * lengths
    gaps = np.where(2 * lengths < capacity, counts[::-1] * lengths, 0)
    waste = np.cumsum(gaps - volumes).max()
    return int(-(-(volumes.sum() + waste) // capacity))


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, histogram: Mapping[int, int], capacity: int, max_steps: int):
        self.capacity, self.steps = capacity, max_steps
        self.counts = [histogram.get(length, 0) for length in range(capacity + 1)]
        self.vector = np.array(self.counts)
        self.lengths = [length for length, count in enumerate(self.counts) if count]

    def take(self, contents: BinContents, n_bins: int) -> None:
        """Pack ``n_bins`` bins with these contents, or unpack them if ``n_bins`` is negative."""
        for length, items_per_bin in Counter(contents).items():
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] -= items_per_bin * n_bins
            self.vector[length] = self.counts[length]
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def branches(self) -> Iterator[tuple[BinContents, int]]:
        """Yield undominated completions for the largest item, at maximum count and then once."""
        completions = self._fillings()
        while self.steps > 0 and (page := list(islice(completions, _PAGE_STEPS))):
            self.steps -= len(page)
            for contents in sorted(page, key=self._promise):
                if not self._dominated(contents):
                    max_bins = self._supply(contents)
                    yield from (
                        (contents, n) for n in sorted({max_bins, 1}, reverse=True)
                    )

    def _supply(self, contents: BinContents) -> int:
        return min(
            self.counts[length] // contents.count(length) for length in set(contents)
        )

    def _promise(self, contents: BinContents) -> tuple[int, int, int]:
        """Sort key: fullest bins first, then those saving short and rare items for later gaps."""
        return -sum(contents), len(contents), -self.counts[contents[-1]]

    def _fillings(self) -> Iterator[BinContents]:
        """Yield every feasible bin that contains the largest item, in descending length order."""
        contents = (self.lengths[-1],)
        free_space = self.capacity - self.lengths[-1]
        max_length = contents[0]
        yield contents
        while True:
            length = self._largest_spare(min(max_length, free_space), contents)
            if length:
                contents = (*contents, length)
                free_space = free_space - length
                max_length = length
                yield contents
            elif len(contents) > 1:
                contents, free_space, max_length = (
                    contents[:-1],
                    free_space + contents[-1],
                    contents[-1] - 1,
                )
            else:
                return

    def _largest_spare(self, max_length: int, contents: BinContents) -> int:
        """Return the longest unpacked item up to ``max_length`` outside this bin, or 0 if none."""
        for idx in range(bisect_right(self.lengths, max_length) - 1, -1, -1):
            if self.counts[self.lengths[idx]] > contents.count(self.lengths[idx]):
                return self.lengths[idx]
        return 0

    def _dominated(self, contents: BinContents) -> bool:
        """Return whether an unpacked item could be added, or replace one or more shorter items."""
        free_space = self.capacity - sum(contents)
        if self._largest_spare(free_space, contents):
            return True
        sizes: set[int] = set()
        subset_sums: set[int] = set()
        for length in contents[1:]:
            subset_sums |= {total + length for total in subset_sums | sizes}
            sizes.add(length)
        return any(
            self._largest_spare(size + free_space, contents) > size for size in sizes
        ) or any(
            self._largest_spare(total + free_space, contents) >= total
            for total in subset_sums
        )


def pack_histogram(
    histogram: Mapping[int, int], capacity: int, max_steps: int = MAX_SEARCH_STEPS
) -> Packing:
    """Pack all items, given as a count per length, minimising the bin count by branch and bound.

    Best fit provides the initial incumbent. A branch is pruned when its bin count plus the lower
    bound for the remaining items cannot beat the incumbent. The result is optimal if the search
    finishes within ``max_steps``; otherwise it is still complete and no worse than best fit.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    best_packing = pack_best_fit(histogram, capacity)
    state = _SearchState(histogram, capacity, max_steps)
    upper_bound = count_bins(best_packing)
    lower_bound = bin_count_lower_bound(state.vector)
    path: Packing = []
    bins_used, branch_stack = 0, [state.branches()]
    while branch_stack and upper_bound > lower_bound and state.steps > 0:
        state.steps -= 1
        if len(path) == len(branch_stack):
            contents, n_bins = path.pop()
            state.take(contents, -n_bins)
            bins_used -= n_bins
        branch = next(branch_stack[-1], None)
        if branch is None:
            branch_stack.pop()
            continue
        path.append(branch)
        state.take(*branch)
        bins_used += branch[1]
        if bins_used + bin_count_lower_bound(state.vector) >= upper_bound:
            continue
        if state.lengths:
            branch_stack.append(state.branches())
        else:
            best_packing, upper_bound = list(path), bins_used
    return best_packing
