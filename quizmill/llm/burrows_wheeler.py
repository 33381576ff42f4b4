"""Find repeated windows in a block of strings using its Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent suffixes are computed in order of increasing length by
breadth-first backward search (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at
the window width: adjacent suffixes not distinguished by then share a prefix at least that long.
"""

from collections.abc import Sequence

import numpy as np


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a cyclic text, sorted by at least the first ``depth`` symbols.

    Each pass sorts by as many ranks from the previous pass as fit in one integer key. Backward
    search only needs the suffixes sorted up to the pattern length.
    """
    ranks = symbols.astype(np.int64)
    n_ranks = int(symbols.max()) + 1
    sorted_depth = 1
    while True:
        bits_per_rank = max(n_ranks - 1, 1).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= bits_per_rank
            keys |= np.roll(ranks, -i * sorted_depth)
        order = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order
        keys = keys[order]
        sorted_ranks = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        ranks[order], n_ranks = sorted_ranks, int(sorted_ranks[-1]) + 1
        if n_ranks == len(order):
            return order


class WaveletMatrix:
    """Wavelet matrix over a BWT (Claude, Navarro and Ordóñez, 2015).

    Stores prefix counts of zeros for each bit, least significant first. The levels are the passes
    of a stable radix sort by symbol, so mapping an interval through all of them splits it into the
    intervals of the suffixes that are one symbol longer.
    """

    def __init__(self, bwt: np.ndarray):
        self._zeros_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_zero = bwt & (1 << bit) == 0
            zero_counts = np.zeros(len(bwt) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._zeros_before.append(zero_counts)
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(self, intervals: np.ndarray) -> np.ndarray:
        """Map the intervals of strings w (rows: starts, stops) to those of all extensions cw."""
        for zero_counts in self._zeros_before:
            zero_ranks = zero_counts.take(intervals)
            children = np.concatenate(
                [zero_ranks, intervals - zero_ranks + zero_counts[-1]], axis=1
            )
            intervals = children.compress(children[0] < children[1], axis=1)
        return intervals


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at ``max_lcp``; -1 for the first."""
    matrix, size = WaveletMatrix(bwt), len(bwt)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = -1
    intervals = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        intervals = matrix.extend(intervals)
        # Prune intervals that end where a shorter string's did: they yield no new LCP values.
        intervals = intervals.compress(lcp.take(intervals[1]) == max_lcp, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:-1]


def find_repeated_windows(
    strings: Sequence[bytes], counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and stop of each span whose windows all occur more than once.

    Windows are ``width`` bytes long and never cross a string boundary. ``counts`` gives the number
    of occurrences of each string.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    symbols = np.cumsum(np.bincount(data) > 0).astype(np.uint16).take(data)
    symbols[ends - 1] = 0

    suffix_array = build_suffix_array(symbols, width)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], width) < width
    )
    in_bounds = np.arange(len(data)) + width < np.repeat(ends, sizes)
    weights = np.repeat(np.minimum(counts, 2).astype(np.int32), sizes) * in_bounds
    occurrences = np.add.reduceat(weights.take(suffix_array), group_starts)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = np.repeat(
        occurrences > 1, np.diff(group_starts, append=len(data))
    )

    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    string_indices = np.searchsorted(ends, boundaries[::2], side="right")
    offsets = (ends - sizes)[string_indices]
    return (
        string_indices,
        boundaries[::2] - offsets,
        boundaries[1::2] - offsets + width - 1,
    )
