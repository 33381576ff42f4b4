"""Compute the minimizer of every sliding window of a text (Roberts et al., 2004).

A window's minimizer is the lowest hash among its fixed-length substrings. It depends only on the
window's bytes, so identical windows have the same minimizer, and adjacent windows usually do too.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quizmill.llm.words import positions_within_groups, splitmix64

# Number of windows hashed per chunk, chosen to keep the working set in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of consecutive windows that share a minimizer.

    ``counts`` is the number of runs per text. ``recurs`` is set for every run in which the
    minimizer occurs more than once, which includes all runs containing duplicate windows.
    """

    minimizers: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    recurs: np.ndarray
    counts: np.ndarray


class Minimizers:
    """Compute minimizers of ``length`` bytes over sliding windows of ``width`` bytes."""

    def __init__(self, length: int, width: int):
        self._length, self._width = length, width
        self._byte_values = splitmix64(np.arange(1, 257, dtype=np.uint64))
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_STEP + width, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def segments(self, texts: Sequence[bytes]) -> Segments:
        """Split each text's windows into runs of at most ``width`` that share a minimizer."""
        sizes = np.array([len(text) for text in texts], np.int64)
        text_offsets = np.cumsum(sizes) - sizes
        window_limits = text_offsets + np.maximum(sizes - self._width + 1, 0)
        change_points, minimizers, recurs = self._changes(
            np.frombuffer(b"".join(texts), np.uint8)
        )

        starts = np.union1d(change_points, text_offsets)
        text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], sizes.sum()), window_limits[text_indices]
        )
        # The minimizer never changes in periodic text, so also split long runs.
        n_splits = np.maximum(-((starts - stops) // self._width), 0)
        starts = np.repeat(starts, n_splits) + self._width * positions_within_groups(
            n_splits
        )
        text_indices = np.repeat(text_indices, n_splits)
        stops = np.repeat(stops, n_splits)
        return Segments(
            minimizers[np.searchsorted(change_points, starts, side="right") - 1].view(
                np.int64
            ),
            (starts - text_offsets[text_indices]).astype(np.int32),
            np.minimum(stops - starts, self._width).astype(np.int32),
            np.logical_or.reduceat(recurs, starts),
            np.bincount(text_indices, minlength=len(texts)),
        )

    def _changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window positions where the minimizer changes, and the new minimizers.

        The third array flags each window after which the minimizer slides out and is replaced by
        another occurrence of the same hash.
        """
        positions = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        prev_min = None
        recurs = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data) - self._width + 1, _WINDOWS_PER_STEP):
            hashes = self._hashes(
                data[start : start + _WINDOWS_PER_STEP + self._width - 1]
            )
            minima = _sliding_minimum(hashes, self._width - self._length + 1)
            changed = np.flatnonzero(
                np.append(minima[0] != prev_min, minima[1:] != minima[:-1])
            )
            recurs[start : start + len(minima)] = hashes[: len(minima)] == minima
            recurs[start + changed - 1] = False
            positions.append(start + changed)
            minimizers.append(minima[changed])
            prev_min = minima[-1]
        return np.concatenate(positions), np.concatenate(minimizers), recurs

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the polynomial rolling hash of every substring of ``length`` bytes."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self._byte_values.take(data) * self._powers[: len(data)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self._length :] - prefix_sums[: -self._length]
        return hashes * self._inverse_powers[: len(hashes)]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
