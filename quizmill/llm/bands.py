"""Compression ratio thresholds as a function of the logarithm of text length."""

from typing import NamedTuple

import numpy as np

# Each entry is (length in bytes, minimum allowed ratio, maximum allowed ratio).
Bands = tuple[tuple[float, float, float], ...]

LEVELS_PER_OCTAVE = 4

# Typical dispersion of individual ratios, and typical curvature of their median across length levels.
_USUAL_SCATTER, _USUAL_BEND = 0.02, 0.003

# The interquartile range of n normal values has a relative standard error of 1.17 / sqrt(n).
_SPREAD_ERROR_FACTOR = 1.17
_STANDARD_ERRORS = 3


class TukeyFence(NamedTuple):
    """Outlier threshold placed ``ranges`` interquartile ranges beyond its quartile (Tukey, 1977).

    ``min_gap`` is its minimum distance from the median, as a fraction of the median.
    """

    ranges: float
    min_gap: float


def compare_to_bands(
    bands: Bands, n_bytes: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return -1 for ratios below the band for their length, 1 above it, and 0 within it (inclusive).

    Thresholds are interpolated over log length between entries and held constant beyond them.
    """
    lengths, lows, highs = np.array(bands).T
    log_bytes = np.log(np.maximum(n_bytes, 1))
    knots = np.log(lengths)
    too_low = ratios < np.interp(log_bytes, knots, lows)
    too_high = ratios > np.interp(log_bytes, knots, highs)
    return too_high.astype(int) - too_low


def fit(
    levels: np.ndarray,
    ratios: np.ndarray,
    counts: np.ndarray,
    lower_fence: TukeyFence,
    upper_fence: TukeyFence,
) -> Bands:
    """Fit bands to a histogram of compression ratios bucketed by length level.

    The per-level medians are smoothed into one curve, and residuals are pooled with weights that
    decay with distance. Dense levels therefore rely on their own data and sparse ones on their
    neighbours. Bands widen gradually as data gets sparser; there is no minimum-count cutoff.
    """
    grid = np.arange(32 * LEVELS_PER_OCTAVE)
    level_counts = np.bincount(levels, counts, len(grid))
    medians = np.zeros(len(grid))
    for level in np.flatnonzero(level_counts):
        medians[level] = _weighted_quantiles(
            ratios[levels == level], counts[levels == level], 0.5
        )
    centres, std_errors = _whittaker_smooth(medians, level_counts)

    bands, residuals = [], ratios - centres[levels]
    for level, centre, margin in zip(grid, centres, _STANDARD_ERRORS * std_errors):
        weights = counts * np.exp(-np.abs(levels - level))
        q1, q3 = _weighted_quantiles(residuals, weights, [0.25, 0.75])
        adjusted_iqr = (q3 - q1) * (
            1 + _STANDARD_ERRORS * _SPREAD_ERROR_FACTOR / np.sqrt(weights.sum())
        )
        low = (
            centre
            + min(q1 - lower_fence.ranges * adjusted_iqr, -lower_fence.min_gap * centre)
            - margin
        )
        high = (
            centre
            + max(q3 + upper_fence.ranges * adjusted_iqr, upper_fence.min_gap * centre)
            + margin
        )
        length = 2 ** ((level + 0.5) / LEVELS_PER_OCTAVE)
        bands.append((float(length), *np.clip([low, high], 0, 1).round(6).tolist()))
    return tuple(bands)


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, quantiles: float | list[float]
) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    cumulative_weights = np.cumsum(weights[order])
    return values[order][
        np.searchsorted(
            cumulative_weights, np.multiply(quantiles, cumulative_weights[-1])
        )
    ]


def _whittaker_smooth(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth with a curvature penalty (Whittaker, 1923) and return the curve and its standard errors."""
    identity = np.eye(len(values))
    first_diff = np.diff(identity, 1, axis=0)
    second_diff = np.diff(identity, 2, axis=0)
    # A small first-difference penalty keeps the matrix invertible when only one level has data.
    penalty = (
        _USUAL_SCATTER / _USUAL_BEND
    ) ** 2 * second_diff.T @ second_diff + 1e-3 * first_diff.T @ first_diff
    covariance = np.linalg.inv(np.diag(weights) + penalty)
    return covariance @ (weights * values), _USUAL_SCATTER * np.sqrt(
        np.diag(covariance)
    )
