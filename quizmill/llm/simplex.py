"""The n-simplex projection (Connor, Vadicamo and Rabitti, 2017) for integer vectors.

Pivots span a base simplex, and a point's distances to them determine an apex above it. The distance
between two apexes is a lower bound on the distance between their points; reflecting one apex across
the base gives an upper bound.
"""

import numpy as np

# A new pivot's altitude above the current base must exceed this fraction of the base's diameter.
_MIN_ALTITUDE = 0.02

# Approximate number of vector components per batch when computing exact distances.
_CELLS_PER_STEP = 1 << 17


def select_exact_dtype(*arrays: np.ndarray) -> type:
    """Return int64 if sums of squared distances fit in it, otherwise object (Python integers)."""
    max_abs = max(max(-int(array.min()), int(array.max())) for array in arrays)
    return np.int64 if arrays[0].shape[1] * (2 * max_abs) ** 2 < 2**62 else object


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared distances, broadcasting ``others`` if it has a single row."""
    if not len(points):
        return np.zeros(0, np.int64)
    dtype = select_exact_dtype(points, others)
    differences = points.astype(dtype, copy=False) - others.astype(dtype, copy=False)
    return (differences * differences).sum(axis=1)


def select_principal_pivots(
    centroids: np.ndarray, sample: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Return the sample mean and a point on each principal axis of the centroids, then the sample.

    The closer the centroids are to the base, the tighter the bounds. As points are assigned to
    them, centroids move towards the mean and along the principal axes, so they stay near this base.
    """
    mean = sample.mean(axis=0)
    deviations = np.vstack([centroids - mean, (sample - mean) / np.sqrt(len(sample))])
    _, singular_values, axes = np.linalg.svd(deviations, full_matrices=False)
    pivots = np.vstack([mean, mean + singular_values[0] * axes[: n_pivots - 1]])
    return pivots.clip(-(2.0**62), 2.0**62).round().astype(np.int64)


class Simplex:
    """A base simplex of up to ``n_pivots`` pivots, selected greedily from the candidates.

    Each new pivot is the candidate furthest from the span of those already selected.
    """

    def __init__(self, candidates: np.ndarray, n_pivots: int):
        self.pivots = candidates[:1]
        self._base = np.zeros((0, 0))
        while len(self.pivots) < n_pivots:
            apexes = self.project(candidates)
            furthest = apexes[:, -1].argmax()
            if apexes[furthest, -1] <= _MIN_ALTITUDE * self._base.max(initial=0):
                break
            self.pivots = np.vstack([self.pivots, candidates[furthest]])
            self._base = np.vstack(
                [np.pad(self._base, [(0, 0), (0, 1)]), apexes[furthest]]
            )
        # The altitude is the square root of a difference, so it loses half its significant digits.
        condition_number = np.linalg.cond(self._base) if self._base.size else 1
        self._doubt = 8 * np.sqrt(
            np.finfo(float).eps * len(self.pivots) * condition_number
        )
        # Widen the tolerance because apexes may be stored in single precision.
        self._doubt += 4 * float(np.finfo(np.float32).eps)

    def project(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's apex from its pivot distances. The last column is the altitude."""
        sq_dists = np.stack(
            [squared_distances(points, pivot[None]) for pivot in self.pivots]
        )
        sq_edges = squared_distances(self.pivots, self.pivots[:1])
        dot_products = (sq_dists[0] - sq_dists[1:] + sq_edges[1:, None]).astype(
            float
        ) / 2
        coords = np.linalg.solve(self._base, dot_products).T
        altitudes = np.sqrt(
            np.maximum(sq_dists[0].astype(float) - (coords * coords).sum(axis=1), 0)
        )
        return np.column_stack([coords, altitudes])

    def bounds(
        self, apexes: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on pairwise squared distances, allowing for rounding."""
        apexes = apexes.astype(float, copy=False)
        sq_norms = (apexes * apexes).sum(axis=1)[:, None] + (others * others).sum(
            axis=1
        )
        midpoint = sq_norms - 2 * apexes[:, :-1] @ others[:, :-1].T
        margin = 2 * np.outer(apexes[:, -1], others[:, -1]) + self._doubt * sq_norms
        return midpoint - margin, midpoint + margin

    def nearest(
        self,
        points: np.ndarray,
        apexes: np.ndarray,
        centroids: np.ndarray,
        centroid_apexes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid, its squared distance and the comparison count.

        The exact distance to the centroid with the lowest upper bound is computed first. Centroids
        whose lower bound exceeds it are pruned, and the rest are compared exactly. Ties go to the
        lowest centroid index.
        """
        lower, upper = self.bounds(apexes, centroid_apexes)
        seed_ids = upper.argmin(axis=1)
        seed_dists = squared_distances(points, centroids[seed_ids]).astype(
            select_exact_dtype(points, centroids)
        )
        is_candidate = lower <= seed_dists.astype(float)[:, None]
        is_candidate[np.arange(len(points)), seed_ids] = True
        point_ids, centroid_ids = np.nonzero(is_candidate)
        dists = seed_dists[point_ids]
        pending = np.flatnonzero(centroid_ids != seed_ids[point_ids])
        for batch in np.array_split(
            pending, 1 + len(pending) * points.shape[1] // _CELLS_PER_STEP
        ):
            dists[batch] = squared_distances(
                points[point_ids[batch]], centroids[centroid_ids[batch]]
            )
        n_compared = is_candidate.sum(axis=1, dtype=np.int32)
        offsets = np.cumsum(n_compared) - n_compared
        min_dists = np.minimum.reduceat(dists, offsets)
        labels = np.minimum.reduceat(
            np.where(dists == min_dists[point_ids], centroid_ids, len(centroids)),
            offsets,
        )
        return labels, min_dists, n_compared
