"""k-means in exact integer arithmetic, with an n-simplex projection to skip most distance checks.

Vectors are quantised and projected once, then materialized with their apexes. Each iteration
projects the centroids onto the same base simplex. Executors prune centroids by the resulting
distance bounds, compute exact distances to the rest and emit one partial sum per cluster. Vectors
are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizmill.llm.frames import (
    materialize_with_cleanup,
    limit_arrow_batch_size,
    materialize,
)
from quizmill.llm.simplex import Simplex, select_exact_dtype, select_principal_pivots
from quizmill.sources.scratch import create_small_df

# Centroids are sent to every task, so their total number of components is capped.
MAX_MODEL_CELLS = 1 << 24

_BOUNDS_PER_STEP = 1 << 20
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class KMeansConfig:
    """k-means parameters. Each component x is quantised to the integer floor(``scale`` * x).

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. Up to ``pivots`` points span the base simplex; they are derived from the first
    ``pivot_sample`` vectors in that order. Both settings affect performance only, never the result.
    """

    dimensions: int = 64
    clusters: int = 40
    rounds: int = 5
    scale: int = 256
    seed: int = 2
    pivots: int = 48
    pivot_sample: int = 2048

    def __post_init__(self):
        if min(self.dimensions, self.clusters, self.pivots, self.pivot_sample) < 1:
            raise ValueError(
                "dimensions, clusters, pivots and their sample must be positive"
            )
        if max(self.clusters, self.pivot_sample) * self.dimensions > MAX_MODEL_CELLS:
            raise ValueError(
                f"centroids and sample may have {MAX_MODEL_CELLS} components at most"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The result of a k-means fit.

    ``members`` has vec_id, cluster, the squared ``distance`` and ``n_compared``, the number of
    centroids left to compare after pruning. ``clusters`` has cluster, centroid, size and inertia.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int | None


def cluster_vectors(
    vectors_df: DataFrame,
    config: KMeansConfig = KMeansConfig(),
    initial_df: DataFrame | None = None,
) -> ClusteringResult:
    """Cluster the ``embedding`` column with Lloyd's algorithm, then run a final assignment pass.

    Each vector is assigned to the nearest centroid, with ties going to the lowest cluster id. Each
    centroid moves to the floor of its vectors' mean, or stays unchanged if its cluster is empty.
    With fewer vectors than clusters, each vector seeds one cluster. To warm-start, pass the
    ``clusters`` of an earlier fit as ``initial_df``; cluster ids are preserved. With zero rounds,
    this assigns new vectors to the existing clusters.

    Vectors that are null, have the wrong length or contain a null or non-finite component are
    dropped. Duplicate rows count separately, and null ids are chosen last as initial centroids.
    Components are clamped to the 64-bit range; a distance or inertia that overflows it is compared
    exactly but reported as null. Extra columns are ignored, and empty input gives no clusters.
    """
    points_df = _quantise(limit_arrow_batch_size(vectors_df), config)
    sample = _sample_initial_centroids(points_df, vectors_df.count(), config)
    centroids = (
        sample[: config.clusters]
        if initial_df is None
        else _collect_centroids(initial_df, config)
    )
    pivot_sample = (
        sample[: config.pivot_sample]
        if len(sample)
        else np.zeros((1, config.dimensions))
    )
    pivots = select_principal_pivots(
        pivot_sample[: config.clusters], pivot_sample, config.pivots
    )
    simplex = Simplex(pivots, config.pivots)

    def fit() -> DataFrame:
        nonlocal centroids
        projected_df = materialize(_project(points_df, simplex), "apexes")
        for _ in range(config.rounds):
            new_centroids = _update_centroids(projected_df, simplex, centroids)
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return _assign_clusters(projected_df, simplex, centroids)

    members_df = materialize_with_cleanup(fit, "members")
    return _summarise_clusters(members_df, centroids)


def _collect_centroids(clusters_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Collect and validate an earlier fit's centroids, fetching at most one more than allowed."""
    rows = (
        clusters_df.select("cluster", "centroid")
        .orderBy("cluster")
        .take(config.clusters + 1)
    )
    shapes = [(row.cluster, len(row.centroid or [])) for row in rows]
    expected_shapes = [
        (cluster_id, config.dimensions) for cluster_id in range(config.clusters)
    ]
    if not rows or shapes != expected_shapes[: len(rows)]:
        raise ValueError(
            f"start from 1 to {config.clusters} centroids of {config.dimensions} components,"
            " numbered from 0"
        )
    return np.array([row.centroid for row in rows], np.int64)


def _quantise(vectors_df: DataFrame, config: KMeansConfig) -> DataFrame:
    is_finite = "coalesce(abs(double(x)) < double('inf'), false)"
    is_valid = (
        f"size(embedding) = {config.dimensions} AND forall(embedding, x -> {is_finite})"
    )
    scaled = f"greatest(least({config.scale} * double(x), {_MAX_LONG}D), -{_MAX_LONG}D)"
    return vectors_df.filter(is_valid).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scaled})) AS point"
    )


def _sample_initial_centroids(
    points_df: DataFrame, n_rows: int, config: KMeansConfig
) -> np.ndarray:
    """Return the points with the lowest seeded hashes, in hash order.

    To avoid every task sending a full top-k to the driver, hashes are prefiltered by the longest
    prefix of zeros expected to match enough of the ``n_rows`` rows. If too few match, the query is
    retried with one fewer zero.
    """
    id_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    hashed_df = points_df.withColumn("draw", id_hash)
    sample_size = max(config.clusters, config.pivot_sample)
    for n_zeros in reversed(range(len(f"{n_rows // (2 * sample_size):x}"))):
        candidates_df = (
            hashed_df.filter(F.col("draw").startswith("0" * n_zeros))
            if n_zeros
            else hashed_df
        )
        rows = candidates_df.orderBy(F.asc_nulls_last("draw"), "point").take(
            sample_size
        )
        if len(rows) == sample_size:
            break
    return np.array([row.point for row in rows], np.int64).reshape(
        -1, config.dimensions
    )


def _to_numpy_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(values: pa.Array, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * (len(values) // n_rows), values
    )


def _project(points_df: DataFrame, simplex: Simplex) -> DataFrame:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            apexes = simplex.project(_to_numpy_matrix(batch["point"])).astype(
                np.float32
            )
            yield batch.append_column(
                "apex", _to_list_array(pa.array(apexes.ravel()), len(batch))
            )

    return points_df.mapInArrow(
        project_batches, f"{points_df.schema.toDDL()}, apex array<float>"
    )


def _iter_assignments(
    batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of bounded size, each with the :meth:`Simplex.nearest` result for its points."""
    if not len(centroids):
        return
    centroid_apexes = simplex.project(centroids)
    chunk_size = max(_BOUNDS_PER_STEP // len(centroids), 1)
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            points = _to_numpy_matrix(chunk["point"])
            apexes = _to_numpy_matrix(chunk["apex"])
            yield chunk, *simplex.nearest(points, apexes, centroids, centroid_apexes)


def _update_centroids(
    projected_df: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    """Run one Lloyd iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for chunk, labels, _, _ in _iter_assignments(batches, simplex, centroids):
            points = _to_numpy_matrix(chunk["point"])
            order = np.argsort(labels)
            cluster_ids, starts, counts = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            sums[cluster_ids] += np.add.reduceat(
                points[order].astype(select_exact_dtype(points)), starts
            )
            sizes[cluster_ids] += counts
        if len(cluster_ids := np.flatnonzero(sizes)):
            totals = _to_list_array(
                pa.array(sums[cluster_ids].ravel().tolist(), pa.decimal128(38)),
                len(cluster_ids),
            )
            yield pa.record_batch(
                {"cluster": cluster_ids, "size": sizes[cluster_ids], "sums": totals}
            )

    means = (
        projected_df.select("point", "apex")
        .mapInArrow(
            compute_partial_sums, "cluster long, size long, sums array<decimal(38, 0)>"
        )
        .select("cluster", "size", F.posexplode("sums").alias("place", "total"))
        .groupBy("cluster", "place")
        .agg(F.expr("(sum(total) - pmod(sum(total), sum(size))) div sum(size) AS mean"))
        .toArrow()
    )
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["place"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated


def _assign_clusters(
    projected_df: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, labels, distances, n_compared in _iter_assignments(
            batches, simplex, centroids
        ):
            clamped_distances = np.minimum(distances, _MAX_LONG).astype(np.int64)
            yield pa.record_batch(
                {
                    "vec_id": chunk["vec_id"],
                    "cluster": labels.astype(np.int32),
                    "distance": pa.array(clamped_distances, mask=distances > _MAX_LONG),
                    "n_compared": n_compared,
                }
            )

    id_ddl = projected_df.select("vec_id").schema.toDDL()
    return projected_df.mapInArrow(
        assign_batches, f"{id_ddl}, cluster int, distance long, n_compared int"
    )


def _summarise_clusters(
    members_df: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    inertia = F.expr("if(count(distance) = count(*), try_sum(distance), NULL)")
    stats_rows = members_df.groupBy("cluster").agg(F.count("*"), inertia).collect()
    stats = {cluster_id: values for cluster_id, *values in stats_rows}
    rows = [
        (i, centroid, *stats.get(i, (0, 0)))
        for i, centroid in enumerate(centroids.tolist())
    ]
    schema = StructType.fromDDL(
        "cluster int, centroid array<long>, size long, inertia long"
    )
    inertias = [row[-1] for row in rows]
    total_inertia = (
        None if None in inertias or sum(inertias) > _MAX_LONG else sum(inertias)
    )
    return ClusteringResult(
        members_df,
        create_small_df(members_df.sparkSession, rows, schema),
        total_inertia,
    )
