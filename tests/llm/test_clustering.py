"""Test k-means clustering against brute-force Lloyd's algorithm using exact integer arithmetic."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quizmill.llm import queries
from quizmill.llm.clustering import KMeansConfig, cluster_vectors
from quizmill.llm.simplex import Simplex, select_principal_pivots
from tests.llm.corpus import collect_records, table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def reference_clustering(rows, config):
    """Return (id, cluster, squared distance) for each valid vector, and the final centroids."""
    points = [
        (
            vec_id,
            [
                min(max(math.floor(config.scale * x), -(2**63)), 2**63 - 1)
                for x in vector
            ],
        )
        for vec_id, vector in rows
        if len(vector or []) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row):
        digest = hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest()
        return "last" if row[0] is None else digest, row[1]

    def assign_clusters():
        return [
            min((squared_distance(p, c), i) for i, c in enumerate(centroids))
            for _, p in points
        ]

    centroids = [
        point for _, point in sorted(points, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        assignments = assign_clusters()
        for i in range(len(centroids)):
            if members := [
                point
                for (_, point), (_, label) in zip(points, assignments)
                if label == i
            ]:
                centroids[i] = [sum(values) // len(members) for values in zip(*members)]
    return [
        (row[0], label, dist) for row, (dist, label) in zip(points, assign_clusters())
    ], centroids


@given(st.data(), st.sampled_from([3, 1000, 10**9, 2**62]), st.integers(1, 6))
@settings(deadline=None, max_examples=400)
def test_distance_bounds_hold_and_nearest_breaks_ties_by_index(data, max_abs, n_pivots):
    vectors = st.lists(st.integers(-max_abs, max_abs), min_size=4, max_size=4)
    points, centroids = (
        data.draw(st.lists(vectors, min_size=1, max_size=12)) for _ in range(2)
    )
    pivots = select_principal_pivots(np.array(centroids), np.array(points), n_pivots)
    simplex = Simplex(
        pivots if data.draw(st.booleans()) else np.array(centroids), n_pivots
    )
    apexes = simplex.project(np.array(points))
    centroid_apexes = simplex.project(np.array(centroids))
    apexes = apexes.astype(np.float32)
    exact = [
        [squared_distance(point, centroid) for centroid in centroids]
        for point in points
    ]
    lower, upper = simplex.bounds(apexes, centroid_apexes)
    assert (lower <= np.array(exact, float)).all() and (
        np.array(exact, float) <= upper
    ).all()
    labels, dists, _ = simplex.nearest(
        np.array(points), apexes, np.array(centroids), centroid_apexes
    )
    assert list(zip(dists, labels)) == [
        (min(row), row.index(min(row))) for row in exact
    ]


def make_blobs(count):
    rng = random.Random(0)
    centers = [[rng.uniform(-4, 4) for _ in range(6)] for _ in range(12)]
    return [(i, [rng.gauss(x, 0.3) for x in centers[i % 12]]) for i in range(count)]


EDGE_CASE_VECTORS = [
    *((i, [0.5] * 6) for i in range(1000, 1200)),
    *[(None, [1.0] * 6), (7, [-0.001] * 6)] * 2,
    *((2000, [1.0] * 5 + [x]) for x in (None, math.nan, math.inf, -math.inf)),
    *[(2001, None), (2002, []), (2003, [1.0] * 7)],
]


@pytest.mark.parametrize(
    "rows",
    [make_blobs(400) + EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[198:], []],
    ids=["many", "few", "none"],
)
def test_clustering_matches_reference_on_edge_cases(spark, rows):
    config = KMeansConfig(dimensions=6, clusters=15, pivots=4)
    vectors_df = table(
        spark, rows, VECTORS_SCHEMA, clashing=["cluster", "point", "apex", "x"]
    )
    result = cluster_vectors(vectors_df.repartition(3), config)
    members, centroids = reference_clustering(rows, config)
    assert_same_rows(result.members.drop("n_compared"), members)
    assert [row["centroid"] for row in collect_records(result.clusters)] == centroids
    assert result.inertia == sum(dist for _, _, dist in members)


@pytest.mark.parametrize("usable", [3000, 5])
def test_sample_prefilter_preserves_initial_centroids(spark, usable):
    rows = [
        (vec_id, vector if vec_id < usable else None)
        for vec_id, vector in make_blobs(3000)
    ]
    config = KMeansConfig(dimensions=6, clusters=4, rounds=0, pivot_sample=4)
    result = cluster_vectors(table(spark, rows, VECTORS_SCHEMA), config)
    assert [
        row["centroid"] for row in collect_records(result.clusters)
    ] == reference_clustering(rows, config)[1]


def test_warm_starts_from_saved_centroids_and_assigns_new_vectors(spark, tmp_path):
    train_rows = make_blobs(500)[:300]
    new_rows = make_blobs(500)[300:] + EDGE_CASE_VECTORS
    initial = cluster_vectors(
        table(spark, train_rows, VECTORS_SCHEMA), KMeansConfig(6, 15, rounds=1)
    )
    initial.clusters.write.parquet(str(tmp_path / "clusters"))
    saved_df = spark.read.parquet(str(tmp_path / "clusters"))
    resumed = cluster_vectors(
        table(spark, train_rows, VECTORS_SCHEMA),
        KMeansConfig(6, 15, rounds=2),
        saved_df,
    )
    members, centroids = reference_clustering(train_rows, KMeansConfig(6, 15, rounds=3))
    assert_same_rows(resumed.members.drop("n_compared"), members)

    assigned = cluster_vectors(
        table(spark, new_rows, VECTORS_SCHEMA),
        KMeansConfig(6, 15, rounds=0),
        resumed.clusters,
    )
    points = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in new_rows[:-7]
    ]
    nearest = [
        (vec_id, min((squared_distance(p, c), i) for i, c in enumerate(centroids)))
        for vec_id, p in points
    ]
    assert_same_rows(
        assigned.members.drop("n_compared"),
        [(vec_id, label, dist) for vec_id, (dist, label) in nearest],
    )


@pytest.mark.parametrize(
    "start",
    [[], [(0, [1])], [(1, [1, 2])], [(0, None)], [(i, [1, 2]) for i in range(3)]],
)
def test_rejects_initial_centroids_incompatible_with_config(spark, start):
    clusters_df = table(spark, start, "cluster int, centroid array<long>")
    with pytest.raises(ValueError, match="1 to 2 centroids of 2 components"):
        cluster_vectors(
            table(spark, [], VECTORS_SCHEMA), KMeansConfig(2, 2), clusters_df
        )


def test_bounds_prune_most_comparisons(spark):
    result = cluster_vectors(
        table(spark, make_blobs(600), VECTORS_SCHEMA), KMeansConfig(6, 24, pivots=4)
    )
    assert result.members.selectExpr("avg(n_compared)").first()[0] < 5


def test_bounds_prune_most_comparisons_in_high_dimensions(spark, sample_dir):
    result = cluster_vectors(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    assert (
        result.members.selectExpr("avg(n_compared)").first()[0]
        < KMeansConfig.clusters / 5
    )


def test_distances_are_null_on_int64_overflow(spark):
    rows = [
        (1, [0.0, 1.0]),
        (2, [1e7, 0.0]),
        (3, [-3e38, 3e38]),
        (4, [1e12, 0.0]),
        (5, [2.0, 1.0]),
    ]
    config = KMeansConfig(dimensions=2, clusters=2)
    result = cluster_vectors(table(spark, rows, VECTORS_SCHEMA), config)
    members = [
        (*row, dist if dist < 2**63 else None)
        for *row, dist in reference_clustering(rows, config)[0]
    ]
    assert_same_rows(result.members.drop("n_compared"), members)
    assert result.inertia is None


def test_sample_embeddings_match_reference(spark, sample_dir):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    rows = [(vector["vec_id"], vector["embedding"]) for vector in vectors]
    members, centroids = reference_clustering(rows, KMeansConfig())
    inertias = Counter()
    for _, label, dist in members:
        inertias[label] += dist
    digests = [
        hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids
    ]
    expected = [
        (vec_id, label, dist, inertias[label], inertias.total(), digests[label])
        for vec_id, label, dist in members
    ]
    assert_same_rows(queries.embedding_clusters(spark, sample_dir), expected)
