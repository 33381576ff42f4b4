-- Five rounds of k-means in integers, comparing every vector with all forty centroids.
WITH RECURSIVE points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), rounds (round, centroids, members) AS (
    SELECT 0, list(point ORDER BY sha256('2:' || vec_id))[:40],
           NULL::STRUCT(vec_id BIGINT, cluster BIGINT, distance BIGINT, centroid BIGINT[])[]
    FROM points
    UNION ALL (
        WITH measured AS (
            SELECT vec_id, point, centroids, list_transform(centroids, lambda c: list_sum(
                list_transform(point, lambda x, place: (x - c[place]) * (x - c[place]))
            )::BIGINT) AS distances
            FROM points, (SELECT centroids FROM rounds)
        ), assigned AS (
            SELECT vec_id, point, list_min(distances) AS distance,
                   list_position(distances, distance) AS cluster, centroids[cluster] AS centroid
            FROM measured
        ), means AS (
            SELECT cluster, list(mean ORDER BY place) AS mean
            FROM (SELECT cluster, place, floor(sum(point[place]) / count(*))::BIGINT AS mean
                  FROM assigned, range(1, 65) AS places (place) GROUP BY cluster, place)
            GROUP BY cluster
        )
        SELECT round + 1, list(coalesce(mean, centroid) ORDER BY cluster),
               (SELECT list((a.vec_id, a.cluster - 1, a.distance, a.centroid)) FROM assigned a)
        FROM (SELECT round, unnest(centroids) AS centroid,
                     generate_subscripts(centroids, 1) AS cluster
              FROM rounds WHERE round <= 5)
        LEFT JOIN means USING (cluster) GROUP BY round
    )
)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM (SELECT unnest(members, max_depth := 2) FROM rounds WHERE round = 6)
