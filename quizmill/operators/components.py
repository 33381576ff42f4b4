"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
graph shrinks geometrically regardless of topology, so even a long chain takes O(log n) iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.skew import salted_join
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics

# Switch to single-task union-find once the contracted graph has at most this many edges.
MAX_LOCAL_EDGES = 200_000


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            parent[high] = low
    yield pa.record_batch(
        {"node": list(parent), "component": [find_root(node) for node in parent]}
    )


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    min_hash_node_sql = f"if(xxhash64({iteration}, a) < xxhash64({iteration}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node_sql} AS lower"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(lower, xxhash64({iteration}, lower))"), F.count("*"))
        .toDF("node", "component", "degree")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, salting the joins on high-degree nodes."""
    for endpoint, opposite in ("a", "b"), ("b", "a"):
        targets = mapping.toDF(endpoint, f"from_{endpoint}", "degree")
        edges = salted_join(edges, targets, endpoint, "degree", opposite).drop("degree")
    endpoint_exprs = "least(from_a, from_b) AS a", "greatest(from_a, from_b) AS b"
    return edges.filter("from_a != from_b").selectExpr(*endpoint_exprs).distinct()


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges (a, b) with its ``component``, the id of a member node."""
    mappings, edges = [], checkpoint(edges)
    while True:
        mapping = checkpoint(_select_merge_targets(edges, len(mappings)))
        mappings.append(mapping.drop("degree"))
        edges, metrics = checkpoint_with_metrics(
            _contract_edges(edges, mapping), count=F.count("*")
        )
        if metrics["count"] <= max_local_edges:
            break
    if metrics["count"]:
        mappings.append(
            edges.coalesce(1).mapInArrow(_run_union_find, "node long, component long")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        sizes = mapping.groupBy("component").count()
        components = salted_join(
            mapping, final_labels, "component", "count", "node", "left", sizes
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components
