"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes whose signatures match in a band share a bucket. Each member is verified only against the
   bucket's pivot, so a bucket of n near duplicates costs n comparisons.
3. A bucket whose non-pivot members still span several groups may contain more links. Its members go
   through an exact prefix filter, which generates only cross-group pairs that could reach the
   threshold. Buckets are never capped or expanded into all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.llm.frames import (
    limit_arrow_batch_size,
    filter_by_verdicts,
    materialize,
    row_key,
    text_bytes,
)
from quizmill.llm.prefix_filter import find_candidate_pairs
from quizmill.llm.sieve import join_with_prefilter
from quizmill.llm.superminhash import (
    compute_band_keys,
    intersection_size,
    build_shingle_sets,
    compute_signatures,
)
from quizmill.llm.words import split_text_batches
from quizmill.operators.components import connected_components
from quizmill.operators.skew import salted_join
from quizmill.sources.lookups import broadcast_if_small

# Limits per verification cell (one UDF call), which holds at most two texts per pair. Cells with
# long texts get fewer pairs, down to one, to keep their total size within the shingle limit.
PAIRS_PER_CELL = 512
SHINGLES_PER_CELL = 1 << 21


@dataclass(frozen=True)
class SimilarityRule:
    """Texts are linked if their shingle sets have a Jaccard similarity of ``percent`` or more.

    With the default bands, the probability that a pair shares no bucket (a false negative) is 5e-6
    at the threshold and 5e-8 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    slots_per_band: int = 4

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = intersection_size(left, right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept and row_key for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts are compared in full at any length, with ASCII letters lowercased. A null or empty text
    has no shingles and forms a singleton group. Duplicate rows get the same result, and rows that
    share only an id are evaluated by their own texts. A null id is kept only if its group has no
    non-null id. Extra columns are ignored, and empty input gives empty output.
    """
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", row_key(), text_bytes().alias("text")
    )
    sketches = materialize(_compute_sketches(texts, rule), "sketches")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            F.count("*").alias("n_docs"),
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    labelled = nodes.join(_cluster_nodes(nodes, texts, rule), "node", "left").select(
        "set_digest", "n_docs", "first_id", F.coalesce("label", "node").alias("label")
    )
    labelled = materialize(labelled, "grouped")
    components = labelled.groupBy("label").agg(
        F.count("*").alias("n_nodes"), F.min("first_id").alias("lowest_id")
    )
    assignments = salted_join(labelled, components, "label", "n_nodes", "set_digest")
    assignments = materialize(
        assignments.select("set_digest", "n_docs", "lowest_id"), "named"
    )
    component_id = F.coalesce("lowest_id", "doc_id")
    return salted_join(
        sketches, assignments, "set_digest", "n_docs", "row_key", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each group, with all its columns."""
    return filter_by_verdicts(docs, find_near_duplicate_groups(docs, rule))


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"].to_pylist(), rule.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(sets, rule.bands * rule.slots_per_band), rule.bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "buckets": list(band_keys),
                }
            )

    id_schema = texts.select("doc_id", "row_key").schema.toDDL()
    return texts.mapInArrow(
        sketch_batches,
        f"{id_schema}, n_shingles long, set_digest binary, buckets array<long>",
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the component ``label`` and ``group_size`` of every node with at least one link."""
    members = _bucket_members(nodes)
    candidate_keys = (
        members.select("node").distinct().join(nodes.select("node", "row_key"), "node")
    )
    candidates = join_with_prefilter(
        texts, materialize(candidate_keys, "involved"), "row_key"
    )
    candidates = materialize(
        candidates.select("node", "text").dropDuplicates(["node"]), "texts"
    )

    non_pivots = members.filter("node != pivot")
    links = _verify(_pivot_pairs(non_pivots, nodes), candidates, rule)
    groups = _label_components(links)
    unresolved = join_with_prefilter(
        candidates, _find_unresolved_nodes(non_pivots, groups), "node"
    )
    pairs = find_candidate_pairs(unresolved, rule.shingle_words, rule.percent)
    extra_links = _verify(pairs, candidates, rule)
    return (
        groups if extra_links.isEmpty() else _label_components(links.union(extra_links))
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, pivot) for every member of a bucket with at least two members."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.min("node").alias("pivot")
    )
    shared_buckets = materialize(buckets.filter("n_members > 1"), "buckets")
    members = salted_join(entries, shared_buckets, "bucket", "n_members", "node")
    return materialize(members.drop("n_members"), "members")


def _pivot_pairs(non_pivots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each node with each of its distinct pivots (at most one per band)."""
    pivots = non_pivots.groupBy("node").agg(F.collect_set("pivot").alias("pivots"))
    return pivots.join(nodes.select("node", "size"), "node").selectExpr(
        "array_min(pivots) AS home", "node", "explode(pivots) AS partner", "size"
    )


def assign_verification_cells(pairs: DataFrame) -> DataFrame:
    """Assign each pair (home, node, partner, size) to the ``cell`` in which it is verified.

    Pairs with the same ``home`` tend to share texts, so they are co-located and each text is
    shuffled once for many pairs. ``size`` is the shingle count of one text in the pair; candidates
    rarely differ much in size. Only pairs with the same cell capacity share a cell.
    """
    capacity = f"least(greatest({SHINGLES_PER_CELL} div size, 1), {PAIRS_PER_CELL})"
    return (
        pairs.orderBy("home", "node", "partner")
        .withColumn("bits", F.expr(f"length(bin({capacity})) - 1"))
        .selectExpr(
            "64 * shiftright(monotonically_increasing_id(), bits) + bits AS cell",
            "node",
            "partner",
        )
    )


def _verify(pairs: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Verify (node, partner) pairs and return links (a, b) that span those meeting the threshold.

    Each cell uses union-find to skip comparing nodes that are already connected.
    """

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_pylist()
        text_batches = (
            batch["text"].to_pylist() for batch in split_text_batches(cell.to_batches())
        )
        shingle_batches = (
            build_shingle_sets(batch, rule.shingle_words) for batch in text_batches
        )
        sets = dict(
            zip(nodes, (shingles for batch in shingle_batches for shingles in batch))
        )
        parent, links = {node: node for node in nodes}, []

        def find(node: int) -> int:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for node, partners in zip(nodes, cell["partners"].to_pylist()):
            for partner in partners:
                if find(node) != find(partner) and rule.links(
                    sets[node], sets[partner]
                ):
                    parent[find(node)] = find(partner)
                    links.append({"a": node, "b": partner})
        return pa.Table.from_pylist(
            links, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    cells = materialize(assign_verification_cells(pairs), "pairs")
    endpoints = cells.union(
        cells.selectExpr("cell", "partner AS node", "NULL AS partner")
    )
    adjacency = endpoints.groupBy("cell", "node").agg(
        F.collect_list("partner").alias("partners")
    )
    cell_texts = texts.join(broadcast_if_small(adjacency, 2 * cells.count()), "node")
    links = cell_texts.groupBy("cell").applyInArrow(
        build_spanning_forest, "a long, b long"
    )
    return materialize(links, "links")


def _label_components(links: DataFrame) -> DataFrame:
    labels = materialize(connected_components(links).toDF("node", "label"), "labels")
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return salted_join(labels, sizes, "label", "group_size", "node")


def _find_unresolved_nodes(non_pivots: DataFrame, groups: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a node from another group, ignoring pivots."""
    labelled = materialize(
        non_pivots.join(groups, "node", "left").selectExpr(
            "bucket",
            "node",
            "coalesce(label, node) AS label",
            "coalesce(group_size, 1) AS group_size",
        ),
        "labelled",
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.count("*").alias("n_members"), F.expr("min(label) != max(label) AS mixed")
        )
        .filter("mixed")
    )
    unresolved = salted_join(labelled, mixed_buckets, "bucket", "n_members", "node")
    return materialize(
        unresolved.select("node", "label", "group_size").distinct(), "unsettled"
    )
