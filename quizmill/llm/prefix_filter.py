"""Generate cross-group candidate pairs for a set similarity join using prefix filtering.

Shingles that occur in exactly the same sets are merged into one weighted token, and tokens are
ordered by ascending frequency. Two similar sets can skip only limited weight before their first
shared token, so each set is indexed only under the tokens in its prefix (Xiao et al., WWW 2008).
The same bound applies to later shared tokens, so an oversized bucket is split by the next token for
as long as that at least halves its estimated cost. Pages generated from one template end up in
small buckets of pages that match in several fields. Buckets are never capped, and there are no
false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizmill.llm.frames import materialize
from quizmill.llm.superminhash import build_shingle_sets
from quizmill.llm.words import split_text_batches
from quizmill.operators.groups import union_all
from quizmill.operators.pairing import join_on_signature
from quizmill.operators.skew import salted_join
from quizmill.sources.lookups import force_shuffle_join

# A bucket is oversized if more than this many members are outside its largest group.
CROWD = 8

# Number of 64-bit words in each set's parity bitmap.
_PARITY_WORDS = 8
_PARITY_COLUMNS = [f"parity_{word}" for word in range(_PARITY_WORDS)]

_NODES_PER_TILE = 16
_MEMBER_COLUMNS = ["node", "label", "size"]


def find_candidate_pairs(
    nodes: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return candidate pairs (home, node, partner, size).

    ``nodes`` must have ``node``, ``text``, ``label`` and ``group_size`` columns. The result
    includes every pair with different labels and a Jaccard similarity of ``percent`` or more.
    """
    sets = _add_shingles(nodes, shingle_words)
    entries = _build_bucket_entries(_find_shared_tokens(sets), percent)
    entries = materialize(
        entries.join(sets.drop("shingles", "label", "size"), "node"), "entries"
    )
    columns = [*_MEMBER_COLUMNS, "group_size", "reach", *_PARITY_COLUMNS]
    # Avoid self-joining a bucket's dominant group: only other groups probe its entries.
    index_entries = entries.filter(_index_prefix_condition(percent)).select(
        F.xxhash64("bucket", "dominant").alias("signature"),
        *(F.col(name).alias(f"other_{name}") for name in columns),
    )
    probe_sides = F.expr("if(dominant, array(false), array(false, true))")
    probe_entries = entries.withColumn("side", F.explode(probe_sides)).select(
        F.xxhash64("bucket", "side").alias("signature"), *columns
    )
    # Bitmap filter: each differing parity bit implies an unshared shingle (Sandes et al., 2020).
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _PARITY_COLUMNS
    )
    max_overlap = (
        f"least(reach, other_reach, (size + other_size - ({hamming_distance})) div 2)"
    )
    left = F.expr("struct(group_size, label, node)")
    right = F.expr(
        "struct(other_group_size AS group_size, other_label label, other_node node)"
    )
    # Key ``home`` on a tile of the larger group to co-locate the pairs that need that tile's texts.
    tile = f"pmod(xxhash64(big.node), ceil(big.group_size / {_NODES_PER_TILE}))"
    return (
        join_on_signature(index_entries, probe_entries)
        .filter("label != other_label AND other_size <= size")
        .filter(f"{100 + percent} * {max_overlap} >= {percent} * (size + other_size)")
        .select(
            F.least(left, right).alias("small"),
            F.greatest(left, right).alias("big"),
            "size",
        )
        .selectExpr(
            f"xxhash64(big.label, {tile}) AS home",
            "small.node",
            "big.node AS partner",
            "size",
        )
        .distinct()
    )


def _add_shingles(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``shingles``, ``size`` and a parity bitmap of the shingle counts per hash bin."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bins = 64 * _PARITY_WORDS
        for batch in split_text_batches(batches):
            unsigned_sets = build_shingle_sets(batch["text"].to_pylist(), shingle_words)
            sets = [shingles.view(np.int64) for shingles in unsigned_sets]
            counts = np.array(
                [np.bincount(hashes % n_bins, minlength=n_bins) for hashes in sets]
            )
            parity_words = pa.array(
                list(np.packbits(counts % 2, axis=1).view(np.int64))
            )
            shingled = batch.drop_columns("text").append_column(
                "shingles", pa.array(sets)
            )
            yield shingled.append_column("words", parity_words)

    schema = "node long, label long, group_size long, shingles array<long>, words array<long>"
    sets = nodes.select("node", "label", "group_size", "text").mapInArrow(
        shingle_batches, schema
    )
    parity_exprs = (f"words[{i}] AS {name}" for i, name in enumerate(_PARITY_COLUMNS))
    sized_sets = sets.selectExpr("*", "bigint(size(shingles)) AS size", *parity_exprs)
    return materialize(sized_sets.drop("words"), "sets")


def _find_shared_tokens(sets: DataFrame) -> DataFrame:
    """Return each node's tokens that also occur in another group, with their ``weight``.

    ``onward`` is the suffix sum of weights starting at the token, and ``later`` is the number of
    tokens after it. A trailing zero-weight sentinel represents having no further shared tokens.
    """
    postings = sets.select(*_MEMBER_COLUMNS, F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("node")).alias("token"),
            F.expr("min(label) != max(label) AS contested"),
        )
        .filter("contested")
    )
    shared_postings = salted_join(
        postings,
        materialize(shared_shingles, "contested"),
        "shingle",
        "holders",
        "node",
    )
    weighted = shared_postings.groupBy(*_MEMBER_COLUMNS, "holders", "token").agg(
        F.count("*").alias("weight")
    )
    sentinels = sets.selectExpr(
        *_MEMBER_COLUMNS, "NULL AS holders", "0L AS token", "0L AS weight"
    )
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc_nulls_first("holders"), "token"
    )
    tokens = weighted.union(sentinels).select(
        *_MEMBER_COLUMNS,
        "token",
        "weight",
        F.sum("weight").over(suffix_window).alias("onward"),
        (F.row_number().over(suffix_window) - 1).alias("later"),
    )
    return materialize(tokens, "tokens")


def _index_prefix_condition(percent: int) -> str:
    """Return a SQL predicate for whether an entry can be the smaller set of a similar pair."""
    return f"{100 + percent} * reach >= {2 * percent} * size"


def _build_bucket_entries(tokens: DataFrame, percent: int) -> DataFrame:
    """Build entries so that any two similar nodes from different groups share a ``bucket``.

    ``reach`` is an upper bound on a node's overlap with any node whose first shared tokens are the
    ones that define the bucket.
    """
    initial_entries = tokens.withColumnRenamed("token", "bucket").withColumn(
        "reach", F.col("onward")
    )
    entries, finalized = (
        _add_partner_counts(
            initial_entries.filter(f"100 * reach >= {percent} * size"), percent
        ),
        [],
    )
    # Splitting scans every member's remaining tokens, so only try it if that is cheaper than pairing.
    is_oversized = F.expr(
        f"partners > {CROWD} AND all_later BETWEEN 1 AND partners * members"
    )
    while not (oversized := entries.filter(is_oversized)).isEmpty():
        children = _add_partner_counts(
            _expand_by_next_token(oversized, tokens, percent), percent
        )
        split_costs = children.groupBy("parent", "parent_work").agg(
            F.expr("sum(partners + 1) AS work")
        )
        rejected_splits = materialize(
            split_costs.filter("2 * work > parent_work").select("parent"), "futile"
        )
        unsplit = oversized.join(rejected_splits.toDF("bucket"), "bucket", "left_semi")
        finalized += [entries.filter(~is_oversized), unsplit]
        entries = children.join(rejected_splits, "parent", "left_anti")
    output_columns = [
        "bucket",
        *_MEMBER_COLUMNS,
        "reach",
        "label = top_label AS dominant",
    ]
    return union_all(*(df.selectExpr(*output_columns) for df in [*finalized, entries]))


def _add_partner_counts(entries: DataFrame, percent: int) -> DataFrame:
    """Add estimated ``partners`` per entry and drop buckets that cannot produce a link."""
    indexed_size = f"if({_index_prefix_condition(percent)}, size, NULL)"
    buckets = (
        entries.groupBy("bucket", "label")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count({indexed_size}) AS hosts"),
            F.expr(f"min({indexed_size}) AS size"),
            F.expr("sum(later) AS later"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("sum(n) AS members"),
            F.expr("double(least(sum(n) - max(n), sum(hosts))) AS partners"),
            F.expr("max_by(label, n) AS top_label"),
            F.expr("min(size) AS least_size"),
            F.expr("sum(later) AS all_later"),
        )
    )
    mixed_buckets = materialize(buckets.filter("partners > 0"), "buckets")
    return materialize(
        salted_join(entries, mixed_buckets, "bucket", "members", "node"), "entries"
    )


def _expand_by_next_token(
    entries: DataFrame, tokens: DataFrame, percent: int
) -> DataFrame:
    """Expand each entry into one row per token it could share next with a similar bucket member."""
    parents = entries.selectExpr(
        "node",
        "bucket AS parent",
        "partners * members AS parent_work",
        "least_size",
        "reach - onward + weight AS matched",
        "later AS later_than_parent",
    )
    return (
        parents.join(force_shuffle_join(tokens), "node")
        .withColumn("reach", F.expr("matched + onward"))
        .filter(f"later < later_than_parent AND 100 * reach >= {percent} * size")
        .filter(f"{100 + percent} * reach >= {percent} * (size + least_size)")
        .withColumn("bucket", F.xxhash64("parent", "token"))
        .select(
            "bucket",
            *_MEMBER_COLUMNS,
            "weight",
            "onward",
            "later",
            "reach",
            "parent",
            "parent_work",
        )
    )
