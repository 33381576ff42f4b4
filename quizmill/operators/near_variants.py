"""Find near-duplicate question groups with an exact Jaccard similarity join.

Features are sorted by ascending frequency. The first two features shared by two similar sets must
appear early in both (prefix and position filtering, Xiao et al., WWW 2008), so sets are joined only
on such pairs of rare features and never on the boilerplate phrases that most questions contain.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.groups import first_per_group
from quizmill.operators.pairing import join_on_signature
from quizmill.operators.variants import with_fingerprint
from quizmill.sources.lookups import broadcast_if_small
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics

# Larger sets use single-feature signatures, because they would generate too many feature pairs.
MAX_SIZE_FOR_PAIRS = 100

_FEATURES_SQL = """array_distinct(concat(
    transform(slice(words, 3, size(words)), (word, at) -> xxhash64(words[at], words[at + 1], word)),
    transform(texts, text -> xxhash64(text, 'option'))))"""


def build_feature_sets(questions: DataFrame) -> DataFrame:
    """Return 64-bit hashes of the word trigrams and option texts per group of identical questions."""
    fingerprinted = with_fingerprint(questions).select(
        "fingerprint", "id", "content", "texts"
    )
    return (
        first_per_group(fingerprinted, ["fingerprint"], ["id"])
        .withColumn("words", F.split("content", " "))
        .selectExpr("id", f"{_FEATURES_SQL} AS features")
    )


def _max_unshared_features_sql(min_overlap: Fraction) -> str:
    """Return SQL for the most features a set can leave unshared and still reach ``min_overlap``."""
    return f"int((size * {min_overlap.denominator - min_overlap.numerator}L) div {min_overlap.denominator})"


def _build_prefixes(feature_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's prefix from its rarest features that also occur in another set.

    Features unique to the set rank first and are only counted, in ``lone``.
    """
    occurrences = feature_sets.selectExpr(
        "id", "size(features) AS size", "explode(features) AS feature"
    )
    shared = checkpoint(occurrences.groupBy("feature").count().filter("count > 1"))
    collect_sql = (
        "collect_list(struct(count, feature)) FILTER (WHERE count IS NOT NULL)"
    )
    return (
        occurrences.join(broadcast_if_small(shared, shared.count()), "feature", "left")
        .groupBy("id", "size")
        .agg(F.expr(f"sort_array({collect_sql}).feature AS ranked"))
        .selectExpr("*", "size - size(ranked) AS lone")
        .filter(f"lone <= {_max_unshared_features_sql(threshold)}")
        .selectExpr(
            "id",
            "size",
            "lone",
            f"slice(ranked, 1, {_max_unshared_features_sql(threshold)} + 2 - lone) AS prefix",
        )
    )


def _build_signatures(
    prefixes: DataFrame, suffix: str, min_overlap: Fraction, singles: str, pairs: str
) -> DataFrame:
    """Generate each set's signatures, with the number of features a match on each has ``missed``."""
    slack_sql = f"({_max_unshared_features_sql(min_overlap)} - lone)"
    single_sql = f"""transform(slice(prefix, 1, {slack_sql} + 1),
        (feature, at) -> struct(feature AS signature, lone + at AS missed))"""
    pair_sql = f"""flatten(transform(slice(prefix, 2, {slack_sql} + 1), (second, at) -> transform(
        slice(prefix, 1, at + 1),
        first -> struct(xxhash64(first, second) AS signature, lone + at AS missed))))"""
    signatures_sql = f"concat(if({singles}, {single_sql}, array()), if({pairs}, {pair_sql}, array()))"
    return (
        prefixes.filter(f"{slack_sql} >= 0")
        .selectExpr("id", "size", f"inline({signatures_sql})")
        .toDF(f"id_{suffix}", f"size_{suffix}", "signature", f"missed_{suffix}")
    )


def find_similar_sets(
    feature_sets: DataFrame,
    threshold: float = 0.8,
    max_size_for_pairs: int = MAX_SIZE_FOR_PAIRS,
) -> DataFrame:
    """Return all pairs of sets (id, features) with a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    num = min_jaccard.numerator
    denom = min_jaccard.denominator
    feature_sets, metrics = checkpoint_with_metrics(
        feature_sets, features=F.sum(F.size("features"))
    )
    prefixes = checkpoint(_build_prefixes(feature_sets, min_jaccard))
    full_sets = broadcast_if_small(feature_sets, metrics["features"] or 0)

    # The smaller set of a pair determines which signature type they join on. Tiny sets need
    # single-feature signatures, as one shared feature can be enough to reach the threshold.
    max_tiny = denom // num
    max_paired = max_size_for_pairs
    uses_pairs = f"(size > {max_tiny} AND size <= {max_paired})"
    smaller = _build_signatures(
        prefixes,
        "a",
        2 * min_jaccard / (1 + min_jaccard),
        f"NOT {uses_pairs}",
        uses_pairs,
    )
    larger = _build_signatures(
        prefixes,
        "b",
        min_jaccard,
        singles=f"size <= {max_tiny * denom // num} OR size > {max_paired}",
        pairs=f"size <= {max_paired * denom // num}",
    )
    max_overlap_sql = "least(size_a - missed_a, size_b - missed_b)"
    return (
        join_on_signature(smaller, larger)
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(f"{max_overlap_sql} * {num + denom}L >= (size_a + size_b) * {num}L")
        .select("id_a", "id_b")
        .distinct()
        .join(full_sets.toDF("id_a", "a"), "id_a")
        .join(full_sets.toDF("id_b", "b"), "id_b")
        .selectExpr(
            "*", "size(array_intersect(a, b)) AS common", "size(a) + size(b) AS sizes"
        )
        .filter(f"common * {num + denom}L >= sizes * {num}L")
        .selectExpr(
            "least(id_a, id_b) AS group_a",
            "greatest(id_a, id_b) AS group_b",
            "common / (sizes - common) AS similarity",
        )
    )
