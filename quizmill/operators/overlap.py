"""Find papers that share at least a given number of questions with an exact set overlap join.

Questions are sorted by ascending frequency. The first question that two such papers share cannot be
among the last ``min_shared - 1`` of either (prefix filtering), so very frequent questions generate
no candidate pairs, though they count during verification. A signature that still matches too many
papers (a hot key) is split by the next question that its papers would have to share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.components import connected_components
from quizmill.operators.groups import (
    union_all,
    join_aggregate,
    last_per_group,
    top_n_per_group,
)
from quizmill.operators.pairing import join_on_signature
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics

MIN_SHARED_QUESTIONS = 10

# A signature shared by more papers than this is treated as a hot key.
CROWD = 128

_MAX_HUB_CANDIDATES = 3


def _with_paper_struct(postings: DataFrame, alias: str) -> DataFrame:
    return postings.selectExpr("signature", f"struct(size, paper_id) AS {alias}")


class _OverlapIndex:
    """Index of each paper's questions (items) and the signatures that generate candidate pairs."""

    def __init__(self, paper_questions: DataFrame, min_shared: int, crowd: int):
        self.min_shared, self.crowd = min_shared, crowd
        paper_questions = checkpoint(paper_questions)
        frequencies = paper_questions.groupBy("fingerprint").agg(
            F.count("*").alias("papers"), F.min("id").alias("item")
        )
        self.items = checkpoint(
            join_aggregate(paper_questions, frequencies, ["fingerprint"]).select(
                "paper_id", "papers", "item"
            )
        )
        most_frequent = top_n_per_group(
            self.items, ["paper_id"], [F.desc("papers"), F.desc("item")], min_shared
        )
        profiles = (
            most_frequent.groupBy("paper_id")
            .agg(F.expr("sort_array(collect_list(struct(papers, item))) AS tail"))
            .filter(f"size(tail) = {min_shared}")
            .join(
                self.items.groupBy("paper_id").agg(F.count("*").alias("size")),
                "paper_id",
            )
        )
        # All papers start with the same root signature, positioned after their unique questions.
        root_postings = profiles.selectExpr(
            "*", "0L AS signature", f"struct(1L AS papers, {2**63 - 1} AS item) AS last"
        )
        self.postings, metrics = checkpoint_with_metrics(
            self._extended(root_postings, 0).drop("parent"), most=F.max("last.papers")
        )
        self.may_be_crowded = (metrics["most"] or 0) > crowd
        if self.may_be_crowded:
            self.postings = checkpoint(self._divide_crowds(self.postings))

    def _extended(self, postings: DataFrame, depth: int) -> DataFrame:
        """Extend each posting by every later question that leaves enough to reach ``min_shared``."""
        next_items = self.items.selectExpr("paper_id", "struct(papers, item) AS next")
        return (
            join_aggregate(next_items, postings, ["paper_id"])
            .filter(f"next > last AND next <= get(tail, {depth})")
            .selectExpr(
                "paper_id",
                "tail",
                "size",
                "signature AS parent",
                "xxhash64(signature, next.item) AS signature",
                "next AS last",
            )
        )

    def _crowds(self, postings: DataFrame) -> DataFrame:
        return postings.groupBy("signature").count().filter(f"count > {self.crowd}")

    def _divide_crowds(self, postings: DataFrame) -> DataFrame:
        """Split hot signatures into longer ones as long as the candidate pair count does not grow."""
        finalized = []
        for depth in range(1, self.min_shared):
            hot_keys = checkpoint(self._crowds(postings))
            if hot_keys.isEmpty():
                break
            extended = checkpoint(
                self._extended(postings.join(hot_keys, "signature"), depth)
            )
            split_keys = checkpoint(
                extended.groupBy("parent", "signature")
                .count()
                .groupBy(F.col("parent").alias("signature"))
                .agg(F.expr("sum(pow(count, 2)) AS pairs"))
                .join(hot_keys, "signature")
                .filter("pairs <= pow(count, 2)")
            )
            finalized.append(postings.join(split_keys, "signature", "left_anti"))
            parents = split_keys.selectExpr("signature AS parent")
            postings = extended.join(parents, "parent", "left_semi").drop("parent")
        return union_all(*finalized, postings)

    def _meet(self, probe_postings: DataFrame) -> DataFrame:
        """Generate candidate pairs by joining these postings (``a``) to all postings (``b``)."""
        left = _with_paper_struct(probe_postings, "a")
        right = _with_paper_struct(self.postings, "b")
        if self.may_be_crowded:
            return join_on_signature(left, right, self.crowd)
        return left.join(right, "signature")

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Keep the candidate pairs that reach ``min_shared``, looking up the smaller paper's items."""
        shared_items = self.items.filter("papers > 1").drop("papers")
        return (
            candidates.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .selectExpr(
                "a.paper_id AS smaller",
                "b.paper_id AS larger",
                "a.size + b.size AS sizes",
            )
            .distinct()
            .join(shared_items.toDF("smaller", "item"), "smaller")
            .join(shared_items.toDF("larger", "item"), ["larger", "item"])
            .groupBy("smaller", "larger", "sizes")
            .count()
            .filter(f"count >= {self.min_shared}")
            .selectExpr(
                "least(smaller, larger) AS paper_a",
                "greatest(smaller, larger) AS paper_b",
                "count AS shared",
                "count / (sizes - count) AS jaccard",
            )
        )

    def pairs(self) -> DataFrame:
        """Return all pairs of papers that share at least ``min_shared`` questions."""
        return self._confirmed(self._meet(self.postings).filter("a < b"))

    def spanning_links(self) -> DataFrame:
        """Return a subset of the pairs that yields the same connected components.

        Within a hot signature, papers that overlap the chosen hub paper are already connected
        through it and are not compared with each other.
        """
        if not self.may_be_crowded:
            return self.pairs()
        keys = ["signature"]
        hot_postings = join_aggregate(
            self.postings, self._crowds(self.postings), keys, "left_semi"
        )
        hubs = top_n_per_group(
            hot_postings, keys, [F.xxhash64("paper_id")], _MAX_HUB_CANDIDATES
        )
        hub_pairs = checkpoint(
            join_aggregate(
                _with_paper_struct(hot_postings, "a"),
                _with_paper_struct(hubs, "b"),
                keys,
            )
        )
        hub_edges = checkpoint(self._confirmed(hub_pairs))
        linked = hub_pairs.selectExpr(
            "signature",
            "a.paper_id AS paper_id",
            "b.paper_id AS hub",
            "least(a.paper_id, b.paper_id) AS paper_a",
            "greatest(a.paper_id, b.paper_id) AS paper_b",
        ).join(hub_edges, ["paper_a", "paper_b"], "left_semi")
        best_hubs = last_per_group(
            linked.groupBy("signature", "hub").count(), keys, ["count", "hub"]
        )
        covered = linked.join(best_hubs, ["signature", "hub"], "left_semi")
        uncovered = checkpoint(
            self.postings.join(covered, ["signature", "paper_id"], "left_anti")
        )
        return union_all(hub_edges, self._confirmed(self._meet(uncovered)))


def find_overlapping_papers(
    paper_questions: DataFrame,
    min_shared: int = MIN_SHARED_QUESTIONS,
    crowd: int = CROWD,
) -> DataFrame:
    """Return paper pairs sharing at least ``min_shared`` questions, with their Jaccard similarity."""
    return _OverlapIndex(paper_questions, min_shared, crowd).pairs()


def cluster_papers(
    paper_questions: DataFrame,
    papers: DataFrame,
    min_shared: int = MIN_SHARED_QUESTIONS,
    crowd: int = CROWD,
) -> DataFrame:
    """Cluster papers into families, the connected components of the overlap graph.

    Returns each paper with its family's lowest paper id, size and number of distinct years.
    """
    papers = papers.selectExpr("id AS paper_id", "academic_year")
    registered = paper_questions.join(papers, "paper_id", "left_semi")
    edges = _OverlapIndex(registered, min_shared, crowd).spanning_links()
    components = connected_components(edges.selectExpr("paper_a AS a", "paper_b AS b"))
    members = papers.join(
        components.withColumnRenamed("node", "paper_id"), "paper_id", "left"
    )
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "paper_id"))
    )
    families = members.groupBy("component").agg(
        F.min("paper_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.count_distinct("academic_year").alias("family_years"),
    )
    return join_aggregate(members, families, ["component"]).drop(
        "academic_year", "component"
    )
