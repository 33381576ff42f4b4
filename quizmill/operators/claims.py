"""Resolve conflicts between documents that claim the same question numbers in a paper.

Claims are processed greedily in path order: a claim is granted if it does not overlap an earlier
granted claim. A rejected claim reserves no numbers and so cannot block a later one, which makes
the algorithm sequential.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.groups import union_all, join_aggregate, top_n_per_group
from quizmill.sources.scratch import checkpoint

# Maximum number of claims per paper that a single task processes sequentially.
CLAIMS_PER_TASK = 1000

_SLOT_KEY = ["paper_id", "number"]

_GRANT_IN_ORDER_SQL = """aggregate(
    sort_array(collect_list(struct(path, numbers))),
    struct(CAST(array() AS array<string>) AS paths, CAST(array() AS array<int>) AS taken),
    (so_far, claim) -> if(
        arrays_overlap(so_far.taken, claim.numbers),
        so_far,
        struct(array_append(so_far.paths, claim.path) AS paths,
               concat(so_far.taken, claim.numbers) AS taken))).paths"""


def _grant_in_order(claims: DataFrame) -> DataFrame:
    granted = claims.groupBy("paper_id").agg(F.expr(_GRANT_IN_ORDER_SQL).alias("paths"))
    return granted.selectExpr("explode_outer(paths) AS path")


def _slots(claims: DataFrame) -> DataFrame:
    return claims.selectExpr("path", "paper_id", "explode(numbers) AS number")


def _find_uncontested_claims(claims: DataFrame) -> DataFrame:
    """Return the paths of claims that rank first for all of their question numbers."""
    first_counts = (
        _slots(claims)
        .groupBy(*_SLOT_KEY)
        .agg(F.min("path").alias("path"))
        .groupBy("path")
        .count()
    )
    return (
        claims.join(first_counts, "path").filter("count = size(numbers)").select("path")
    )


def resolve_claims(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the paths of granted claims, given rows of paper_id, path and distinct ``numbers``.

    Papers with few claims are resolved in one aggregation. While any paper exceeds
    ``claims_per_task``, each iteration resolves the first claims of each paper, grants all
    uncontested claims and drops those they block. The result matches the sequential algorithm.
    """
    granted_dfs = []
    while (
        not claims.groupBy("paper_id")
        .count()
        .filter(f"count > {claims_per_task}")
        .isEmpty()
    ):
        first_claims = top_n_per_group(claims, ["paper_id"], ["path"], claims_per_task)
        granted_paths = union_all(
            _grant_in_order(first_claims), _find_uncontested_claims(claims)
        )
        granted = checkpoint(claims.join(granted_paths, "path", "left_semi"))
        resolved = join_aggregate(
            _slots(claims), _slots(granted).drop("path"), _SLOT_KEY, "left_semi"
        )
        claims = checkpoint(
            claims.join(resolved.select("path").distinct(), "path", "left_anti")
        )
        granted_dfs.append(granted.select("path"))
    return union_all(*granted_dfs, _grant_in_order(claims))
