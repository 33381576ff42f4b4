"""Generate candidate pairs with a skew-aware signature join that bounds the work per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.sources.lookups import broadcast_if_small
from quizmill.sources.scratch import checkpoint

# A signature with more rows than this on either side is joined in tiles of about this size per side.
TILE_SIZE = 512


def join_on_signature(
    left: DataFrame, right: DataFrame, tile: int = TILE_SIZE
) -> DataFrame:
    """Equi-join on ``signature``, salting hot keys across a grid of tasks.

    Adaptive query execution detects skew by input size, so it misses a small input with a large
    output. Both sides are read twice and should be cheap to compute or checkpointed.
    """
    all_keys = left.selectExpr("signature", "true AS is_left").union(
        right.selectExpr("signature", "false")
    )
    grid_sizes = all_keys.groupBy("signature").agg(
        F.expr(f"greatest(ceil(count_if(is_left) / {tile}), 1) AS bands"),
        F.expr(f"greatest(ceil(count_if(NOT is_left) / {tile}), 1) AS lanes"),
    )
    hot_keys = checkpoint(grid_sizes.filter("bands > 1 OR lanes > 1"))
    if not (n_hot_keys := hot_keys.count()):
        return left.join(right, "signature")

    join_keys = ["signature", "band", "lane"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(
            broadcast_if_small(hot_keys, n_hot_keys), "signature", "left"
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return salted.repartition(n_partitions, *join_keys)

    joined = salt_and_replicate(left, "band", "lane").join(
        salt_and_replicate(right, "lane", "band").hint("merge"), join_keys
    )
    return joined.drop("band", "lane")
