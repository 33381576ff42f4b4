"""Skew-resistant joins and row numbering for data in which one key holds most of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.groups import hash_bucket, with_prefix_sum
from quizmill.operators.skew import MAX_SALTS, ROWS_PER_SALT, salted_join
from quizmill.sources import lookups

_RANKS_PER_BLOCK = 65_536


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, size_col: str, salt_col: str
) -> DataFrame:
    """Inner join to ``groups``, by broadcast if it is small and by :func:`salted_join` otherwise.

    ``groups`` should be narrow and materialized, as it is counted first.
    """
    if groups.count() <= lookups.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(groups), key)
    return salted_join(df, groups, key, size_col, salt_col)


def add_index_within_key(
    df: DataFrame, output_col: str, key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add a consecutive, zero-based row index per key, in an order determined by ``id_cols``.

    Each key is split into as many hash buckets as the largest key needs. ``df`` should be
    materialized, as it is scanned three times, and the key must not be null.
    """
    max_rows_per_key = df.groupBy(key).count().agg(F.max("count")).first()[0] or 1
    n_buckets = min(math.ceil(max_rows_per_key / ROWS_PER_SALT), MAX_SALTS)
    return with_prefix_sum(
        df, output_col, F.lit(1), [key], hash_bucket(id_cols, n_buckets), id_cols
    )


def assign_rows_to_runs(
    df: DataFrame, runs: DataFrame, key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Apply a count-based plan: join each row to its run and add its offset in it as ``place``.

    A run covers ``n_rows`` rows of its key, starting at ``first_rank``. Bucketing ranks into blocks
    turns the range join into an equi-join in which no join key has more than one block of rows.
    """
    block_ids = F.sequence(
        F.expr(f"first_rank div {_RANKS_PER_BLOCK}"),
        F.expr(f"(first_rank + n_rows - 1) div {_RANKS_PER_BLOCK}"),
    )
    return (
        add_index_within_key(df, "_rank", key, id_cols)
        .withColumn("_block", F.expr(f"_rank div {_RANKS_PER_BLOCK}"))
        .join(runs.withColumn("_block", F.explode(block_ids)), [key, "_block"])
        .withColumn("place", F.expr("_rank - first_rank"))
        .filter("place BETWEEN 0 AND n_rows - 1")
        .drop("_rank", "_block", "first_rank", "n_rows")
    )
