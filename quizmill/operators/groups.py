"""Per-group operations that stay distributed under heavy key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]

# Up to this rank, Spark's window group limit optimisation trims each group before the shuffle.
_MAX_RANK_PUSHDOWN = 1000
_NUM_SALTS = 256


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def hash_bucket(columns: SortOrder, num_buckets: int) -> Column:
    """Return a deterministic bucket number that distributes distinct values evenly."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def _pick_one_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, agg_func: Callable
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("picked")
    )
    return aggregated.selectExpr(*keys, "picked.*")


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group by ``order``, using map-side partial aggregation."""
    return _pick_one_per_group(df, keys, order, F.min_by)


def last_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row of each group by ``order``, using map-side partial aggregation."""
    return _pick_one_per_group(df, keys, order, F.max_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``place``.

    Each input partition (or each salt bucket, for large ``n``) emits at most ``n`` rows per group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(f"place <= {n}")

    if n > _MAX_RANK_PUSHDOWN:
        df = take_top_n(df, *keys, hash_bucket(order, _NUM_SALTS))
    return take_top_n(df, *keys)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key. Null keys match, as they do in groupBy.

    Adaptive query execution splits a skewed key only if both sides are shuffled for the join
    itself. A plain equi-join would reuse the aggregate's shuffle; the null-safe join does not.
    """
    aliases = {name: f"summary_{name}" for name in keys}
    condition = " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    return df.join(agg_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def _with_prefix_aggregates(
    df: DataFrame,
    agg_func: Callable,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order: SortOrder,
) -> DataFrame:
    """Aggregate ``value`` over preceding chunks (_carried) and preceding in-chunk rows (_within)."""
    frame = (Window.unboundedPreceding, -1)
    chunked = df.withColumn("_chunk", chunk)
    chunk_window = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(*frame)
    row_window = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(*frame)
    chunk_prefixes = (
        chunked.groupBy(*keys, "_chunk")
        .agg(agg_func(value).alias("_carried"))
        .withColumn("_carried", agg_func("_carried").over(chunk_window))
        .filter("_carried IS NOT NULL")
    )
    row_prefixes = chunked.withColumn("_within", agg_func(value).over(row_window))
    return row_prefixes.join(chunk_prefixes, [*keys, "_chunk"], "left").drop("_chunk")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order: SortOrder,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per group, ordered by ``chunk`` and then ``order``.

    Rows are sorted per chunk rather than per group; only a group's chunk totals are shuffled to
    a single partition. ``df`` is read twice, and keys must not be null.
    """
    prefixes = _with_prefix_aggregates(df, F.sum, value, keys, chunk, order)
    total = F.expr("coalesce(_carried, 0) + coalesce(_within, 0)")
    return prefixes.withColumn(output_col, total).drop("_carried", "_within")


def with_prefix_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    chunk: Column,
    order: SortOrder,
) -> DataFrame:
    """Like :func:`with_prefix_sum`, but add the maximum preceding value (null if there is none)."""
    prefixes = _with_prefix_aggregates(df, F.max, value, keys, chunk, order)
    return prefixes.withColumn(output_col, F.greatest("_carried", "_within")).drop(
        "_carried", "_within"
    )
