"""Join helpers that use size-checked broadcasts to avoid shuffling large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.sources.scratch import checkpoint

# Maximum number of keys, or similarly narrow rows, to broadcast explicitly.
MAX_BROADCAST_ROWS = 500_000

# Up to this size, shuffling a table is cheaper than the extra work needed to avoid it.
SMALL_TABLE_BYTES = 256 * 1024 * 1024


def estimate_size_bytes(stored_df: DataFrame) -> int:
    """Estimate a table's size on disk, scaled to the selected columns, without running a job."""
    return int(stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_large(stored_df: DataFrame) -> bool:
    """Return whether a table is large enough to justify an extra job to avoid shuffling it."""
    return estimate_size_bytes(stored_df) > SMALL_TABLE_BYTES


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that is much larger in memory than on disk.

    Spark estimates size from the source files. A few megabytes of answer keys expand into millions
    of rows, which it would otherwise broadcast.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count allows it; otherwise force a shuffle join."""
    return F.broadcast(df) if count <= MAX_BROADCAST_ROWS else force_shuffle_join(df)


def prefilter_by_keys(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to ``keys`` if they can be broadcast; otherwise return all rows. Never shuffles."""
    if keys.count() > MAX_BROADCAST_ROWS:
        return stored_df
    return stored_df.join(F.broadcast(keys), keys.columns, "left_semi")


def only(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on materialized ``keys``, avoiding a shuffle if they can be broadcast."""
    return df.join(broadcast_if_small(keys, keys.count()), keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on materialized ``keys``, avoiding a shuffle if they can be broadcast."""
    return df.join(broadcast_if_small(keys, keys.count()), keys.columns, "left_anti")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Like :func:`anti_join_keys` on ``id``, but shuffle at most the rows in the range of ``ids``.

    New rows get higher ids than all earlier rows, so they bypass a join against older ids.
    """
    count, min_id, max_id = ids.agg(F.count("id"), F.min("id"), F.max("id")).first()
    if count <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(ids), "id", "left_anti")
    in_range = F.col("id").between(min_id, max_id).eqNullSafe(True)
    unmatched_df = df.filter(in_range).join(force_shuffle_join(ids), "id", "left_anti")
    return unmatched_df.unionByName(df.filter(~in_range))


def apply_keyed_updates(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply updates by key and return all rows. Nulls overwrite values; no rows are inserted."""
    update_columns = [name for name in updates_df.columns if name not in keys]
    packed_df = force_shuffle_join(
        updates_df.select(*keys, F.struct(*update_columns).alias("_change"))
    )
    update_exprs = {
        name: F.expr(f"if(_change IS NULL, {name}, _change.{name})")
        for name in update_columns
    }
    return (
        df.join(packed_df, list(keys), "left")
        .withColumns(update_exprs)
        .select(*df.columns)
    )


def join_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a stored table, prefiltering a large table to avoid a full shuffle.

    Only join keys are broadcast, and only if their count is within the limit. Neither side is ever
    broadcast in full.
    """
    if is_large(stored_df):
        df = checkpoint(df)
        stored_df = prefilter_by_keys(stored_df, df.select(*keys))
    return df.join(force_shuffle_join(stored_df), list(keys), how)


def filter_newer_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return incoming rows that have a new key or sort after their stored row by ``order``."""
    sort_key = F.struct(*order)
    joined_df = join_stored(
        incoming_df, stored_df.select(*keys, sort_key.alias("held")), keys, "left"
    )
    return joined_df.filter(F.isnull("held") | (sort_key > F.col("held"))).drop("held")
