"""A salted join for skewed data, where one join key can account for most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.sources.lookups import force_shuffle_join

# Maximum number of hot keys to salt. Any key beyond this limit has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 256

# Maximum number of salt buckets per key.
MAX_SALTS = 4096


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_col: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``groups``, salting hot keys with a hash of ``salt_by``.

    ``size_col`` names the column with each key's row count. It is read from ``sizes`` if given,
    otherwise from ``groups``, which is then scanned twice. Only the hot keys are broadcast.
    ``how`` must be "inner" or "left".
    """
    salt_count = F.least(
        F.ceil(F.col(size_col) / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).alias("_salts")
    sizes = groups if sizes is None else sizes
    large_groups = sizes.filter(F.col(size_col) > ROWS_PER_SALT).orderBy(
        F.desc(size_col), join_key
    )
    hot_keys = F.broadcast(
        large_groups.limit(MAX_SALTED_KEYS).select(join_key, salt_count)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    left = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    right = groups.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    right = force_shuffle_join(right.drop("_salts"))
    return left.drop("_salts").join(right, [join_key, "_salt"], how).drop("_salt")
