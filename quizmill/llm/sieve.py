"""Join text rows to a narrow lookup table, shuffling only the rows that may have a match.

If the table is too large to broadcast, a blocked Bloom filter (Putze, Sanders and Singler, 2007) is
broadcast instead: each key sets a few bits in one 64-bit word, and each word is a DataFrame row.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.sources import lookups

# Maximum number of rows in the broadcast Bloom filter; each row holds two integers.
MAX_FILTER_WORDS = 1 << 20

# The false positive rate is 1% at the usual load and about 1 in 6 at the maximum load.
_USUAL_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16
_BITS_PER_KEY = 3


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an exact inner, left, left_semi or left_anti join with a Bloom filter prefilter.

    ``lookup_df`` should be materialized, with unique keys, and is counted first. If it is small, it
    is broadcast and nothing is shuffled. If its keys fit in a Bloom filter, only rows that pass the
    filter are shuffled; otherwise all rows are. A left or anti join may scan ``df`` twice.
    """
    n_keys = lookup_df.count()
    if (
        not lookups.MAX_BROADCAST_ROWS
        < n_keys
        <= MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD
    ):
        return df.join(lookups.broadcast_if_small(lookup_df, n_keys), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key, n_keys)
    joined_df = candidates_df.join(lookups.force_shuffle_join(lookup_df), key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it.

    ``lookup_df`` should be materialized and may have any number of columns. If it has too many keys
    for a Bloom filter, all rows are returned as possible matches.
    """
    keys_df = lookup_df.select(key)
    n_keys = keys_df.count()
    if n_keys > MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD:
        return df, df.limit(0)
    return split_by_bloom_filter(df, keys_df, key, n_keys)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter.

    The filter is built from ``lookup_df`` and sized for ``n_keys`` keys.
    """
    n_words = min(max(math.ceil(n_keys / _USUAL_KEYS_PER_WORD), 1), MAX_FILTER_WORDS)
    word_idx = F.expr(
        f"pmod(shiftright(xxhash64({key}), {6 * _BITS_PER_KEY}), {n_words})"
    )
    positions = (
        f"int(shiftright(xxhash64({key}), {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
    bloom_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_idx).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(may_match).drop("_word", "_bits"), probed_df.filter(
        ~may_match
    ).drop("_word", "_bits")
