"""Temperature sampling: rebalance the sources of a corpus and sample up to a token budget.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. Per-source statistics stay in a DataFrame, so this scales to millions of sources.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizmill.llm.frames import (
    materialize,
    row_key,
    text_or_empty,
    unpack_row,
    pack_row,
)
from quizmill.llm.skew import join_groups
from quizmill.operators.groups import hash_bucket, with_prefix_sum
from quizmill.operators.skew import MAX_SALTS, salted_join
from quizmill.sources.lookups import force_shuffle_join

# Each pass over the sources evaluates all midpoints for this many bisection steps at once.
_BISECTIONS_PER_PASS = 4
_BISECTION_PASSES = 5


@dataclass(frozen=True)
class MixTarget:
    """Token budget and rebalancing settings for a data mix.

    The budget is ``budget_share`` times the corpus token count. The distribution is flattened until
    its entropy has moved ``evenness`` of the way from the natural entropy to the maximum, or until
    a source would be repeated for more than ``max_epochs`` epochs. With ``stretch``, the budget is
    a lower bound and grows to the largest value those weights allow within ``max_epochs``.
    Sources are shuffled in blocks of about ``block_tokens`` tokens.
    """

    budget_share: float = 1.0
    evenness: float = 0.8
    max_epochs: float = 4.0
    block_tokens: int = 65_536
    seed: int = 0
    stretch: bool = False

    def __post_init__(self):
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within the repetition limit"
            )


def count_word_tokens() -> Column:
    """Estimate tokens without a tokenizer: the word count of ``text`` plus one end token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` (in tokens) to each source.

    ``sources`` must have one row per source with its ``source_tokens``. The exponent is the lowest
    that satisfies both the entropy and epoch limits, to within 1e-6.
    """
    n_sources, total_tokens = sources.agg(F.count("*"), F.sum("source_tokens")).first()
    share = F.col("source_tokens") / F.lit(total_tokens or 1)
    exponent = _bisect_exponent(sources.select(share.alias("share")), n_sources, target)
    raw_weight = F.pow(share, exponent)
    weight_sum, max_ratio = sources.agg(
        F.sum(raw_weight), F.max(raw_weight / share)
    ).first()
    weight = raw_weight / F.lit(weight_sum or 1.0)
    max_budget_share = target.max_epochs * weight_sum / max_ratio if n_sources else 0.0
    budget = (max_budget_share if target.stretch else target.budget_share) * (
        total_tokens or 0
    )
    quota = F.least(
        F.round(weight * budget), F.col("source_tokens") * target.max_epochs
    )
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota.cast("long")}
    )


def _bisect_exponent(shares: DataFrame, n_sources: int, target: MixTarget) -> float:
    """Find the lowest exponent that satisfies the entropy and epoch limits.

    Bisection works because entropy and the maximum epoch count both fall as the exponent rises.
    """
    if n_sources < 2:
        return 1.0
    low, high, n_intervals = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    natural_entropy = shares.agg(F.expr("-sum(share * ln(share))")).first()[0]
    max_entropy = natural_entropy + target.evenness * (
        math.log(n_sources) - natural_entropy
    )
    for _ in range(_BISECTION_PASSES):
        step = (high - low) / n_intervals
        midpoints = [low + step * i for i in range(1, n_intervals)]
        mix_stats = (
            shares.withColumn("exponent", F.explode(F.lit(midpoints)))
            .withColumn("raised", F.pow("share", "exponent"))
            .groupBy("exponent")
            .agg(
                F.expr(
                    "ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised) AS entropy"
                ),
                F.expr("max(raised / share) / sum(raised) AS boost"),
            )
        )
        feasible_exponents = (
            mix.exponent
            for mix in mix_stats.collect()
            if mix.entropy <= max_entropy
            and mix.boost * target.budget_share <= target.max_epochs
        )
        high = min(feasible_exponents, default=high)
        low = high - step
    return high


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample the mix, returning one row per document and epoch in which it is sampled.

    Adds ``n_tokens``, ``epoch``, ``source_offset`` and ``progress``. Each epoch reads a source's
    blocks in a new permutation until the source's quota is reached, rounded to the nearest
    document. Repeat counts within a source therefore differ by at most one. ``source_offset`` is
    the number of tokens already read from the source. Sorting by ``progress``, source and offset
    interleaves whole blocks so that every contiguous range of the result has the target weights.

    ``tokens`` gives a document's size and defaults to a word count. The size is at least 1, even
    for null or empty text. Texts are never truncated. A null source is treated as its own source.
    Rows with the same source, id and text are sampled together, ids may be null, and empty input
    gives empty output. Other columns pass through unless their names collide with an added column.
    """
    sampled = _sample_blocks(
        _build_sampling_units(docs, target, source, tokens), target.seed
    ).selectExpr(
        "source_key",
        "row_key",
        "unit_tokens div copies AS n_tokens",
        "epoch",
        "start + within AS source_offset",
        "start / quota AS progress",
    )
    rows = docs.select(_source_key(source), row_key(), pack_row())
    mixed = rows.join(force_shuffle_join(sampled), ["source_key", "row_key"])
    return unpack_row(mixed, "n_tokens", "epoch", "source_offset", "progress")


def sample_mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Return the rows of :func:`mix_sources`, edge cases included, with only the input columns.

    Each source is read up to a cutoff in its permutations, and a row's positions are derived from
    hashes. One small cutoff row per source is therefore enough to filter on, which avoids shuffling
    the texts at any corpus size, unless there are too many sources to broadcast.
    """
    sampled = _sample_blocks(
        _build_sampling_units(docs, target, source, tokens), target.seed
    )
    position = F.struct(
        "epoch", *_block_order(target.seed), *_order_in_block(target.seed)
    )
    source_hash = F.unhex(F.md5("source_key")).alias("source_hash")
    cutoffs = sampled.groupBy(source_hash, "source_tokens", "n_units").agg(
        F.max(position).alias("end")
    )
    rows = docs.select(_source_key(source), row_key(), pack_row()).select(
        "*", source_hash
    )
    row_epochs = (
        join_groups(
            rows, materialize(cutoffs, "ends"), "source_hash", "n_units", "row_key"
        )
        .withColumn("block", _block_id(target))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "end.epoch")))
    )
    return unpack_row(row_epochs.filter(position <= F.col("end")))


def _source_key(source: str) -> Column:
    return F.to_json(F.array(source)).alias("source_key")


def _block_id(target: MixTarget) -> Column:
    n_blocks = F.ceil(F.col("source_tokens") / target.block_tokens)
    return F.pmod(F.xxhash64(F.lit(target.seed), "row_key"), n_blocks)


def _block_order(seed: int) -> list[Column]:
    """Return sort keys that permute blocks per epoch. The first key buckets them across tasks."""
    block_hash = F.xxhash64(F.lit(seed), "source_key", "epoch", "block")
    return [hash_bucket([block_hash], MAX_SALTS), block_hash, F.col("block")]


def _order_in_block(seed: int) -> list[Column]:
    return [F.xxhash64("row_key", F.lit(seed)), F.col("row_key")]


def _build_sampling_units(
    docs: DataFrame, target: MixTarget, source: str, tokens: Column | None
) -> DataFrame:
    """Group duplicate rows into sampling units, each with its size, block and source quota."""
    n_tokens = F.greatest(count_word_tokens() if tokens is None else tokens, F.lit(1))
    units = materialize(
        docs.select(_source_key(source), row_key(), n_tokens.alias("n_tokens"))
        .groupBy("source_key", "row_key")
        .agg(F.sum("n_tokens").alias("unit_tokens"), F.count("*").alias("copies")),
        "sizes",
    )
    sources = units.groupBy("source_key").agg(
        F.sum("unit_tokens").alias("source_tokens"), F.count("*").alias("n_units")
    )
    quotas = compute_source_weights(materialize(sources, "sources"), target)
    units_with_quota = salted_join(units, quotas, "source_key", "n_units", "row_key")
    return materialize(
        units_with_quota.withColumn("block", _block_id(target)), "blocks"
    )


def _sample_blocks(units: DataFrame, seed: int) -> DataFrame:
    """Return one row per unit and epoch that falls within the source's quota."""
    bucket, *sort_keys = _block_order(seed)
    block_epochs = (
        units.groupBy("source_key", "block", "source_tokens", "quota")
        .agg(F.sum("unit_tokens").alias("block_tokens"))
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0, CAST(quota div source_tokens AS int)))"),
        )
    )
    block_epochs = with_prefix_sum(
        block_epochs,
        "earlier_blocks",
        F.col("block_tokens"),
        ["source_key", "epoch"],
        bucket,
        sort_keys,
    ).selectExpr(
        "source_key",
        "block",
        "epoch",
        "epoch * source_tokens + earlier_blocks AS start",
    )
    block_window = Window.partitionBy("source_key", "block").orderBy(
        *_order_in_block(seed)
    )
    return (
        units.withColumn(
            "within", F.sum("unit_tokens").over(block_window) - F.col("unit_tokens")
        )
        .join(force_shuffle_join(block_epochs), ["source_key", "block"])
        .filter("2 * (start + within) + unit_tokens <= 2 * quota")
    )
