"""Train a GRU language model on a corpus and use it to score whole documents.

A word's probability is P(class) * P(symbol | class) * P(word | symbol). The network predicts the
first two factors from its hidden state, and the third comes from add-one smoothed counts. The
network has a fixed size. The counts cover the full vocabulary, so they stay in a DataFrame that is
joined rather than broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.llm.frames import limit_arrow_batch_size, materialize, text_bytes
from quizmill.llm.gru import Trainer, Weights, init_weights, log10_likelihoods
from quizmill.llm.lexicon import END_KEY, N_SHAPES, Lexicon, token_keys
from quizmill.llm.words import positions_within_groups, split_text_batches
from quizmill.operators.groups import hash_bucket
from quizmill.operators.skew import salted_join
from quizmill.sources.lookups import force_shuffle_join
from quizmill.sources.scratch import stage_as_parquet

# Small shards use a smaller batch size so that they still get about this many weight updates.
_MIN_UPDATES = 64

# For training, longer documents are split into passages of this many tokens before sharding.
_PASSAGE_TOKENS = 1 << 15

_ROWS_PER_PROBE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Training runs one epoch over all documents, hash-partitioned into shards of about
    ``shard_tokens`` tokens. Each round trains one task per shard and averages the resulting weights.
    Round sizes double from one shard up to ``shards_per_round``. The schedule is determined by the
    data alone, so the model does not depend on file layout, partitioning or core count.

    The counts of at most ``frequent_words`` words are sent to each task, which avoids a join for
    most tokens. ``lanes`` is the maximum batch size.
    """

    hidden: int = 16
    classes: int = 16
    members: int = 16
    window: int = 16
    lanes: int = 256
    learning_rate: float = 0.01
    shard_tokens: int = 1 << 20
    shards_per_round: int = 4096
    frequent_words: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if self.classes * self.members <= N_SHAPES:
            raise ValueError(
                f"classes times members must exceed the {N_SHAPES} word shapes"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has one (``key``, ``count``) row per distinct training token."""

    settings: TrainingConfig
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    weights: Weights


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count and train on every token in ``docs``: lowercased words plus one end token per text.

    Words are identified by 64-bit keys. Null text is treated as empty, duplicate rows each count,
    and IDs only affect shard assignment. Empty input returns an untrained model.
    """
    texts = _select_texts(docs)
    counts = materialize(_count_tokens(texts), "counts")
    shape_mass = np.zeros(N_SHAPES)
    n_tokens = 0
    n_distinct = 0
    shape_stats = counts.groupBy(F.pmod("key", F.lit(N_SHAPES))).agg(
        F.sum("count"), F.count("*")
    )
    for shape, token_count, distinct_count in shape_stats.collect():
        shape_mass[shape] = token_count + distinct_count
        n_tokens = n_tokens + token_count
        n_distinct = n_distinct + distinct_count
    if not n_tokens:
        shape_mass[END_KEY] = 1
    keys, frequencies = _collect_frequent_tokens(counts, config.frequent_words)
    lexicon = Lexicon(keys, frequencies, shape_mass, config.classes * config.members)

    unigram_probs = (lexicon.mass / lexicon.mass.sum()).reshape(
        config.classes, config.members
    )
    weights = init_weights(unigram_probs, config.hidden, config.seed)
    n_shards = max(-(-n_tokens // config.shard_tokens), 1)
    passages = _shard_passages(texts, lexicon, n_shards, config)
    for start, stop in pairwise(_round_bounds(n_shards, config.shards_per_round)):
        round_passages = passages.filter(f"first_shard = {start}")
        shards = round_passages.repartitionById(
            stop - start, F.expr("int(shard - first_shard)")
        )
        weights = _train_round(
            shards.sortWithinPartitions("draw"), lexicon, weights, config
        )
    return LanguageModel(config, counts, n_tokens, n_distinct, lexicon, weights)


def _select_texts(docs: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(docs).select("doc_id", text_bytes().alias("text"))


def _tokenize_batch(batch: pa.RecordBatch) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    return (
        token_keys(chunk["text"].to_pylist()) for chunk in split_text_batches([batch])
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate([keys for keys, _ in _tokenize_batch(batch)])
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["key", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _collect_frequent_tokens(
    counts: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts for the end token, then up to ``max_words`` words by descending count.

    Words are selected in whole log-frequency buckets to avoid sorting the full vocabulary.
    """
    bucketed = counts.withColumn("level", F.floor(4 * F.log2("count")))
    histogram = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (level for (level, _), total in zip(histogram, totals) if total > max_words), -1
    )
    frequent = (
        bucketed.filter(f"level > {cutoff} OR key = {END_KEY}").drop("level").toArrow()
    )
    keys = frequent["key"].to_numpy()
    frequencies = frequent["count"].to_numpy()
    word_idx = np.flatnonzero(keys != END_KEY)
    word_idx = word_idx[np.lexsort((keys[word_idx], -frequencies[word_idx]))]
    n_end_tokens = frequencies[keys == END_KEY].sum()
    return np.append(END_KEY, keys[word_idx]), np.append(
        n_end_tokens, frequencies[word_idx]
    )


def _round_bounds(n_shards: int, max_round_size: int) -> list[int]:
    """Return the first shard index of each round, followed by the total number of shards."""
    powers_of_two = (
        1 << bits for bits in range(min(max_round_size, n_shards).bit_length())
    )
    return sorted({*powers_of_two, *range(0, n_shards, max_round_size), n_shards})


def _shard_passages(
    texts: DataFrame, lexicon: Lexicon, n_shards: int, config: TrainingConfig
) -> DataFrame:
    """Encode passages as ``symbols`` and stage them as Parquet, partitioned by training round.

    The ``draw`` hash determines each passage's ``shard`` and its sort order within that shard.
    """

    def encode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            keys, lengths = token_keys(chunk["text"].to_pylist())
            n_passages = -(-lengths // _PASSAGE_TOKENS)
            doc_indices = np.repeat(np.arange(len(chunk)), n_passages)
            starts = (np.cumsum(lengths) - lengths)[doc_indices]
            starts += _PASSAGE_TOKENS * positions_within_groups(n_passages)
            passages = [
                symbols.tobytes()
                for symbols in np.split(lexicon.look_up(keys)[0], starts[1:])
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(doc_indices), "symbols": passages}
            )

    max_round_size = config.shards_per_round
    first_shard_sql = f"""CASE WHEN shard = 0 OR shard >= {max_round_size} THEN shard - shard % {max_round_size}
        ELSE shiftleft(1L, length(bin(shard)) - 1) END"""
    passages = (
        texts.mapInArrow(
            encode_passages, f"{texts.select('doc_id').schema.toDDL()}, symbols binary"
        )
        .groupBy("doc_id", "symbols")
        .count()
        # Number duplicate rows so that they do not all hash to the same shard.
        .withColumn("copy", F.expr("explode(sequence(1L, count))"))
        .selectExpr(
            "symbols", f"xxhash64({config.seed}, doc_id, symbols, copy) AS draw"
        )
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .withColumn("first_shard", F.expr(first_shard_sql))
    )
    return stage_as_parquet(passages, "symbols", partition_by="first_shard")


def _train_round(
    shards: DataFrame, lexicon: Lexicon, weights: Weights, config: TrainingConfig
) -> Weights:
    """Train each shard and average the weights by token count (McDonald et al., NAACL 2010).

    The sum uses decimals so that the result does not depend on aggregation order.
    """
    symbol_type = lexicon.symbol_type

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = (
            passage for batch in batches for passage in batch["symbols"].to_pylist()
        )
        if len(symbols := np.frombuffer(b"".join(passages), symbol_type)):
            trainer = Trainer(weights, config.learning_rate)
            batch_size = min(
                config.lanes, 1 + len(symbols) // (config.window * _MIN_UPDATES)
            )
            trainer.learn(symbols, batch_size, config.window)
            flat_weights = np.concatenate(
                [values.ravel() for values in trainer.weights.values()]
            )
            yield pa.record_batch(
                {"n_tokens": [len(symbols)], "weights": [flat_weights]}
            )

    weighted_sum_sql = "sum(CAST(weight AS decimal(15, 10)) * n_tokens)"
    means = (
        shards.select("symbols")
        .mapInArrow(train_shard, "n_tokens long, weights array<float>")
        .select("n_tokens", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(F.expr(f"float(double({weighted_sum_sql}) / sum(n_tokens)) AS weight"))
        .toArrow()
    )
    if not len(means):
        return weights
    end_offsets = np.cumsum([values.size for values in weights.values()])
    arrays = np.split(means.sort_by("place")["weight"].to_numpy(), end_offsets)
    return {
        name: array.reshape(weights[name].shape) for name, array in zip(weights, arrays)
    }


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each row.

    ``score`` is the model's log10 probability of the full, untruncated text including its end token.
    ``base_score`` is the same under an add-one smoothed unigram model. ``n_known`` counts tokens
    seen in training. Null or empty text is scored as just the end token. Rows are scored
    independently, even with null or duplicate IDs. Extra columns are ignored, and empty input gives
    an empty result.
    """
    partial_scores = _compute_partial_scores(_select_texts(docs), model)
    partial_scores = materialize(
        partial_scores.withColumn("row_id", F.monotonically_increasing_id()), "scores"
    )
    rare_tokens = partial_scores.select("row_id", F.explode("rare_keys").alias("key"))
    # A word that was rare in training may be a hot key here. Sample rows to find the keys to salt.
    sample = rare_tokens.filter(hash_bucket(["row_id"], _ROWS_PER_PROBE) == 0)
    key_sizes = sample.groupBy("key").agg(
        (_ROWS_PER_PROBE * F.count("*")).alias("n_uses")
    )
    rare_stats = (
        salted_join(
            rare_tokens, model.counts, "key", "n_uses", "row_id", sizes=key_sizes
        )
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )
    log_counts = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    score = log_counts + F.col("symbol_log")
    return partial_scores.join(force_shuffle_join(rare_stats), "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the score components of each text that do not need the rare-word counts."""
    lexicon = model.lexicon
    weights = model.weights
    config = model.settings

    def encode_with_stats(
        keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        symbols, counts = lexicon.look_up(keys)
        starts = np.cumsum(lengths) - lengths
        n_frequent = np.add.reduceat(counts > 0, starts)
        rare_offsets = np.append(0, np.cumsum(lengths - n_frequent)).astype(np.int32)
        columns = {
            "n_tokens": lengths,
            "frequent_known": n_frequent,
            "frequent_log": np.add.reduceat(np.log10(counts + 1), starts),
            "mass_log": np.add.reduceat(np.log10(lexicon.mass).take(symbols), starts),
            "rare_keys": pa.ListArray.from_arrays(rare_offsets, keys[counts == 0]),
        }
        return symbols, pa.record_batch(columns)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, chunk_stats = zip(
                *(encode_with_stats(*tokens) for tokens in _tokenize_batch(batch))
            )
            stats = pa.concat_batches(chunk_stats).append_column(
                "doc_id", batch["doc_id"]
            )
            lengths = stats["n_tokens"].to_numpy()
            log_likelihoods = log10_likelihoods(
                weights, np.concatenate(symbols), lengths, config.lanes, config.window
            )
            yield stats.append_column("network_log", pa.array(log_likelihoods))

    schema = (
        "n_tokens long, frequent_known long, frequent_log double, mass_log double,"
        f" rare_keys array<long>, {texts.select('doc_id').schema.toDDL()}, network_log double"
    )
    return texts.mapInArrow(score_partition, schema).withColumn(
        "symbol_log", F.expr("network_log - mass_log")
    )
