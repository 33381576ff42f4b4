"""Exact BM25 ranking over an index of bit-sliced Bloom signatures.

The index is a table with one row per block of documents, written without a shuffle. Queries are
broadcast in batches of bounded size. Each task sums a query's weighted bit slices into an upper
bound on every document's score, then computes exact scores only for documents whose bound reaches
the current top-k threshold. The ranking is therefore identical to exhaustive scoring.

Blocks store no corpus-level statistics, so an index can be extended by appending segments without
rewriting existing blocks, and it ranks the same as a full rebuild.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.llm import signatures
from quizmill.llm.frames import limit_arrow_batch_size, materialize, text_bytes
from quizmill.llm.signatures import Block
from quizmill.llm.words import split_text_batches
from quizmill.operators.groups import hash_bucket, with_prefix_sum, top_n_per_group
from quizmill.sources.folders import MARK_SUCCESS_SETTING, Folder
from quizmill.sources.lookups import broadcast_if_small, force_shuffle_join
from quizmill.sources.scratch import new_scratch_path

BLOCK_TEXT_BYTES = 1 << 22

# Approximate budget of query terms plus requested results for one pass over the index.
TERMS_PER_PASS = 1 << 15

# Keep row groups small: readers load a whole row group, and each row is a multi-megabyte block.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 2}
_CELLS_PER_STEP = 1 << 18
_MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class BM25:
    """Fixed-point BM25, with k1 in tenths and b in percent, so that sums are order-independent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, holders: int, n_docs: int) -> int:
        """Return the non-negative IDF, in thousandths, of a term found in ``holders`` documents."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, k1 * (1 - b + b * length / avgdl), in thousandths."""
        relative_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(relative_lengths))

    def saturation(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency in millionths. It increases with term frequency."""
        return (
            1_000_000_000
            * term_freqs
            // np.maximum(1000 * term_freqs + length_norms, 1)
        )


class SignatureIndex:
    """A snapshot of the committed segments in a folder, which all executors must be able to read."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        if not (segments := [self._folder / name for name in self._folder.marked()]):
            raise FileNotFoundError(f"{folder} holds no index")
        self.blocks = limit_arrow_batch_size(spark.read.parquet(*segments))
        lengths = self.blocks.select(F.explode("lengths").alias("n"))
        self.n_docs, self.n_terms = lengths.selectExpr(
            "count(*)", "coalesce(sum(n), 0)"
        ).first()

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "SignatureIndex":
        """Index the full ``text`` of every row in a new folder, by default in shared scratch space.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Rows
        without terms, such as null or empty text, are excluded from the index and its statistics.
        Every other row is a document, even if it is a duplicate or has a null doc_id. Extra columns
        are ignored, and empty input gives an empty index.
        """
        index_dir = Folder(
            docs.sparkSession,
            folder or new_scratch_path(docs.sparkSession, "signatures"),
        )
        if index_dir.marked():
            raise FileExistsError(f"{index_dir.path} already holds an index")
        _write_segment(docs, index_dir, "first")
        return cls(docs.sparkSession, index_dir.path)

    def add(self, docs: DataFrame, delivery: str) -> "SignatureIndex":
        """Append documents, processed as in :meth:`build`, and return the updated index.

        ``delivery`` is an idempotency key: its documents become visible only when fully written and
        are added only once, so an interrupted call is safe to retry. IDs are cast to the existing ID
        type. This instance keeps searching its original snapshot.
        """
        prefix = hashlib.sha256(delivery.encode()).hexdigest()[:24]
        if not any(segment.startswith(prefix) for segment in self._folder.marked()):
            doc_id = F.col("doc_id").cast(
                self.blocks.schema["doc_ids"].dataType.elementType
            )
            _write_segment(docs.select(doc_id, "text"), self._folder, prefix)
        return SignatureIndex(docs.sparkSession, self._folder.path)

    def search(
        self, items: DataFrame, top_k: int = 50, scoring: BM25 = BM25()
    ) -> DataFrame:
        """Return each item's ``top_k`` positive-scoring documents: item_id, rank, doc_id and score.

        Each distinct term in an item's full ``text`` counts once; an item without terms has no hits.
        Rows with the same item_id, including null, form one query with the union of their terms.
        Ties are broken by ascending doc_id, nulls last. Extra columns are ignored, and empty input
        gives an empty result.
        """
        if top_k < 1:
            raise ValueError("ask for at least one document per item")
        spark = items.sparkSession
        hits_path = new_scratch_path(items.sparkSession, "hits")
        queries = _assign_passes(items, top_k)
        doc_freqs = self._holders(queries)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for pass_id in range((queries.agg(F.max("pass")).first()[0] or 0) + 1):
            hits = self._candidates(
                queries.filter(F.col("pass") == pass_id), doc_freqs, top_k, scoring
            )
            bucketed = hits.withColumn(
                "part", hash_bucket(["doc_id"], _MERGE_PARTITIONS)
            )
            top_hits = top_n_per_group(
                bucketed, ["item_id", "part"], order, top_k
            ).select(hits.columns)
            top_hits.write.mode("append").parquet(hits_path)
        hits = spark.read.schema(hits.schema).parquet(hits_path)
        ranked = top_n_per_group(hits, ["item_id"], order, top_k)
        return ranked.selectExpr("item_id", "place AS rank", "doc_id", "score")

    def _holders(self, queries: DataFrame) -> DataFrame:
        """Return the corpus-wide document frequency of each query term."""
        query_terms = materialize(
            queries.select(F.explode("terms").alias("term")).distinct(), "terms"
        )
        block_terms = self.blocks.select(F.inline(F.arrays_zip("terms", "holders")))
        counts = block_terms.toDF("term", "holders").join(
            broadcast_if_small(
                query_terms.select(F.xxhash64("term").alias("hash")),
                query_terms.count(),
            ),
            F.xxhash64("term") == F.col("hash"),
            "left_semi",
        )
        return materialize(
            counts.groupBy("term").agg(F.sum("holders").alias("holders")), "holders"
        )

    def _candidates(
        self, queries: DataFrame, holders: DataFrame, top_k: int, scoring: BM25
    ) -> DataFrame:
        """Return a superset of one pass's top-k hits, scored exactly: item_id, doc_id and score."""
        matched_queries = (
            queries.select("item_id", F.explode("terms").alias("term"))
            .join(force_shuffle_join(holders), "term")
            .groupBy("item_id")
            .agg(F.collect_list(F.struct("term", "holders")).alias("terms"))
        )
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            matched_queries.toArrow()
        )
        n_docs, n_terms = self.n_docs, self.n_terms

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = BlockSearch(
                broadcast_queries.value, n_docs, n_terms, top_k, scoring
            )
            for batch in batches:
                yield from (
                    searcher.visit(Block(batch, row)) for row in range(len(batch))
                )

        id_type = self.blocks.schema["doc_ids"].dataType.elementType.simpleString()
        schema = (
            f"{queries.select('item_id').schema.toDDL()}, doc_id {id_type}, score long"
        )
        hits = self.blocks.mapInArrow(search_partition, schema)
        return hits if len(broadcast_queries.value) else hits.limit(0)


def _write_segment(docs: DataFrame, folder: Folder, name: str) -> None:
    """Write documents as a segment of index blocks. Each attempt uses a unique subfolder."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BLOCK_TEXT_BYTES):
            if block := signatures.build_block(
                batch["doc_id"], batch["text"].to_pylist()
            ):
                yield block

    texts = limit_arrow_batch_size(docs).select("doc_id", text_bytes().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks = texts.mapInArrow(
        build_blocks, f"doc_ids array<{id_type}>, {signatures.BLOCK_SCHEMA}"
    )
    writer = blocks.write.options(**_ROW_GROUP_OPTIONS).option(
        MARK_SUCCESS_SETTING, "true"
    )
    writer.parquet(folder / f"{name}-{uuid.uuid4().hex}")


def _assign_passes(items: DataFrame, top_k: int) -> DataFrame:
    """Collect each item's distinct ``terms`` and assign the item to a ``pass`` over the index."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms, lengths = signatures.split_terms(batch["text"].to_pylist())
            item_ids = batch["item_id"].take(np.repeat(np.arange(len(batch)), lengths))
            yield pa.record_batch({"item_id": item_ids, "term": terms})

    texts = limit_arrow_batch_size(items).select("item_id", text_bytes().alias("text"))
    terms = texts.mapInArrow(
        tokenize, f"{texts.select('item_id').schema.toDDL()}, term binary"
    )
    queries = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    queries = materialize(queries, "items")
    bucket = hash_bucket(["item_id"], 1024)
    with_offsets = with_prefix_sum(
        queries, "earlier", F.size("terms") + top_k, [], bucket, ["item_id"]
    )
    return materialize(
        with_offsets.withColumn("pass", F.expr(f"earlier div {TERMS_PER_PASS}")),
        "passes",
    )


class BlockSearch:
    """Per-task search state that tracks each query's top-k scores across blocks."""

    def __init__(
        self, queries: pa.Table, n_docs: int, n_terms: int, top_k: int, scoring: BM25
    ):
        self._corpus = (n_docs, n_terms)
        self._scoring = scoring
        self._top = top_k
        self._item_ids = queries["item_id"].combine_chunks()
        term_lists = queries["terms"].combine_chunks()
        terms, doc_freqs = map(term_lists.flatten().field, ("term", "holders"))
        encoded = terms.dictionary_encode()
        self._terms = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        weights = np.array(
            [scoring.weight(doc_freq, n_docs) for doc_freq in doc_freqs.to_pylist()]
        )
        bounds = pairwise(np.append(0, np.cumsum(term_lists.value_lengths())))
        self._queries = [
            (term_ids[start:stop], weights[start:stop]) for start, stop in bounds
        ]
        hashes = signatures.hash_terms(self._terms)
        tiers = range(len(signatures.TERM_FREQUENCY_TIERS))
        self._probes = np.stack(
            [signatures.compute_probes(hashes, tier) for tier in tiers]
        )
        # Only positive scores count as hits, so the threshold starts at 1.
        self._best = np.ones((len(queries), top_k), np.int64)
        self.n_rescored = 0

    def visit(self, block: Block) -> pa.RecordBatch:
        """Return the block's documents that are in each query's running top k, including ties."""
        length_norms = self._scoring.damping(block.lengths, *self._corpus)
        tier_gains = np.diff(
            self._scoring.saturation(block.count_limits, length_norms),
            axis=0,
            prepend=0,
        )
        bitmaps = block.bitmaps(self._probes)
        codes = block.codes(self._terms)
        hits = []
        for top_scores, (term_ids, weights) in zip(self._best, self._queries):
            upper_bounds = (
                _sum_term_weights(bitmaps[:, term_ids], weights, len(length_norms))
                * tier_gains
            ).sum(axis=0)
            scores = np.zeros(len(length_norms), np.int64)
            candidates = np.flatnonzero(upper_bounds >= top_scores[0])
            # Score the highest upper bounds first, since their exact scores may prune the rest.
            candidates = candidates[np.argsort(-upper_bounds[candidates])]
            while len(candidates):
                doc_indices, candidates = (
                    candidates[: self._top],
                    candidates[self._top :],
                )
                term_freqs = block.counts(codes[term_ids], doc_indices)
                scores[doc_indices] = weights @ self._scoring.saturation(
                    term_freqs, length_norms[doc_indices]
                )
                top_scores[:] = np.sort(np.append(top_scores, scores[doc_indices]))[
                    -self._top :
                ]
                candidates = candidates[upper_bounds[candidates] >= top_scores[0]]
                self.n_rescored += len(doc_indices)
            doc_indices = np.flatnonzero(scores >= top_scores[0])
            hits.append((doc_indices, scores[doc_indices]))
        doc_indices, scores = zip(*hits)
        query_indices = np.repeat(
            np.arange(len(hits)), [len(indices) for indices in doc_indices]
        )
        return pa.record_batch(
            {
                "item_id": self._item_ids.take(query_indices),
                "doc_id": block.doc_ids.take(np.concatenate(doc_indices)),
                "score": np.concatenate(scores),
            }
        )


def _sum_term_weights(
    bitmaps: np.ndarray, weights: np.ndarray, n_docs: int
) -> np.ndarray:
    """Sum the weights of the terms whose bit is set, per tier and document."""
    sums = np.zeros((len(bitmaps), n_docs))
    step = max(_CELLS_PER_STEP // n_docs, 1)
    for start in range(0, len(weights), step):
        bits = np.unpackbits(
            bitmaps[:, start : start + step], -1, n_docs, bitorder="little"
        )
        sums += weights[start : start + step].astype(np.float64) @ bits
    return sums.astype(np.int64)
