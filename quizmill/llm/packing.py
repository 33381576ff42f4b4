"""Pack tokenised documents into as few training sequences as possible, without truncation.

Executors tokenise the documents and count pieces by length. The histogram has at most one row per
length up to the sequence capacity. Bin completion turns it into a packing plan, which executors use
to assign pieces to sequences.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizmill.llm.bin_completion import MAX_SEARCH_STEPS, Packing, pack_histogram
from quizmill.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    text_or_empty,
    pack_row,
)
from quizmill.llm.skew import assign_rows_to_runs
from quizmill.llm.tokens import Encoder, read_tokenizer
from quizmill.llm.words import split_text_batches
from quizmill.sources.lookups import force_shuffle_join
from quizmill.sources.scratch import create_small_df

MAX_TOKENS = 2048

_RUN_SCHEMA = "length long, first_rank long, n_rows long, first_sequence long, first_offset long, each long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents into pieces with columns doc_id, piece, start, length and ids.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``max_tokens`` are split: the first piece holds the remainder and the rest are full length.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian uint32s.

    A null or empty text yields only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Extra columns are ignored, and empty input gives empty
    output.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition)
            encoded = encoder.encode(batch["text"])
            for sub_batch in split_text_batches([batch]):
                pieces = [
                    (row_index, *piece)
                    for row_index, ids in zip(range(len(sub_batch)), encoded)
                    for piece in _split_token_ids(
                        np.append(ids, np.uint32(end_id)), max_tokens
                    )
                ]
                row_indices, piece_indices, starts, lengths, ids = zip(*pieces)
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"].take(pa.array(row_indices)),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "start": starts,
                        "length": lengths,
                        "ids": ids,
                    }
                )
        encoder = encoded = None
        _release_unused_memory()

    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    texts = limit_arrow_batch_size(docs).select("doc_id", text)
    id_schema = texts.select("doc_id").schema.toDDL()
    return texts.mapInArrow(
        tokenize_batches, f"{id_schema}, piece int, start long, length long, ids binary"
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS so reused Python workers don't retain tokenizer memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_token_ids(
    ids: np.ndarray, max_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    stops = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
    for piece_index, stop in enumerate(stops):
        start = max(stop - max_tokens, 0)
        yield piece_index, start, stop - start, ids[start:stop].astype("<u4").tobytes()


def assign_sequences(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Only ``length`` is required. Other columns of any name and type pass through unless their names
    collide with an added column. Pieces of equal length are interchangeable and are assigned in
    row hash order.
    """
    rows = pieces.drop("sequence_id", "offset").select("length", pack_row())
    rows = materialize(
        rows.withColumn("draw", F.xxhash64(F.col("row").cast("string"))), "pieces"
    )
    histogram = dict(rows.groupBy("length").count().collect())
    runs = _runs(pack_histogram(histogram, max_tokens, search_steps))
    plan = create_small_df(
        pieces.sparkSession, list(runs), StructType.fromDDL(_RUN_SCHEMA)
    )
    return assign_rows_to_runs(rows, plan, "length", ["draw"]).selectExpr(
        "row.*",
        "first_sequence + place div each AS sequence_id",
        "first_offset + place % each * length AS offset",
    )


def _runs(packing: Packing) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_SCHEMA`` row per packing pattern and length, with its range of piece ranks."""
    n_assigned: Counter[int] = Counter()
    sequence_id = 0
    for pattern, repeats in packing:
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, n_assigned[
                length
            ], count * repeats, sequence_id, offset, count
            n_assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence_id with its ids, doc_ids, pieces and offsets in offset order.

    Null and duplicate document ids are preserved, extra columns are ignored, and empty input gives
    empty output.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        # Repartition first to skip map-side aggregation: a sequence's pieces rarely share a task.
        assigned_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.reduce(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.piece").alias("pieces"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenise and pack documents into the output schema of :func:`assemble_sequences`.

    ``sequence_id`` is not contiguous. Token ids are materialized once and excluded from planning.
    A full-length piece becomes its own sequence and is never shuffled; other pieces are shuffled
    twice. Nulls and duplicates are handled as in :func:`tokenize_into_pieces`.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, max_tokens)
    pieces = materialize(
        pieces.withColumn("number", F.monotonically_increasing_id()), "ids"
    )
    is_full = F.col("length") == max_tokens
    assignments = assign_sequences(
        pieces.filter(~is_full).select("number", "length"), max_tokens
    )
    assignments = assignments.selectExpr(
        "number", "2 * sequence_id AS sequence_id", "offset"
    )
    partial_pieces = pieces.filter(~is_full).join(
        force_shuffle_join(assignments), "number"
    )
    full_sequences = pieces.filter(is_full).selectExpr(
        "2 * number + 1", "ids", "array(doc_id)", "array(piece)", "array(0L)"
    )
    return assemble_sequences(partial_pieces).union(full_sequences)
