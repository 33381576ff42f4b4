"""Exact substring deduplication across a corpus, using blockwise suffix sorting.

1. Label each window of the minimum length with its minimizer. Identical windows have the same
   minimizer, so a window whose minimizer occurs only once in the corpus is unique.
2. Assign each remaining minimizer a partition key (``home``) derived from one of the text regions
   that contain it. Merge adjacent windows with the same partition key into a chunk (``piece``),
   and deduplicate identical chunks into one row with a count.
3. This co-locates all occurrences of a window in one block of bounded size. The block's
   Burrows-Wheeler transform determines exactly which windows are duplicates.
4. Skewed minimizers, with too many occurrences for one block, get no partition key. Their distinct
   chunks are processed recursively with longer minimizers, up to the window length, where only
   identical chunks share a minimizer. No group is truncated or collected in full.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizmill.llm.burrows_wheeler import find_repeated_windows
from quizmill.llm.frames import (
    materialize_with_cleanup,
    limit_arrow_batch_size,
    materialize,
    row_key,
    text_bytes,
    unpack_row,
    pack_row,
)
from quizmill.llm.minimizers import Minimizers
from quizmill.llm.sieve import split_by_keys
from quizmill.llm.words import split_text_batches
from quizmill.operators.skew import salted_join
from quizmill.sources.lookups import force_shuffle_join

MIN_BYTES = 200

# Size of the text region behind each partition key, and the skew threshold for minimizers.
HOME_PARTITION_BYTES = 8192
MAX_OCCURRENCES = 64

# Target block size. Chunks are added one partition key at a time until a block reaches it.
BLOCK_BYTES = 1 << 18

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add each row's duplicated text ranges as ``spans`` and the remaining text as ``kept_bytes``.

    A byte of the UTF-8 text is duplicated if it lies in a substring of length ``min_bytes`` that
    also occurs at another offset, in the same text or another. Occurrences may overlap, and all are
    marked, including the first. Spans are the maximal runs of such bytes, as sorted [start, stop)
    ranges.

    Null text is treated as empty, and text is never truncated. Each row is a separate document, so
    duplicate rows match each other, and ids may be null or non-unique. Empty input gives empty
    output. Other columns pass through unless their names collide with an added column.
    """
    candidate_df, clean_df = _add_spans(docs, min_bytes)
    trimmed_df = candidate_df.withColumn(
        "kept_bytes", _bytes_outside_spans(whole_characters=False)
    )
    result_df = trimmed_df.unionByName(
        clean_df.withColumn("kept_bytes", text_bytes("row.text"))
    )
    return unpack_row(result_df, "spans", "kept_bytes")


def drop_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving all rows and nulls.

    A character is removed entirely if any of its bytes is in a span, so the text stays valid UTF-8.
    """
    candidate_df, clean_df = _add_spans(docs, min_bytes)
    text = _bytes_outside_spans(whole_characters=True).cast("string")
    return unpack_row(
        candidate_df.withColumn("row", F.col("row").withField("text", text)).union(
            clean_df
        )
    )


def _add_spans(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return (row, spans) DataFrames for documents that may have spans and those that cannot."""
    if width < 1:
        raise ValueError("a repeated passage has at least one byte")
    docs = limit_arrow_batch_size(docs)
    key = row_key().alias("key")
    texts_df = docs.select(key, text_bytes().alias("text"), F.lit(1).alias("copies"))
    lengths = sorted({-(-width // 3), width - width // 8, width})
    spans_df = materialize_with_cleanup(
        lambda: _merge_intervals(_find_repeated_ranges(texts_df, lengths, width)),
        "spans",
    )
    candidate_df, clean_df = split_by_keys(
        docs.select(key, pack_row()), spans_df, "key"
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    candidate_df = candidate_df.join(force_shuffle_join(spans_df), "key", "left")
    return (
        candidate_df.select("row", F.coalesce("spans", empty_spans).alias("spans")),
        clean_df.select("row", empty_spans.alias("spans")),
    )


def _find_repeated_ranges(
    strings: DataFrame, lengths: Sequence[int], width: int
) -> DataFrame:
    """Return ranges (key, start, stop) covering the duplicated bytes in (key, text, copies) rows.

    ``lengths`` holds the minimizer length for this pass, then those for recursing on skewed keys.
    """
    length, *remaining_lengths = lengths
    shared_df = _find_shared_segments(
        _segments(strings, length, width), can_refine=bool(remaining_lengths)
    )
    candidate_df, _ = split_by_keys(strings, shared_df, "key")
    chunks_df = materialize(
        _split_into_pieces(
            candidate_df.join(force_shuffle_join(shared_df), "key"), width
        ),
        "cuts",
    )
    assigned_df = chunks_df.filter("home IS NOT NULL")
    skewed_df = chunks_df.filter("home IS NULL")
    if remaining_lengths:
        # Skewed minimizers are excluded, so duplicates are few and need no separate shuffle.
        partitioned_df = _deduplicate_pieces(assigned_df.repartition("home"))
    else:
        partitioned_df = _deduplicate_pieces(assigned_df).repartition("home")
    ranges_df = _search_blocks(partitioned_df.sortWithinPartitions("home"), width)
    if not skewed_df.isEmpty():
        distinct_skewed_df = _deduplicate_pieces(skewed_df).selectExpr(
            "piece AS key", "text", "copies"
        )
        ranges_df = ranges_df.union(
            _find_repeated_ranges(
                materialize(distinct_skewed_df, "crowded"), remaining_lengths, width
            )
        )

    chunk_ranges_df = ranges_df.groupBy("piece").agg(
        F.collect_list(F.struct("start", "stop")).alias("found")
    )
    chunk_counts_df = chunks_df.groupBy("piece").agg(F.count("*").alias("uses"))
    matches_df = materialize(
        chunk_counts_df.join(force_shuffle_join(chunk_ranges_df), "piece"), "verdicts"
    )
    locations_df = chunks_df.select(
        "piece", "key", "origin", F.xxhash64("key", "origin").alias("place")
    )
    return (
        salted_join(locations_df, matches_df, "piece", "uses", "place")
        .select("key", "origin", F.inline("found"))
        .selectExpr("key", "origin + start AS start", "origin + stop AS stop")
    )


def _deduplicate_pieces(chunks_df: DataFrame) -> DataFrame:
    """Deduplicate chunks per partition key, keeping their ``text`` and summing their ``copies``."""
    text = F.first("text", ignorenulls=True).alias("text")
    return chunks_df.groupBy("home", "piece").agg(text, F.sum("copies").alias("copies"))


def _segments(strings: DataFrame, length: int, width: int) -> DataFrame:
    """Split strings into ``segments``: runs of windows that share a minimizer.

    Drops strings shorter than one window and adds a compact row id, ``number``.
    """
    fields = {
        "minimizer": "long",
        "start": "int",
        "n_windows": "int",
        "recurs": "boolean",
    }

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minimizers = Minimizers(length, width)
        for batch in split_text_batches(batches):
            *columns, counts = minimizers.segments(batch["text"].to_pylist())
            runs = pa.StructArray.from_arrays(columns, list(fields))
            segments = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), runs)
            yield batch.drop_columns("text").append_column("segments", segments)

    segment_ddl = ", ".join(map(": ".join, fields.items()))
    schema = (
        f"{strings.drop('text').schema.toDDL()}, segments array<struct<{segment_ddl}>>"
    )
    segmented_df = strings.filter(F.length("text") >= width).mapInArrow(
        segment_batches, schema
    )
    return materialize(
        segmented_df.withColumn("number", F.monotonically_increasing_id()), "segments"
    )


def _find_shared_segments(segmented_df: DataFrame, can_refine: bool) -> DataFrame:
    """Return each key's sorted ``segments`` with a repeated minimizer, and their partition keys."""
    segments_df = segmented_df.select("number", "copies", F.inline("segments"))
    is_assignable = F.lit(not can_refine) | (F.col("occurrences") <= MAX_OCCURRENCES)
    assignments_df = (
        segments_df.groupBy("minimizer")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr("sum(copies) > 1 OR bool_or(recurs) AS recurs"),
            # Id collisions are harmless: the colliding regions just share a partition key.
            F.expr(
                f"min(number ^ shiftleft(start div {HOME_PARTITION_BYTES}, 20)) AS stretch"
            ),
        )
        .filter("recurs")
        .select(
            "minimizer",
            "occurrences",
            F.when(is_assignable, F.col("stretch")).alias("home"),
        )
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("start", "n_windows", "home"))
    )
    assignments_df = materialize(assignments_df, "homes")
    shared_df = (
        salted_join(
            segments_df.drop("copies", "recurs"),
            assignments_df,
            "minimizer",
            "occurrences",
            "number",
        )
        .groupBy("number")
        .agg(sorted_segments.alias("segments"))
    )
    # Rows with the same key have identical segments, so keep one representative per key.
    representatives_df = segmented_df.groupBy("key").agg(
        F.min("number").alias("number")
    )
    return materialize(
        representatives_df.join(force_shuffle_join(shared_df), "number").drop("number"),
        "shared",
    )


def _split_into_pieces(strings: DataFrame, width: int) -> DataFrame:
    """Split strings into chunks: key, origin, copies, home, ``text`` and its digest, ``piece``.

    Each window belongs to only one chunk. Segments without a partition key are not merged with
    adjacent ones, because short chunks deduplicate better. Within a batch slice, only the first of
    several identical chunks carries the text.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = np.repeat(np.arange(len(batch)), batch["segments"].value_lengths())
            starts, n_windows, partition_keys = batch["segments"].flatten().flatten()
            starts, stops = starts.to_numpy(), pc.add(starts, n_windows).to_numpy()
            same_partition = np.asarray(
                pc.equal(partition_keys[1:], partition_keys[:-1]).fill_null(False)
            )
            extends_previous = (
                same_partition & (rows[1:] == rows[:-1]) & (starts[1:] == stops[:-1])
            )
            is_first = np.append(True, ~extends_previous)
            is_last = np.append(~extends_previous, True)

            texts = batch["text"].to_pylist()
            chunks = []
            digests = []
            seen = set()
            for row, start, stop in zip(
                rows[is_first], starts[is_first], stops[is_last] + width - 1
            ):
                chunk = texts[row][start:stop]
                digests.append(hashlib.sha256(chunk).digest()[:16])
                chunks.append(None if digests[-1] in seen else chunk)
                seen.add(digests[-1])
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows[is_first]),
                    "copies": batch["copies"].take(rows[is_first]),
                    "origin": starts[is_first],
                    "home": partition_keys.filter(is_first),
                    "piece": digests,
                    "text": chunks,
                }
            )

    passthrough_ddl = strings.select("key", "copies").schema.toDDL()
    return strings.mapInArrow(
        split_batches,
        f"{passthrough_ddl}, origin int, home long, piece binary, text binary",
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Group chunks sorted by ``home`` into blocks, never splitting a partition key across them."""
    block, block_size = [], 0
    for batch in split_text_batches(batches):
        for chunk in batch.to_pylist():
            if block_size >= BLOCK_BYTES and chunk["home"] != block[-1]["home"]:
                yield block
                block, block_size = [], 0
            block.append(chunk)
            block_size += len(chunk["text"])
    if block:
        yield block


def _search_blocks(chunks_df: DataFrame, width: int) -> DataFrame:
    """Find duplicated ranges (piece, start, stop) in each block of chunks sorted by ``home``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            copies = np.array([chunk["copies"] for chunk in block])
            rows, starts, stops = find_repeated_windows(
                [chunk["text"] for chunk in block], copies, width
            )
            digests = pa.array([chunk["piece"] for chunk in block]).take(rows)
            yield pa.record_batch(
                {
                    "piece": digests,
                    "start": starts.astype(np.int32),
                    "stop": stops.astype(np.int32),
                }
            )

    return chunks_df.mapInArrow(search_batches, "piece binary, start int, stop int")


def _merge_intervals(ranges_df: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.distinct()
        .withColumn(
            "opens", F.coalesce(F.col("start") > previous_max_stop, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Return a binary column holding ``row.text`` with its ``spans`` removed."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        parts = (text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        trimmed_texts = (
            remove_spans(text.as_py(), row_spans.as_py())
            for text, row_spans in zip(texts, spans)
        )
        return pa.array(trimmed_texts, pa.binary(), size=len(texts))

    return remove_spans_udf(text_bytes("row.text"), "spans")
