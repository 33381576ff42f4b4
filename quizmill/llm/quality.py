"""Text quality filters based on compression ratio.

Repetitive text compresses much better than prose, and encoded noise much worse. The expected ratio
depends on text length, so the thresholds do too. Chunks are checked as well as the full text,
because a low-quality section, or a mix of repetition and noise, can average out to a normal ratio.
The fixed bands are wide enough for any prose; :func:`fit_bands` narrows them to a given corpus.
Whitespace is collapsed before computing ratios, since formatting does not indicate low quality.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quizmill.llm import bands
from quizmill.llm.bands import Bands, TukeyFence
from quizmill.llm.frames import limit_arrow_batch_size, text_bytes, unpack_row, pack_row
from quizmill.llm.words import SLICE_BYTES, hash_words, splitmix64, split_text_batches

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NOT_WORD_CHARACTERS = b" " + _CONTINUATION_BYTES
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)

_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "ratio": pa.float64(),
        "odd_chunk_share": pa.float64(),
        "reason": pa.string(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word statistics and compression ratio (compressed / uncompressed size).

    The default ``bands`` leave a wide margin around prose, whose ratio is about 0.5 at 1 KB; base64
    noise is 0.8. ``fitted`` adds narrower bands keyed by (is_chunk, bytes per character), so that
    a corpus's dominant script does not set the thresholds for other scripts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    bands: Bands = (
        (128, 0.35, 1.0),
        (256, 0.32, 0.92),
        (512, 0.28, 0.82),
        (1024, 0.24, 0.77),
        (4096, 0.18, 0.72),
        (65_536, 0.12, 0.68),
        (1_048_576, 0.08, 0.66),
    )
    fitted: Mapping[tuple[bool, int], Bands] = field(default_factory=dict)


class _CompressedParts(NamedTuple):
    """Compression statistics for full texts and their chunks.

    ``owner`` is the index of the source text; ``covered`` is the byte count excluding overlap.
    """

    owner: np.ndarray
    is_chunk: np.ndarray
    covered: np.ndarray
    n_bytes: np.ndarray
    script: np.ndarray
    ratio: np.ndarray


def _collapse_whitespace(text: bytes) -> bytes:
    normalized = text.translate(_WHITESPACE_TO_SPACE).strip()
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def _slices(text_arrays: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
    return (batch["text"].to_pylist() for batch in split_text_batches(batches))


def _compress(texts: list[bytes], rules: QualityRules) -> _CompressedParts:
    """Compute compression statistics for each text and, if it spans several chunks, each chunk.

    The last chunk is aligned to the end of the text, so it may overlap the previous one.
    """
    compressor = zstandard.ZstdCompressor(level=rules.level)
    chunk_size = rules.chunk_bytes

    def get_stats(data: bytes) -> tuple[int, int, float]:
        if not data:
            return 0, 1, 1.0
        char_width = round(
            len(data) / max(len(data.translate(None, _CONTINUATION_BYTES)), 1)
        )
        return (
            len(data),
            min(char_width, 4),
            min(len(compressor.compress(data)) / len(data), 1.0),
        )

    parts = []
    for text_idx, text in enumerate(texts):
        parts.append((text_idx, False, len(text), *get_stats(text)))
        for start in range(0, len(text), chunk_size) if len(text) > chunk_size else ():
            stop = min(start + chunk_size, len(text))
            parts.append(
                (
                    text_idx,
                    True,
                    stop - start,
                    *get_stats(text[stop - chunk_size : stop]),
                )
            )
    return _CompressedParts(*map(np.array, zip(*parts)))


def _count_repeated_words(texts: list[bytes], n_words: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text.

    Trigrams are compared by 64-bit hash. Words are hashed one bounded-size segment at a time.
    """
    segments = re.finditer(rb"(?s).{1,%d}[^ ]*" % SLICE_BYTES, b" ".join([b"", *texts]))
    hashes = np.concatenate(
        [hash_words([s[0]], fold_case=False).hashes for s in segments]
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), n_words)
    trigrams = splitmix64(
        splitmix64(splitmix64(hashes[:-2] + text_ids[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    order = np.argsort(trigrams)
    order = order[(text_ids[:-2] == text_ids[2:])[order]]
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(3):
        is_repeated[order[duplicates] + offset] = is_repeated[
            order[duplicates + 1] + offset
        ] = True
    return np.bincount(text_ids[is_repeated], minlength=len(texts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: list[bytes], rules: QualityRules) -> pa.StructArray:
    normalized = [_collapse_whitespace(text) for text in texts]
    n_words = np.array([text.count(b" ") + bool(text) for text in normalized])
    n_repeat_words = _count_repeated_words(normalized, n_words)
    parts = _compress(normalized, rules)
    fixed_cmp = bands.compare_to_bands(rules.bands, parts.n_bytes, parts.ratio)
    fitted_cmp = np.zeros_like(fixed_cmp)
    for (is_chunk, script), limits in rules.fitted.items():
        mask = (parts.is_chunk == is_chunk) & (parts.script == script)
        fitted_cmp[mask] = bands.compare_to_bands(
            limits, parts.n_bytes[mask], parts.ratio[mask]
        )
    is_full_text = ~parts.is_chunk
    is_outlier_chunk = parts.is_chunk & ((fixed_cmp != 0) | (fitted_cmp != 0))
    outlier_bytes = np.bincount(parts.owner, parts.covered * is_outlier_chunk)
    outlier_fraction = outlier_bytes / parts.n_bytes[is_full_text].clip(1)
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": fixed_cmp[is_full_text] < 0,
        "incompressible": fixed_cmp[is_full_text] > 0,
        "below_peers": fitted_cmp[is_full_text] < 0,
        "above_peers": fitted_cmp[is_full_text] > 0,
        "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
    }
    passed = ~np.any(list(failures.values()), axis=0)
    metrics = {
        "n_words": n_words,
        "word_chars": [
            len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in normalized
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in normalized
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": passed,
        "ratio": parts.ratio[is_full_text],
        "odd_chunk_share": outlier_fraction,
        "reason": pa.array(
            np.select(list(failures.values()), list(failures), ""), mask=passed
        ),
    }
    return pa.record_batch(metrics, pa.schema(_METRICS_TYPE)).to_struct_array()


def _metrics_column(rules: QualityRules) -> Column:
    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            yield _compute_metrics(texts, rules)

    return metrics_udf(text_bytes())


def build_ratio_histogram(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a weighted histogram of compression ratios, with at most 520,000 rows.

    Weights (``votes``) are summed by is_chunk, script, length bucket (``level``) and ratio
    (``permille``). All texts of the same length share a total weight of 1, as do their chunks, so
    duplicate rows and large groups of copies cannot dominate the distribution.
    """

    def bin_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batch["text"] for batch in batches):
            parts = _compress([_collapse_whitespace(text) for text in texts], rules)
            levels = bands.LEVELS_PER_OCTAVE * np.log2(parts.n_bytes.clip(1))
            columns = {
                "is_chunk": parts.is_chunk,
                "script": parts.script,
                "level": levels.astype(np.int64),
                "permille": np.rint(1000 * parts.ratio).astype(np.int64),
                "voter": parts.n_bytes[~parts.is_chunk][parts.owner],
            }
            yield pa.record_batch(columns).filter(parts.n_bytes > 0)

    bin_cols = ["is_chunk", "script", "level", "permille"]
    # Window partitions stay small: at most one row for each of the 1001 possible ratios.
    weight = F.col("count") / F.sum("count").over(
        Window.partitionBy("is_chunk", "script", "voter")
    )
    return (
        limit_arrow_batch_size(docs)
        .select(text_bytes().alias("text"))
        .mapInArrow(
            bin_ratios,
            "is_chunk boolean, script long, level long, permille long, voter long",
        )
        .groupBy(*bin_cols, "voter")
        .count()
        .withColumn("vote", weight.cast("decimal(20, 18)"))
        .groupBy(*bin_cols)
        .agg(F.sum("vote").cast("double").alias("votes"))
    )


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    lower_fence: TukeyFence = TukeyFence(ranges=2.0, min_gap=0.07),
    fence: TukeyFence = TukeyFence(ranges=3.0, min_gap=0.15),
) -> QualityRules:
    """Return a copy of ``rules`` with full-text and chunk bands fitted to the entire corpus.

    ``lower_fence`` sets the lower bound for full texts, where most low-quality text falls, and
    ``fence`` sets the other three bounds. Each script gets bands across all lengths, which widen
    where data is sparse. Null and empty texts are ignored; empty input leaves only the fixed bands.
    Only ``text`` is read, without truncation, and the result is independent of partitioning.
    """
    histogram = build_ratio_histogram(docs, rules).toArrow().to_pandas()
    fitted = {}
    for (is_chunk, script), bins in histogram.groupby(["is_chunk", "script"]):
        bins = bins.sort_values(["level", "permille"])
        columns = bins["level"], bins["permille"] / 1000, bins["votes"]
        limits = bands.fit(
            *map(np.asarray, columns), fence if is_chunk else lower_fence, fence
        )
        # Chunks all have the same length, so only the band for that length bucket is meaningful.
        limits = (limits[bins["level"].max()],) if is_chunk else limits
        fitted[bool(is_chunk), int(script)] = limits
    return replace(rules, fitted=fitted)


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for the full ``text``, a ``kept`` flag and a rejection ``reason``.

    The metrics are n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier one), n_repeat_words, ratio and odd_chunk_share (the fraction of
    bytes in chunks outside their band). ``base_failed`` marks rows that fail the word-based rules.

    Rows are evaluated independently, so nulls in other columns, duplicate rows and empty input need
    no special handling. A null text is treated as empty: it has ratio 1 and is too short. Ratio
    bounds are inclusive. Existing columns with the same name as an output column are replaced.
    """
    metrics_df = limit_arrow_batch_size(docs).select(
        pack_row(), _metrics_column(rules).alias("measures")
    )
    return unpack_row(metrics_df.select("row", "measures.*"), *_METRICS_TYPE.names)


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`measure_quality`, with their columns unchanged."""
    return limit_arrow_batch_size(docs).where(_metrics_column(rules)["kept"])
