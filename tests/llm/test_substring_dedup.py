"""Test substring deduplication against a brute-force count of all sliding windows."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quizmill.llm import queries, substring_dedup
from quizmill.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)
from quizmill.llm.minimizers import Minimizers
from quizmill.llm.substring_dedup import drop_repeats, find_repeats
from tests.llm.corpus import generate_prose, collect_records, table
from tests.support import assert_same_rows

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes), min_size=1
)


def sliding_windows(text, width):
    return [text[start : start + width] for start in range(len(text) - width + 1)]


def reference_repeats(texts, width):
    """Yield each text's repeated spans and the bytes left after removing them."""
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, width)):
            if window_counts[window] > 1:
                repeat_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_reference(spark, rows, width, **options):
    texts = [(row[1] or "").encode() for row in rows]
    expected = [
        (row[0], *reference)
        for row, reference in zip(rows, reference_repeats(texts, width))
    ]
    result = collect_records(
        find_repeats(table(spark, rows, **options).repartition(3), width)
    )
    spans = ([tuple(span.values()) for span in row["spans"]] for row in result)
    actual = [
        (row["doc_id"], doc_spans, row["kept_bytes"])
        for row, doc_spans in zip(result, spans)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return result


@given(st.lists(st.integers(0, 3), min_size=1, max_size=120), st.integers(1, 70))
@settings(deadline=None)
def test_lcp_array_matches_common_prefix_lengths(symbols, limit):
    suffixes = build_suffix_array(np.array(symbols), limit)
    rotations = [(symbols * (limit + 1))[start : start + limit] for start in suffixes]
    assert rotations == sorted(rotations)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert build_lcp_array(np.array(symbols)[suffixes - 1], limit).tolist() == [
        -1,
        *prefix_lengths,
    ]


@given(STRINGS, st.integers(1, 12))
@settings(deadline=None)
def test_finds_repeated_windows_within_block(strings, width):
    copies = np.array([2, *[1] * (len(strings) - 1)])
    window_counts = Counter(
        window
        for text in [*strings, strings[0]]
        for window in sliding_windows(text, width)
    )
    spans = zip(*find_repeated_windows(strings, copies, width))
    assert [
        (i, offset)
        for i, start, stop in spans
        for offset in range(start, stop - width + 1)
    ] == [
        (i, start)
        for i, text in enumerate(strings)
        for start, window in enumerate(sliding_windows(text, width))
        if window_counts[window] > 1
    ]


@given(STRINGS, st.integers(1, 6), st.integers(0, 6))
@settings(deadline=None)
def test_segments_cover_each_window_once_with_consistent_minimizers(
    texts, length, extra_width
):
    width = length + extra_width
    minimizer_by_window = {}
    positions = []
    *columns, counts = Minimizers(length, width).segments(texts)
    for i, minimizer, first, size, recurs in zip(
        np.repeat(range(len(texts)), counts), *columns
    ):
        windows = sliding_windows(texts[i], width)[first : first + size]
        assert 0 < size <= width and (recurs or len(set(windows)) == size)
        assert all(
            minimizer_by_window.setdefault(window, minimizer) == minimizer
            for window in windows
        )
        positions += [(i, start) for start in range(first, first + size)]
    assert positions == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


def test_find_repeats_handles_edge_cases(spark):
    passage = generate_prose("passage", 80)
    long_text = generate_prose("long", 60_000)
    window = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = [
        *(
            (i, f"{generate_prose(i, 50)} {passage} {generate_prose(-i, 9)}", None)
            for i in range(1, 4)
        ),
        (4, f"1{window}1", "just long enough"),
        (5, f"2{window}2", "just long enough"),
        (6, f"3{window[::-1][:199]}3", "a byte short"),
        (7, f"4{window[::-1][:199]}4", "a byte short"),
        (8, "z" * 201, "overlaps itself"),
        (9, "y" * 200, "one window"),
        (10, passage[:150], "halves never meet across documents"),
        (11, passage[150:300], "halves never meet across documents"),
        (12, f"{long_text} {long_text[40_000:90_000]}", "long"),
        *[(13, generate_prose("twin", 60), "repeated row")] * 2,
        (13, generate_prose("same id", 60), None),
        (None, passage, None),
        (14, None, None),
        (15, "", None),
    ]
    result = assert_matches_reference(
        spark, rows, 200, clashing=["spans", "key", "row", "copies"]
    )
    assert all(row[name] == name for row in result for name in ("key", "row", "copies"))


def test_skewed_minimizers_are_refined_without_missing_repeats(spark, monkeypatch):
    rng = random.Random(1)
    page_words = generate_prose("page", 40).split()
    near_duplicates = [
        " ".join(w if rng.random() < 0.9 else str(i) for w in page_words)
        for i in range(60)
    ]
    boilerplate_texts = [
        f"{generate_prose(i, 4)} one very common line here {generate_prose(i % 20, 4)}"
        for i in range(60)
    ]
    texts = [
        *near_duplicates,
        *boilerplate_texts,
        *[generate_prose("copy", 30)] * 40,
        "ab" * 3000,
    ]
    levels = []
    original_segments = substring_dedup._segments
    monkeypatch.setattr(substring_dedup, "MAX_OCCURRENCES", 3)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    monkeypatch.setattr(
        substring_dedup,
        "_segments",
        lambda *args: levels.append(args[1]) or original_segments(*args),
    )
    assert_matches_reference(
        spark, [(i, text, None) for i, text in enumerate(texts)], 40
    )
    assert levels == [14, 35, 40]


def test_drop_repeats_respects_utf8_character_boundaries(spark):
    rows = [
        (1, "a é shared words è b", "s"),
        (2, "c ĩ shared words é d", None),
        (3, None, "s"),
    ]
    assert_same_rows(
        drop_repeats(table(spark, rows), 10),
        [(1, "a  b", "s"), (2, "c  d", None), (3, None, "s")],
    )
    with pytest.raises(ValueError):
        drop_repeats(table(spark, rows), 0)


def test_repeated_passages_matches_reference_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = [(doc["text"] or "").encode() for doc in docs]
    expected = [
        (
            doc["doc_id"],
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc, text, (spans, remaining) in zip(
            docs, texts, reference_repeats(texts, 200)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
