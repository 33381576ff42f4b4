"""Test word metrics against a Python reference, and filtering on synthetic low-quality text."""

import base64
import math
import random
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import zstandard

from quizmill.llm import bands
from quizmill.llm.quality import (
    filter_quality,
    fit_bands,
    measure_quality,
    build_ratio_histogram,
)
from tests.llm.corpus import generate_prose, collect_records, table, split_words
from tests.support import assert_same_rows


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_word_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "x\r\nx\nx\n",
        generate_prose(0, 200_000),
        generate_prose(1, 50),
    ]
    texts += [
        "".join(rng.choices("aA#<é😀\xa0\x1f \n\v", k=size)) for size in range(300)
    ]
    rows = [*enumerate(texts), (3, "a a a a"), (None, "no id")]
    result = measure_quality(table(spark, rows, "doc_id long, text string"))
    result = result.select("doc_id", *result.columns[2:8])
    assert_same_rows(
        result, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_rejects_low_quality_text_with_reason_and_retains_prose(spark):
    def generate_noise(n_bytes):
        return base64.encodebytes(random.Random(0).randbytes(n_bytes)).decode()

    listing = " ".join(f"item-number-{i}-of-the-same-long-list" for i in range(300))
    cases = [
        *((generate_prose(size, size), None) for size in (50, 200, 3000, 300_000)),
        (f"{generate_prose(0, 2000)}\n{'=' * 1500}\n{generate_prose(1, 2000)}", None),
        (generate_prose(0, 49), "too_short"),
        (None, "too_short"),
        (f"{generate_prose(0, 40)} " * 2, "repeated_words"),
        (listing, "repetitive"),
        (generate_noise(6000), "incompressible"),
        (listing + generate_noise(9000), "odd_chunks"),
    ]
    docs_df = table(
        spark, cases, "text string, expected string", ["KEPT", "row", "a.b"]
    )
    metrics_df = measure_quality(docs_df)
    assert metrics_df.columns[:5] == ["text", "expected", "row", "a.b", "n_words"]
    for row in collect_records(metrics_df.drop("text")):
        assert (row["reason"], row["kept"]) == (
            row["expected"],
            row["expected"] is None,
        )
    valid_rows = [(*case, "KEPT", "row", "a.b") for case in cases if case[1] is None]
    assert_same_rows(filter_quality(docs_df), valid_rows)


def get_rejection_reasons(docs_df):
    rejected_df = measure_quality(docs_df, fit_bands(docs_df)).filter("NOT kept")
    return {
        row["doc_id"]: row["reason"]
        for row in collect_records(rejected_df.select("doc_id", "reason"))
    }


def test_fitted_lower_bounds_reject_padding_missed_by_fixed_bands(spark):
    padded = " ".join(f"{word}$$$$" for word in generate_prose(-1, 300).split())
    rows = [(i, generate_prose(i, 300 + i)) for i in range(400)]
    rows += [
        (-1, padded),
        (-2, None),
        (-3, ""),
        (None, generate_prose(0, 200_000)),
        rows[0],
    ]
    rows += [(-4, generate_prose(-4, 400).replace(" ", "  \r\n"))]
    docs_df = table(
        spark, rows, "doc_id long, text string", ["peers", "ratio", "profile", "count"]
    )
    assert filter_quality(docs_df).filter("doc_id = -1").count() == 1
    assert get_rejection_reasons(docs_df) == {
        -1: "below_peers",
        -2: "too_short",
        -3: "too_short",
    }
    assert fit_bands(docs_df.repartition(5)) == fit_bands(docs_df)
    assert fit_bands(docs_df.limit(0)).fitted == {}


def test_fitted_bands_are_not_skewed_by_duplicates_or_dominant_script(spark):
    noisy_text = f"{generate_prose(-1, 400)} {base64.b64encode(random.Random(0).randbytes(500)).decode()}"
    cyrillic = {ord("a") + i: 0x430 + i for i in range(26)}
    rows = [(i, generate_prose(i, 300 + i)) for i in range(400)]
    rows += [(1000 + i, f"{noisy_text} {i}") for i in range(2000)]
    rows += [(-i, generate_prose(i, 280).translate(cyrillic)) for i in range(1, 4)]
    # The near-duplicates contain base64 noise and must be rejected despite being the majority.
    assert get_rejection_reasons(
        table(spark, rows, "doc_id long, text string")
    ).keys() == set(range(1000, 3000))


def reference_ratios(text):
    """Return (length, script, compression ratio) for the normalized text and its weighted chunks."""

    def compute_stats(data):
        script = round(len(data) / sum(byte // 64 != 2 for byte in data))
        return len(data), script, min(len(zstandard.compress(data, 3)) / len(data), 1)

    normalized = " ".join(split_words(text)).encode()
    ends = (
        [*range(1024, len(normalized), 1024), len(normalized)]
        if len(normalized) > 1024
        else []
    )
    chunks = [
        (compute_stats(normalized[end - 1024 : end]), (end - 1) % 1024 + 1)
        for end in ends
    ]
    return compute_stats(normalized), chunks


def reference_verdict(text, rules):
    def is_outlier(is_chunk, n_bytes, script, ratio):
        for limits in rules.bands, rules.fitted[is_chunk, script]:
            knots, *curves = zip(*limits)
            low, high = (
                np.interp(math.log(n_bytes), np.log(knots), curve) for curve in curves
            )
            if not low <= ratio <= high:
                return True
        return False

    if reference_metrics(text)[-1]:
        return False
    doc_stats, chunks = reference_ratios(text)
    outlier_bytes = sum(weight for chunk, weight in chunks if is_outlier(True, *chunk))
    return not is_outlier(False, *doc_stats) and outlier_bytes <= 0.3 * doc_stats[0]


def reference_votes(texts):
    bins_by_group = defaultdict(list)
    histogram = Counter()
    for doc_stats, chunks in map(reference_ratios, filter(split_words, texts)):
        for is_chunk, (n_bytes, script, ratio) in [
            (False, doc_stats),
            *((True, c) for c, _ in chunks),
        ]:
            bin_key = is_chunk, script, int(4 * math.log2(n_bytes)), round(1000 * ratio)
            bins_by_group[is_chunk, script, doc_stats[0]].append(bin_key)
    for bin_keys in bins_by_group.values():
        for bin_key in bin_keys:
            histogram[bin_key] += 1 / len(bin_keys)
    return [(*bin_key, total) for bin_key, total in histogram.items()]


def test_histogram_and_verdicts_match_reference_and_flag_outlier_chunks(spark):
    rng = random.Random(0)
    padding = " ".join(f"{word}$$$$$$" for word in generate_prose(-1, 250).split())
    hex_codes = " ".join(rng.randbytes(3).hex() for _ in range(300))
    mixed_text = f"{generate_prose(-2, 300)} {padding} {hex_codes}"
    texts = [mixed_text, None, "", "short", *[generate_prose(0, 90)] * 30]
    texts += [generate_prose(i, rng.randint(40, 1500)) for i in range(500)]
    texts += [
        f"{generate_prose(n, 300)} {noise[: 80 * n]}"
        for n in range(40)
        for noise in (padding, hex_codes)
    ]
    docs_df = table(spark, list(enumerate(texts)), "doc_id long, text string")
    assert_same_rows(build_ratio_histogram(docs_df), reference_votes(texts))
    rules = fit_bands(docs_df)
    metrics = collect_records(measure_quality(docs_df, rules).orderBy("doc_id"))
    assert [row["kept"] for row in metrics] == [
        reference_verdict(text, rules) for text in texts
    ]
    assert {"below_peers", "above_peers"} < {row["reason"] for row in metrics}
    assert (
        metrics[0]["reason"] == "odd_chunks"
        and filter_quality(docs_df.limit(1)).count() == 1
    )
    assert sum(not (row["kept"] or row["base_failed"]) for row in metrics[1:534]) <= 2


def test_bounds_vary_smoothly_with_sample_size_and_sparse_bins_pool_neighbors():
    fence = bands.TukeyFence(2, 0.07)

    def make_normal_ratios(count):
        return NormalDist(0.5, 0.01).quantiles(count + 1)

    def fit_lower_bound(ratios, levels):
        fitted = bands.fit(
            np.array(levels), np.array(ratios), np.ones(len(ratios)), fence, fence
        )
        return fitted[40][1]

    lower_bounds = [
        fit_lower_bound([*make_normal_ratios(n), 0.35], [40] * (n + 1))
        for n in range(6, 40)
    ]
    assert min(lower_bounds) > 0.35 and np.abs(np.diff(lower_bounds)).max() < 0.03
    assert (
        fit_lower_bound([0.35], [40])
        < 0.35
        < fit_lower_bound([*make_normal_ratios(999), 0.35], [38, 39, 41] * 333 + [40])
    )
