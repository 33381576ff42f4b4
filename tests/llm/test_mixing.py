"""Test that source weights match their definition and the sampled mix meets its token quotas."""

import math
from collections import Counter

import numpy as np
import pytest

from quizmill.llm.mixing import (
    MixTarget,
    sample_mix,
    mix_sources,
    compute_source_weights,
)
from quizmill.sources import lookups
from tests.llm.corpus import (
    get_executed_plan,
    generate_prose,
    collect_records,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

SOURCE_SIZES = {"web": 900_000, "books": 90_000, "code": 9000, "notes": 1000}


def compute_weight_stats(spark, **target_kwargs):
    sources_df = table(
        spark, list(SOURCE_SIZES.items()), "source string, source_tokens long"
    )
    rows = collect_records(
        compute_source_weights(sources_df, MixTarget(**target_kwargs))
    )
    raw_weights = (
        np.array([row["source_tokens"] for row in rows]) ** rows[0]["exponent"]
    )
    assert [row["weight"] for row in rows] == pytest.approx(
        raw_weights / raw_weights.sum()
    )
    entropy = -sum(row["weight"] * math.log(row["weight"], len(rows)) for row in rows)
    return (
        rows[0]["exponent"],
        entropy,
        max(row["quota"] / row["source_tokens"] for row in rows),
    )


def test_exponent_is_limited_by_stricter_of_evenness_and_max_epochs(spark):
    exponent, base_entropy, _ = compute_weight_stats(spark, evenness=0)
    assert exponent == 1
    _, midpoint_entropy, epochs = compute_weight_stats(
        spark, evenness=0.5, max_epochs=1000
    )
    assert (
        midpoint_entropy == pytest.approx((base_entropy + 1) / 2, abs=1e-5)
        and epochs < 1000
    )
    _, entropy, epochs = compute_weight_stats(spark, evenness=0.5, max_epochs=4)
    assert base_entropy < entropy < midpoint_entropy and 3.99 < epochs <= 4
    with pytest.raises(ValueError, match="repetition limit"):
        MixTarget(budget_share=2, max_epochs=1)


def reference_quotas(sizes, target):
    """Return the token quota per source, using a 100,000-step grid search over the exponent."""
    shares = np.array(sizes) / sum(sizes)
    raw_weights = shares ** np.linspace(0, 1, 100_001)[:, None]
    weights = raw_weights / raw_weights.sum(axis=1, keepdims=True)
    entropies = -(weights * np.log(weights)).sum(axis=1)
    upsampling = (weights / shares).max(axis=1)
    max_entropy = entropies[-1] + target.evenness * (
        math.log(len(sizes)) - entropies[-1]
    )
    idx = np.argmax(
        (entropies <= max_entropy)
        & (upsampling * target.budget_share <= target.max_epochs)
    )
    budget = (
        target.max_epochs / upsampling[idx] if target.stretch else target.budget_share
    )
    return weights[idx] * budget * sum(sizes)


@pytest.mark.parametrize(
    ("sizes", "target"),
    [
        ((2000, 300, 40), MixTarget(evenness=0.5, block_tokens=64)),
        (
            (1100, 1000, 900),
            MixTarget(0.5, max_epochs=1, block_tokens=64, stretch=True),
        ),
        ((1000,), MixTarget(0.8, max_epochs=1, stretch=True)),
    ],
)
def test_sampled_token_counts_match_grid_search(spark, sizes, target):
    rows = [
        (i, "", str(source)) for source, size in enumerate(sizes) for i in range(size)
    ]
    counts = Counter(
        row["source"]
        for row in collect_records(mix_sources(table(spark, rows), target))
    )
    assert [counts[s] for s in sorted(counts)] == pytest.approx(
        reference_quotas(sizes, target), abs=0.6
    )


def test_samples_each_source_epoch_by_epoch_up_to_quota(spark):
    sources = ["web"] * 3000 + ["books"] * 400 + [None] * 150 + [""] * 100
    rows = [
        (i, generate_prose(i, i % 40) or None, source)
        for i, source in enumerate(sources)
    ]
    docs_df = table(spark, rows, clashing=["block", "epoch", "quota"])
    target = MixTarget(evenness=0.9, max_epochs=3.5, block_tokens=500)
    mix = collect_records(
        mix_sources(docs_df, target).orderBy("progress", "source", "source_offset")
    )
    assert {(row["block"], row["quota"]) for row in mix} == {("block", "quota")}

    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(split_words(text)) + 1
    sizes_df = table(
        spark, list(token_counts.items()), "source string, source_tokens long"
    )
    for source in collect_records(compute_source_weights(sizes_df, target)):
        source_rows = [row for row in mix if row["source"] == source["source"]]
        offsets = np.cumsum(
            [0, *(len(split_words(row["text"])) + 1 for row in source_rows)]
        )
        assert [row["source_offset"] for row in source_rows] == offsets[:-1].tolist()
        assert abs(offsets[-1] - source["quota"]) <= 20
        samples_per_doc = Counter(row["doc_id"] for row in source_rows)
        counts = [
            samples_per_doc[i]
            for i, name in enumerate(sources)
            if name == source["source"]
        ]
        assert max(counts) - min(counts) <= 1
        first_half_tokens = sum(
            row["n_tokens"] for row in source_rows if row["progress"] < 0.5
        )
        assert abs(first_half_tokens - source["quota"] / 2) < 2 * target.block_tokens

    epochs = [
        [r["doc_id"] for r in mix if r["source"] is None and r["epoch"] == n]
        for n in (0, 1)
    ]
    assert epochs[0] != epochs[1] and sorted(epochs[0]) == sorted(epochs[1])
    rerun_df = mix_sources(docs_df.repartition(3), target).orderBy(
        "progress", "source", "source_offset"
    )
    assert collect_records(rerun_df) == mix


def test_single_source_with_edge_cases_is_fully_sampled(spark):
    rows = [
        (1, "twice", "s"),
        (1, "twice", "s"),
        (None, "", "s"),
        (1, generate_prose(0, 100_000), "s"),
    ]
    mix = collect_records(mix_sources(table(spark, rows), MixTarget(budget_share=2)))
    assert Counter((row["doc_id"], row["n_tokens"]) for row in mix) == {
        (1, 2): 4,
        (None, 1): 2,
        (1, 100_001): 2,
    }


def test_sample_mix_matches_mix_sources_without_shuffle(spark, monkeypatch):
    sources = ["web"] * 1500 + ["books"] * 200 + [None] * 60 + [""] * 3
    rows = [
        (i, generate_prose(i, i % 40) or None, source)
        for i, source in enumerate(sources)
    ]
    rows += [*rows[::90], (None, "no id", "books"), (7, "same id", None)]
    docs_df = table(spark, rows, clashing=["block", "end", "row", "source_hash"])
    target = MixTarget(evenness=0.9, max_epochs=3.5, block_tokens=300, seed=5)
    expected = collect_tuples(
        mix_sources(docs_df, target).select(docs_df.columns).toArrow()
    )

    sampled_df = sample_mix(docs_df, target)
    assert (
        sampled_df.columns == docs_df.columns
        and "Exchange hashpartitioning" not in get_executed_plan(sampled_df)
    )
    assert_same_rows(sampled_df, expected)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 3)
    assert_same_rows(sample_mix(docs_df, target), expected)
