"""Test word hashes, shingle sets and SuperMinHash signatures against reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quizmill.llm.superminhash import (
    compute_band_keys,
    intersection_size,
    build_shingle_sets,
    compute_signatures,
)
from quizmill.llm.words import hash_words, splitmix64

texts = st.lists(
    st.text("aAbÉé\0 \t\n\v\f\r\x1c\xa0😀", max_size=40), min_size=1, max_size=6
)


@given(texts)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(sample):
    encoded = [text.encode() for text in sample]
    result = hash_words(encoded)
    words = [word for text in encoded for word in text.lower().split()]
    assert result.counts.tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(words))
        == len(set(result.hashes))
        == len(set(zip(words, result.hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * i + b"b" + b"a" * (999 - i) for i in range(1000)]
    assert len(set(hash_words(words).hashes)) == 1000


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b"]), max_size=12), min_size=2, max_size=4
    )
)
@settings(deadline=None, database=None)
def test_shingle_set_sizes_and_intersections_match_reference(sample):
    expected = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in sample
    ]
    actual = build_shingle_sets([b" ".join(words) for words in sample], 5)
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    assert intersection_size(actual[0], actual[1]) == len(expected[0] & expected[1])


def reference_signature(elements, num_slots):
    """Compute a signature from each element's full permutation, without early stopping."""
    signature = [2**64 - 1] * num_slots
    for element in elements.tolist():
        permutation = list(range(num_slots))
        seeds = [
            (element + (rank + 1) * 0x9E3779B97F4A7C15) % 2**64
            for rank in range(num_slots)
        ]
        for rank, random_bits in enumerate(
            splitmix64(np.array(seeds, np.uint64)).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def test_early_stopping_preserves_signatures():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(0, 2**63, size, np.uint64) for size in (0, 1, 2, 7, 40, 0, 400)
    ]
    assert compute_signatures(sets, 32).tolist() == [
        reference_signature(members, 32) for members in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**63, (2000, 40), np.uint64)
    left = compute_signatures(list(elements[:, :35]), 128)
    right = compute_signatures(list(elements[:, 5:]), 128)
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.75) < 0.003
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 128
    assert (
        (compute_band_keys(left, 32) == compute_band_keys(right, 32)).any(axis=1).all()
    )
