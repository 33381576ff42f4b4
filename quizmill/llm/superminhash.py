"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from quizmill.llm.words import hash_words, positions_within_groups, splitmix64

# The SplitMix64 increment, used to generate a pseudorandom sequence seeded by each shingle.
_HASH_INCREMENT = 0x9E3779B97F4A7C15
_HALF_WORD_BITS = np.uint64(32)


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = hash_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(
        words.hashes, np.repeat(np.cumsum(words.counts), shingle_size - 1), 0
    )
    padded_lengths = words.counts + shingle_size - 1
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    starts = np.repeat(
        np.cumsum(padded_lengths) - padded_lengths, counts
    ) + positions_within_groups(counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix64(shingles + padded[starts + offset])
    return [
        _deduplicate_sorted(shingles[start:stop])
        for start, stop in pairwise([0, *np.cumsum(counts)])
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that two sets have in common."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_slots: int
) -> np.ndarray:
    """Return a SuperMinHash signature of ``num_slots`` values for each set.

    Two signatures match in a given slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots, one Fisher-Yates step per rank, and gives the slot at rank j
    the candidate value j plus a random fraction. An element uses each rank only once, so it is
    unlikely to be the minimum in many slots, which reduces variance. A set exits early once all its
    slots are filled, because later ranks cannot give smaller values; large sets exit after rank 0.
    """
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(shingle_sets), num_slots), unset, np.uint64)
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )

    def sample_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = splitmix64(
            elements + np.uint64((rank + 1) * _HASH_INCREMENT % 2**64)
        )
        swap_indices = (
            (random_bits >> _HALF_WORD_BITS) * np.uint64(num_slots - rank)
            >> _HALF_WORD_BITS
        ).view(np.int64) + rank
        return swap_indices, (random_bits & np.uint64(2**32 - 1)) | np.uint64(
            rank << 32
        )

    def update_signatures(slot_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(
            signatures.reshape(-1), set_indices * num_slots + slot_indices, values
        )
        return (signatures == unset).any(axis=1)[set_indices]

    swap_indices, values = sample_candidates(0)
    is_active = update_signatures(swap_indices, values)
    rows = np.arange(np.count_nonzero(is_active))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), (len(rows), 1)
    )
    permutations[rows, swap_indices[is_active]] = 0
    for rank in range(1, num_slots):
        elements, set_indices = elements[is_active], set_indices[is_active]
        if not len(elements):
            break
        swap_indices, values = sample_candidates(rank)
        is_active = update_signatures(permutations[rows, swap_indices], values)
        permutations[rows, swap_indices] = permutations[rows, rank]
        rows = rows[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key per signature and band, seeded separately per band."""
    keys = np.arange(num_bands, dtype=np.uint64) << np.uint64(48)
    for values in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = splitmix64(keys + values)
    return keys.view(np.int64)
