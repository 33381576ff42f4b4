"""Signature index blocks: bit-sliced Bloom filters backed by exact term frequencies.

Documents of similar length share a stripe, in which each 64-bit word is a bit slice: one filter
position across 64 documents (Goodwin et al., SIGIR 2017). A term is inserted once for each
frequency tier it reaches, so the slices give an upper bound on term frequency as well as presence.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from quizmill.llm.words import hash_words, splitmix64

# Minimum term frequency of each tier.
TERM_FREQUENCY_TIERS = (1, 2, 3, 5, 9, 17)

N_PROBES = 4
BITS_PER_ENTRY = 12

_STRIPE_SIZE = 64
_HALF_WORD_BITS = np.uint64(32)
_IS_TERM_BYTE = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

BLOCK_SCHEMA = (
    "lengths array<long>, top_counts array<long>, stripe_sizes array<long>, slices binary,"
    " terms array<binary>, holders array<int>, postings binary"
)


class Terms(NamedTuple):
    """The flattened, ordered terms of a batch of texts and the number of terms in each text."""

    terms: pa.Array
    lengths: np.ndarray


def split_terms(texts: Sequence[bytes]) -> Terms:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    joined = b" ".join([b"", *texts, b""]).lower()
    in_term = np.frombuffer(joined.translate(_IS_TERM_BYTE), bool)
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1])
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.frombuffer(joined, np.uint8)[in_term]),
    ]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return Terms(
        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        np.diff(np.searchsorted(boundaries[::2], text_ends), prepend=0),
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each term, used to derive its Bloom filter positions."""
    term_list = pa.ListArray.from_arrays([0, len(terms)], terms)
    return hash_words(pc.binary_join(term_list, pa.scalar(b" ")).to_pylist()).hashes


def compute_probes(hashes: np.ndarray, tier: int) -> np.ndarray:
    """Return the position for each probe and term as a 32-bit fraction of the stripe length."""
    tier_hashes = splitmix64(hashes + np.uint64(tier))
    probe_indices = np.arange(N_PROBES, dtype=np.uint64)[:, None]
    return (
        tier_hashes + probe_indices * (tier_hashes << _HALF_WORD_BITS)
    ) >> _HALF_WORD_BITS


def _slice_indices(
    probes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return offsets + (probes * sizes.astype(np.uint64) >> _HALF_WORD_BITS).view(
        np.int64
    )


def _encode_postings(gaps: np.ndarray, counts: np.ndarray) -> bytes:
    """Encode gaps and counts as one binary value to avoid per-element overhead in Spark.

    Bytes are grouped by significance, so the mostly zero high bytes compress well.
    """
    byte_planes = np.stack([gaps, counts], axis=1).astype("<u4").view(np.uint8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decode_postings(encoded: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u4").T


def build_block(doc_ids: pa.Array, texts: Sequence[bytes]) -> pa.RecordBatch | None:
    """Index the texts as a single row containing doc_ids and the ``BLOCK_SCHEMA`` columns.

    Texts without terms are skipped. Return None if no text has any terms.
    """
    terms, lengths = split_terms(texts)
    if not len(terms):
        return None
    doc_order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    n_docs = len(doc_order)
    doc_ranks = np.zeros(len(texts), np.int64)
    doc_ranks[doc_order] = np.arange(n_docs)
    encoded = terms.dictionary_encode()
    posting_keys = encoded.indices.to_numpy().astype(np.int64) * n_docs + np.repeat(
        doc_ranks, lengths
    )
    posting_keys, counts = np.unique(posting_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(posting_keys, n_docs)
    max_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_counts, doc_indices, counts)

    entries_per_stripe = np.bincount(
        doc_indices // _STRIPE_SIZE,
        np.searchsorted(TERM_FREQUENCY_TIERS, counts, side="right"),
    )
    docs_per_stripe = np.bincount(np.arange(n_docs) // _STRIPE_SIZE)
    sizes = np.ceil(BITS_PER_ENTRY * entries_per_stripe / docs_per_stripe).astype(
        np.int64
    )
    offsets = np.cumsum(sizes) - sizes
    slices = np.zeros(sizes.sum(), "<u8")
    hashes = hash_terms(encoded.dictionary)
    for tier, min_count in enumerate(TERM_FREQUENCY_TIERS):
        reaches_tier = counts >= min_count
        stripes, bit_positions = np.divmod(doc_indices[reaches_tier], _STRIPE_SIZE)
        bitmasks = np.uint64(1) << bit_positions.view(np.uint64)
        for probes in compute_probes(hashes[term_ids[reaches_tier]], tier):
            slice_indices = _slice_indices(probes, offsets[stripes], sizes[stripes])
            np.bitwise_or.at(slices, slice_indices, bitmasks)

    def to_list_array(values, dtype=None) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], pa.array(values, dtype))

    return pa.record_batch(
        {
            "doc_ids": to_list_array(doc_ids.take(doc_order)),
            "lengths": to_list_array(lengths[doc_order]),
            "top_counts": to_list_array(max_counts),
            "stripe_sizes": to_list_array(sizes),
            "slices": [slices.tobytes()],
            "terms": to_list_array(encoded.dictionary),
            "holders": to_list_array(np.bincount(term_ids), pa.int32()),
            "postings": [_encode_postings(np.diff(posting_keys, prepend=0), counts)],
        }
    )


class Block:
    """An index block decoded for searching. Documents are addressed by their index in the block."""

    def __init__(self, blocks: pa.RecordBatch, row_idx: int):
        def read_array(name: str) -> np.ndarray:
            return blocks[name][row_idx].values.to_numpy()

        self.doc_ids = blocks["doc_ids"][row_idx].values
        self._terms = blocks["terms"][row_idx].values
        self.lengths = read_array("lengths")
        # Per tier and document, the maximum frequency of a term that does not reach the next tier.
        next_tiers = np.append(TERM_FREQUENCY_TIERS[1:], np.iinfo(np.int64).max)[
            :, None
        ]
        self.count_limits = np.minimum(next_tiers - 1, read_array("top_counts"))
        self._sizes = read_array("stripe_sizes")
        self._slices = np.frombuffer(blocks["slices"][row_idx].as_py(), "<u8")
        gaps, self._counts = _decode_postings(blocks["postings"][row_idx].as_py())
        self._cells = np.cumsum(gaps, dtype=np.int64)

    def bitmaps(self, probes: np.ndarray) -> np.ndarray:
        """Return a bitmap of candidate documents for each tier and term.

        ``probes`` holds the output of :func:`compute_probes` for every tier.
        """
        offsets = np.cumsum(self._sizes) - self._sizes
        candidates = np.full((probes.shape[-1], len(offsets)), 2**64 - 1, "<u8")
        tier_bitmaps = []
        for tier_probes in probes:
            for probe in tier_probes:
                slice_indices = _slice_indices(probe[:, None], offsets, self._sizes)
                candidates = candidates & self._slices.take(slice_indices)
            tier_bitmaps.append(candidates)
        return np.stack(tier_bitmaps).view(np.uint8)

    def codes(self, terms: pa.Array) -> np.ndarray:
        """Return the block-local ID of each term, or -1 if the term is not in the block."""
        query_indices = pc.index_in(self._terms, terms).fill_null(len(terms)).to_numpy()
        term_ids = np.full(len(terms) + 1, -1)
        term_ids[query_indices] = np.arange(len(query_indices))
        return term_ids[:-1]

    def counts(self, term_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the exact frequency of each given term (rows) in each given document (columns)."""
        keys = term_ids[:, None] * len(self.lengths) + doc_indices
        positions = np.searchsorted(self._cells, keys).clip(max=len(self._cells) - 1)
        return np.where(
            self._cells[positions] == keys, self._counts[positions], 0
        ).astype(np.int64)
