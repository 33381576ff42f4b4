"""Vectorized 64-bit word hashing for batches of texts, without creating a Python object per word.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. A longer text is processed unsplit.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Each word's hash, first two bytes and last byte, in order, plus the word count per text."""

    hashes: np.ndarray
    openings: np.ndarray
    endings: np.ndarray
    counts: np.ndarray


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to limit the amount of ``text`` in each slice."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // slice_bytes, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def hash_words(texts: Sequence[bytes], fold_case: bool = True) -> HashedWords:
    """Split UTF-8 texts into words and hash each in full, lowercasing ASCII letters by default."""
    joined = b" ".join([b"", *texts, b" " * 8])
    joined = joined.lower() if fold_case else joined
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    # Read each word in 8-byte blocks and hash each block with its distance from the word's end.
    n_blocks = (ends - starts + 7) >> 3
    first_blocks = np.cumsum(n_blocks) - n_blocks
    block_offsets = np.repeat(starts - 8 * first_blocks, n_blocks) + 8 * np.arange(
        n_blocks.sum()
    )
    remaining_bytes = np.repeat(ends, n_blocks) - block_offsets
    blocks = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))[block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    hashes = np.add.reduceat(
        splitmix64(splitmix64(blocks) + remaining_bytes.view(np.uint64)), first_blocks
    )
    return HashedWords(
        hashes, blocks[first_blocks].astype(np.uint16), data[ends - 1], counts
    )
