"""Map words to hash keys for counting and to a fixed-size symbol vocabulary for the language model.

The most frequent words get dedicated symbols. Every other word, seen in training or not, is
represented by its shape, which is derived from its prefix and trailing punctuation.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from quizmill.llm.gru import END_SYMBOL
from quizmill.llm.words import hash_words

# A word's key is a 64-bit hash whose lowest bits encode its shape.
N_SHAPES = 128
END_KEY = 0

_N_PREFIX_SHAPES = N_SHAPES // 4
# Multiplier for 16-bit Fibonacci hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint16(40503)


def _suffix_shape(byte: bytes) -> int:
    class_matches = (
        byte.isalpha() or not byte.isascii(),
        byte in b".!?",
        byte in b",;:",
        True,
    )
    return class_matches.index(True) * _N_PREFIX_SHAPES


_SUFFIX_SHAPE_TABLE = np.array(
    [_suffix_shape(bytes([value])) for value in range(256)], np.uint8
)


def token_keys(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word keys, with ``END_KEY`` after each text, and the number of keys per text."""
    words = hash_words(texts)
    prefix_shapes = (
        words.openings
        * _GOLDEN_RATIO_MULTIPLIER
        // np.uint16(2**16 // _N_PREFIX_SHAPES)
    )
    shapes = prefix_shapes + _SUFFIX_SHAPE_TABLE[words.endings]
    keys = (words.hashes.view(np.int64) & -N_SHAPES) | shapes
    return np.insert(keys, np.cumsum(words.counts), END_KEY), words.counts + 1


class Lexicon:
    """A size-bounded lookup table of corpus word counts that is sent to every task.

    ``keys`` and ``counts`` list the end token first, then the frequent words by descending count.
    ``shape_mass`` is the sum of count + 1 over all corpus words of each shape.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        shape_mass: np.ndarray,
        n_symbols: int,
    ):
        self._bits = len(keys).bit_length() + 1
        # On a hash slot collision, keep the most frequent word and treat the others as rare.
        retained_idx = np.sort(np.unique(self._slots(keys), return_index=True)[1])
        self._keys = keys[retained_idx]
        self._counts = counts[retained_idx]

        n_word_symbols = n_symbols - N_SHAPES
        word_keys = self._keys[:n_word_symbols]
        word_mass = self._counts[:n_word_symbols] + 1
        mass = np.zeros(n_symbols)
        mass[: len(word_mass)] = word_mass
        # Reserve a mass of 1 per shape for out-of-vocabulary words.
        mass[n_word_symbols:] = (
            shape_mass + 1 - np.bincount(word_keys % N_SHAPES, word_mass, N_SHAPES)
        )
        # Assign symbol IDs by descending mass so that members of a class have similar frequencies.
        order = np.append(END_SYMBOL, 1 + np.argsort(-mass[1:], kind="stable"))
        self.symbol_type = np.min_scalar_type(n_symbols - 1)
        symbol_ids = np.argsort(order).astype(self.symbol_type)
        self.mass = np.maximum(mass[order], 1e-6)
        self._shape_symbols = symbol_ids[n_word_symbols:]
        self._symbols = self._shape_symbols[self._keys % N_SHAPES]
        self._symbols[: len(word_keys)] = symbol_ids[: len(word_keys)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) >> np.uint64(64 - self._bits)).view(np.int64)

    @cached_property
    def _entries(self) -> np.ndarray:
        entries = np.zeros(1 << self._bits, np.int32)
        entries[self._slots(self._keys)] = np.arange(len(self._keys))
        return entries

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 unless it is a frequent word."""
        entries = self._entries.take(self._slots(keys)).astype(np.intp)
        is_frequent = self._keys.take(entries) == keys
        shape_symbols = self._shape_symbols.take(keys & (N_SHAPES - 1))
        symbols = np.where(is_frequent, self._symbols.take(entries), shape_symbols)
        return symbols, self._counts.take(entries) * is_frequent
