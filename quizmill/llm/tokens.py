"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once per batch."""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quizmill.llm.words import positions_within_groups, split_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_FRAGMENTS_PER_CALL = 128

# Flags that make special token matching depend on the surrounding text.
_SPECIAL_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip")


def _make_byte_classifier(
    predicate: Callable[[bytes], bool],
) -> Callable[[bytes], np.ndarray]:
    lookup_table = bytes(predicate(bytes([value])) for value in range(256))
    return lambda data: np.frombuffer(data.translate(lookup_table), bool)


_is_space = _make_byte_classifier(bytes.isspace)
_is_alphanumeric = _make_byte_classifier(bytes.isalnum)
_is_other_ascii = _make_byte_classifier(
    lambda byte: byte.isascii() and not byte.isalnum()
)
# In UTF-8, all Unicode whitespace starts with a control byte, a space or one of these four bytes.
_is_definitely_non_space = _make_byte_classifier(
    lambda byte: byte > b" " and byte not in b"\xc2\xe1\xe2\xe3"
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, to be shipped with tasks so executors need no local file.

    Defaults to the byte-level BPE tokenizer in ``TOKENIZER_DIR``.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return tokenizer_path.read_text(encoding="utf-8")


class Encoder:
    """Batch encoder that matches the tokenizer's ids for full texts, without adding special tokens.

    A byte-level BPE pre-tokenizes text with a fixed regex and never merges across the resulting
    boundaries. Texts can therefore be split at guaranteed boundaries, and each distinct fragment
    encoded once. This also applies to the text between special tokens. Other tokenizers fall back
    to encoding full texts.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self._by_fragment = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[flag] for token in added_tokens for flag in _SPECIAL_TOKEN_FLAGS
            )
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text in a binary array of valid UTF-8."""
        if not (self._by_fragment and len(texts)):
            yield from (self._encode_whole(text.as_py()) for text in texts)
            return
        for text, ids in zip(
            map(pa.BinaryScalar.as_py, texts), self._encode_by_fragment(texts)
        ):
            has_special_token = any(token in text for token in self._special)
            yield self._encode_around_special(text) if has_special_token else ids

    def _encode_around_special(self, text: bytes) -> np.ndarray:
        longest_first = sorted(self._special, key=len, reverse=True)
        parts = re.split(b"(%s)" % b"|".join(map(re.escape, longest_first)), text)
        encoded_parts = list(
            self._encode_by_fragment(pa.array(parts[::2], pa.binary()))
        )
        insert_positions = np.cumsum([len(ids) for ids in encoded_parts[:-1]])
        return np.insert(
            np.concatenate(encoded_parts),
            insert_positions,
            [self._special[token] for token in parts[1::2]],
        )

    def _encode_whole(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _encode_by_fragment(self, texts: pa.Array) -> Iterator[np.ndarray]:
        slices = split_text_batches([pa.record_batch({"text": texts})])
        fragments, counts_by_slice = zip(
            *(_split_into_fragments(batch["text"].to_pylist()) for batch in slices)
        )
        dict_encoded = pa.chunked_array(fragments).dictionary_encode().combine_chunks()
        del fragments
        ids, id_offsets = self._encode_distinct(dict_encoded.dictionary)
        slice_ends = np.cumsum(
            [fragment_counts.sum() for fragment_counts in counts_by_slice]
        )
        for fragment_counts, codes in zip(
            counts_by_slice, np.split(dict_encoded.indices.to_numpy(), slice_ends)
        ):
            starts = id_offsets[codes]
            token_counts = id_offsets[codes + 1] - starts
            text_ends = np.append(0, np.cumsum(token_counts))[
                np.cumsum(fragment_counts)
            ]
            ordered_ids = ids[
                np.repeat(starts, token_counts) + positions_within_groups(token_counts)
            ]
            yield from np.split(ordered_ids, text_ends[:-1])

    def _encode_distinct(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all fragments and the offsets that delimit them."""
        if not len(fragments):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        _, offsets, data = fragments.buffers()
        offsets, data = (
            np.frombuffer(offsets, np.int32, len(fragments) + 1),
            data.to_pybytes(),
        )
        # A fragment that starts a word never merges with the preceding text, so the two can be
        # encoded in the same tokenizer call.
        starts_call = ~_find_word_starts(data)[offsets[:-1]] | (np.diff(offsets) == 1)
        starts_call[::_FRAGMENTS_PER_CALL] = True
        call_ranges = pairwise([*offsets[:-1][starts_call], offsets[-1]])
        ids = np.concatenate(
            [self._encode_whole(data[start:stop]) for start, stop in call_ranges]
        )
        # Tokens cover the input byte for byte, so cumulative token lengths locate fragment ends.
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )


def _find_word_starts(data: bytes) -> np.ndarray:
    """Return a mask over all offsets, end included, marking the whitespace byte before a word."""
    padded = data + b"\0\0"
    return _is_space(padded)[:-1] & _is_definitely_non_space(padded)[1:]


def _split_into_fragments(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized fragments and return them with the count per text.

    Splits occur at word starts and where an ASCII letter or digit is followed by other ASCII.
    """
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = _find_word_starts(data)
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= _is_alphanumeric(data)[:-1] & _is_other_ascii(data)[1:]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return fragments, np.diff(np.searchsorted(offsets, text_offsets))
