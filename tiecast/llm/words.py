"""Tokenize batches of texts and hash their words and word n-grams into flat 64-bit arrays."""

import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tiecast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64,
    find_true_runs,
)

_NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Matches ASCII digits, lowercase ASCII letters (input is lowercased first) and all non-ASCII bytes.
ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words:
    """A batch of texts tokenized into maximal runs of `word_bytes`, with A-Z lowercased.

    `strings` and `hashes` hold the words of all texts in order. The words of text `i` are the slice
    from `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
        word_mask = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        starts, ends = find_true_runs(word_mask, text_offsets)
        self.strings = to_binary_array(
            data[word_mask], lengths_to_offsets(ends - starts)
        )
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.strings, xxhash.xxh3_64_intdigest)


def hash_strings(strings: pa.Array, hash_fn: Callable[[bytes], int]) -> np.ndarray:
    """Return an unsigned hash of each string, calling `hash_fn` once per distinct value."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_fn, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` word hashes, indexed by its start position."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:n_ngrams].copy()
    for offset in range(1, length):
        ngrams *= _NGRAM_MULTIPLIER
        ngrams += hashes[offset : offset + n_ngrams]
    return splitmix64(ngrams)
