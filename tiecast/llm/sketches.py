"""Shingle sets and their similarity sketches, for a batch of texts inside a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tiecast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from tiecast.llm.words import Words, byte_class, ngram_hashes

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 44
_COLUMN_BATCH_SIZE = 4_096


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, end to end, and their offsets.

    A text with fewer words than a shingle, but some, has its whole sequence as its one shingle.
    """
    words = Words(texts, _WORD_BYTES)
    padded_offsets = lengths_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    firsts = run_start_mask(shingles) | run_start_mask(lengths_to_segment_ids(counts))
    return shingles[firsts], lengths_to_offsets(firsts)[offsets]


def fast_sketches(elements: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """A row of `n_bins` values per set (Dahlgaard, Knudsen and Thorup, 2017).

    In each pass every element is thrown into a hashed bin, and a bin keeps the smallest value of
    the earliest pass. A set stops once all its bins are filled. After `n_bins` passes the bins are
    visited in turn, so that they do fill. Two sets agree in a bin with their Jaccard similarity as
    the probability, and the share of such bins obeys Chernoff bounds.
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    unfilled = np.flatnonzero(sizes)
    for throw, seed in enumerate(
        splitmix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        draws = splitmix64(elements + seed)
        if throw < n_bins:
            bins = (draws >> np.uint64(_VALUE_BITS)).view(np.int64) * n_bins >> (
                64 - _VALUE_BITS
            )
        else:
            bins = throw - n_bins
        values = draws & np.uint64(2**_VALUE_BITS - 1) | np.uint64(throw << _VALUE_BITS)
        rows = np.repeat(unfilled, sizes[unfilled])
        np.minimum.at(sketches.ravel(), rows * n_bins + bins, values)
        still = sketches[unfilled].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(still, sizes[unfilled])]
        unfilled = unfilled[still]
    return sketches


@dataclass(frozen=True)
class Banding:
    """Two sketches are candidates if they agree in all `rows` bins of one of `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss: float = 1e-7, rows: int = 6
    ) -> "Banding":
        """Enough bands that a pair of just that similarity is missed with probability `miss`."""
        if similarity >= 1:
            return cls(1, rows)
        return cls(math.ceil(math.log(miss) / math.log1p(-(similarity**rows))), rows)

    def buckets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per set with the hash of each of its bands."""
        sketches = fast_sketches(elements, offsets, self.bands * self.rows)
        hashes = ngram_hashes(sketches.ravel(), self.rows)[:: self.rows].reshape(
            -1, self.bands
        )
        return splitmix64(hashes + np.arange(self.bands, dtype=np.uint64)).view(
            np.int64
        )


def cluster_similar_sets(
    elements: np.ndarray, offsets: np.ndarray, min_percent: int
) -> np.ndarray:
    """For each of a few hundred sets, the first that a chain of similar sets connects it with."""
    sizes = np.diff(offsets)
    shared = _intersection_sizes(elements, sizes)
    linked = 100 * shared >= min_percent * (sizes[:, None] + sizes - shared)
    firsts = np.arange(len(sizes))
    while True:
        lowest = np.where(linked, firsts, firsts[:, None]).min(axis=1)
        if (lowest == firsts).all():
            return firsts
        firsts = lowest[lowest]


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Off the diagonal, the exact overlaps: products of slices of the sets' incidence matrix."""
    order = np.argsort(elements)
    heads = run_start_mask(elements[order])
    in_several = ~(heads & np.append(heads[1:], True))
    rows = lengths_to_segment_ids(sizes)[order[in_several]]
    columns = np.cumsum(heads[in_several]) - 1
    shared = np.zeros((len(sizes), len(sizes)), np.int64)
    bounds = [
        *np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE)),
        len(columns),
    ]
    for start, end in zip(bounds, bounds[1:]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        shared += (incidence @ incidence.T).astype(np.int64)
    return shared
