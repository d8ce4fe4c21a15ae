"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

Only the suffixes at difference cover positions are ranked in advance. For any two positions, some
common shift of less than one period moves both onto sampled positions. Two suffixes that match for
a full period can therefore be ordered by comparing two sample ranks, however long their common
prefix is. This allows sorting one bucket at a time without materializing the full suffix array.
"""

from collections.abc import Iterator

import numpy as np

from tiecast.llm.arrays import run_start_mask, splitmix64

# Every residue modulo the period is a difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SIZE = 2**17

_WORD_BYTES = 4
_SPLITTER_SAMPLE_SIZE = 64


class SuffixSorter:
    """Sorts the suffixes of zero-padded `text` by at least their first `depth` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        padded = np.concatenate([text, np.zeros(3 * PERIOD + depth, np.uint8)])
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES + 1, ">u4", padded, strides=1
        )
        residues = np.arange(PERIOD)
        self._slots = np.searchsorted(DIFFERENCE_COVER, residues)
        sampled_after_shift = np.isin(
            (residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER
        )
        self._shifts = (sampled_after_shift[:, None] & sampled_after_shift).argmax(
            axis=2
        )
        self._ranks = self._rank_sample(len(text) // PERIOD + 2, depth)

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive buckets of about `bucket_size`."""
        for bucket in self._buckets(positions, bucket_size):
            bucket, is_run_start = self._sort_by_period(bucket)
            self._break_ties(bucket, is_run_start)
            yield bucket

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Check whether each pair of suffixes matches in its first `length` bytes (at least 4)."""
        match_indices = np.arange(len(left))
        for offset in (*range(length - _WORD_BYTES, 0, -_WORD_BYTES), 0):
            words = self._words[offset:]
            match_indices = match_indices[
                words[left[match_indices]] == words[right[match_indices]]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[match_indices] = True
        return is_match

    def _buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Range-partition `positions`, using quantiles of the first word as splitters."""
        first_words = self._words[positions].astype(np.uint32)
        sample = np.sort(first_words[:: max(bucket_size // _SPLITTER_SAMPLE_SIZE, 1)])
        bounds = [
            0,
            *np.unique(sample[_SPLITTER_SAMPLE_SIZE::_SPLITTER_SAMPLE_SIZE]).tolist(),
            2**32,
        ]
        for low, high in zip(bounds, bounds[1:]):
            if len(bucket := positions[(first_words >= low) & (first_words < high)]):
                yield bucket

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort `positions` by their first `PERIOD` bytes and mark the start of each run of ties."""
        is_run_start = np.arange(len(positions)) == 0
        for offset in range(0, PERIOD, _WORD_BYTES):
            tied = _find_tied_positions(is_run_start)
            _refine_ties(
                positions, is_run_start, tied, self._words[positions[tied] + offset]
            )
        return positions, is_run_start

    def _rank_sample(self, n_periods: int, depth: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only visits sampled positions."""
        sample = (PERIOD * np.arange(n_periods)[:, None] + DIFFERENCE_COVER).ravel()
        buckets = map(self._sort_by_period, self._buckets(sample, BUCKET_SIZE))
        order, is_run_start = map(np.concatenate, zip(*buckets))
        order = self._sample_number(order)
        ranks, periods = np.empty(len(order), np.int32), 1
        while True:
            ranks[order] = np.cumsum(is_run_start)
            if periods * PERIOD >= depth or not len(
                tied := _find_tied_positions(is_run_start)
            ):
                return ranks
            _refine_ties(
                order,
                is_run_start,
                tied,
                ranks.take(order[tied] + periods * len(DIFFERENCE_COVER), mode="clip"),
            )
            periods *= 2

    def _sample_number(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._slots[positions % PERIOD]
        )

    def _break_ties(self, positions: np.ndarray, is_run_start: np.ndarray) -> None:
        """Quicksort all runs of ties at once, comparing each suffix with its run's pivot."""
        tied = _find_tied_positions(is_run_start)
        while len(tied):
            starts = np.flatnonzero(is_run_start[tied])
            sizes = np.diff(starts, append=len(tied))
            suffixes = positions[tied]
            pivot_offsets = (
                splitmix64((suffixes[starts] + sizes).view(np.uint64)).view(np.int64)
                % sizes
            )
            pivots = np.repeat(suffixes[starts + pivot_offsets], sizes)
            shifts = self._shifts[suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks = self._ranks[self._sample_number(suffixes + shifts)]
            pivot_ranks = self._ranks[self._sample_number(pivots + shifts)]
            comparisons = _refine_ties(
                positions, is_run_start, tied, np.sign(suffix_ranks - pivot_ranks) + 1
            )
            tied = tied[comparisons != 1]
            tied = tied[_find_tied_positions(is_run_start[tied])]


def _find_tied_positions(is_run_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to runs of two or more elements."""
    return np.flatnonzero(
        ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])
    )


def _refine_ties(
    order: np.ndarray, is_run_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort and split the runs at `tied` in place by 32-bit `keys`, and return the reordered keys."""
    composite_keys = np.cumsum(is_run_start[tied]) << 32 | keys
    sort_indices = np.argsort(composite_keys)
    order[tied] = order[tied[sort_indices]]
    is_run_start[tied] = run_start_mask(composite_keys[sort_indices])
    return keys[sort_indices]
