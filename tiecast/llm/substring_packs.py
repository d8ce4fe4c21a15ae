"""Task-level logic for substring deduplication, operating on document packs and shards.

Packs and shards exchange requests and responses as one row per (pack, shard) pair, with packed
arrays as values. Each response is aligned with its request, so neither needs to store positions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tiecast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    sliding_minimum,
    find_true_runs,
)
from tiecast.llm.suffix_sort import SuffixSorter

_LONE, _SHARED, _CROWDED = range(3)
_NO_ID = np.iinfo(np.int64).max
_WINDOW_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowConfig:
    """Window size in bytes (`length`), shard count (`shards`) and hot-key threshold (`crowd`).

    An anchor is a hot key when its usage count exceeds `crowd`.
    """

    length: int
    shards: int
    crowd: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor size: half a window, rounded down to whole 8-byte words (at least one).

        This keeps the number of anchors low while making chance matches rare.
        """
        return 8 * max(self.length // 16, 1)

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to a shard ID (high 32 bits) and a nearly unique key in it (low 32 bits)."""
        return (splitmix64(hashes) % np.uint64(self.shards << 32)).view(np.int64)


class DocumentPack:
    """Concatenated documents, split into segments of consecutive windows that share an anchor.

    A window's anchor is its minimizer (the substring with the smallest hash), so identical windows
    have identical anchors.
    """

    def __init__(self, docs: pa.Table, config: WindowConfig):
        self._docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._layout = config
        self._data, self._offsets = flatten_bytes(self._docs["text"].combine_chunks())
        self._starts, self._n_windows, anchors = self._pieces()
        self._addresses, self._anchor_of = np.unique(
            config.addresses(anchors), return_inverse=True
        )

    def anchor_envelopes(self) -> pa.Table:
        """Build per-shard requests containing the distinct anchors and their usage counts.

        A usage count approximates the amount of text with that anchor, in window lengths.
        """
        usage_counts = np.bincount(
            self._anchor_of, np.ceil(self._n_windows / self._layout.length)
        )
        shards, bounds = _find_runs(self._addresses >> 32)
        return self._envelopes(
            shards,
            keys=to_binary_array(self._addresses.astype(np.uint32), bounds),
            uses=to_binary_array(
                np.minimum(usage_counts, 2**16 - 1).astype(np.uint16), bounds
            ),
        )

    def parcel_envelopes(self, statuses: pa.Table) -> pa.Table:
        """Build per-shard requests of candidate duplicate substrings and their minimum doc IDs."""
        candidates = self._parcels(_decode_responses(statuses))
        data, offsets = flatten_bytes(candidates.sent.strings)
        shards, bounds = _find_runs(candidates.shards)
        return self._envelopes(
            shards,
            text=to_binary_array(data, offsets[bounds]),
            lengths=to_binary_array(np.diff(offsets).astype(np.int32), bounds),
            owners=to_binary_array(candidates.sent.owners, bounds),
        )

    def without_repeats(
        self, statuses: pa.Table, duplicate_flags: pa.Table
    ) -> pa.Table:
        """Return each document's spans covered by duplicate windows, and its remaining bytes."""
        anchor_statuses = _decode_responses(statuses)
        is_candidate = anchor_statuses[self._anchor_of] != _LONE
        is_duplicate = self._parcels(anchor_statuses).repeated_windows(
            _decode_responses(duplicate_flags).view(bool)
        )
        windows = concat_ranges(
            self._starts[is_candidate], self._n_windows[is_candidate]
        )[is_duplicate]
        uncovered = np.ones(len(self._data) + self._layout.length - 1, bool)
        uncovered[windows + self._layout.length - 1] = False
        removed = ~sliding_minimum(uncovered, self._layout.length)
        starts, ends = find_true_runs(removed, self._offsets)
        bounds = np.searchsorted(starts, self._offsets)
        doc_starts = np.repeat(self._offsets[:-1], np.diff(bounds))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = self._offsets - lengths_to_offsets(ends - starts)[bounds]
        return pa.table(
            {
                "doc_id": self._docs["doc_id"],
                "n_bytes": np.diff(self._offsets),
                "spans": to_list_array(spans, bounds),
                "kept": to_binary_array(self._data[~removed], kept_offsets),
            }
        )

    def _pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor hash of each segment."""
        length = self._layout.length
        anchor_bytes = self._layout.anchor_bytes
        limits = np.maximum(self._offsets[1:] - length + 1, self._offsets[:-1])
        n_windows = max(len(self._data) - length + 1, 0)
        is_boundary = np.zeros(len(self._data) + 1, bool)
        is_boundary[self._offsets] = is_boundary[limits] = True
        anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            text = self._data[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1
            ]
            minimizers = sliding_minimum(
                _hash_windows(text, anchor_bytes), length - anchor_bytes + 1
            )
            is_segment_start = is_boundary[batch_start : batch_start + len(minimizers)]
            is_segment_start |= run_start_mask(minimizers)
            anchors.append(minimizers[is_segment_start])
        starts = np.flatnonzero(is_boundary[:n_windows])
        counts = np.diff(starts, append=n_windows)
        in_one_document = starts < limits[self._rows_at(starts)]
        return tuple(
            array[in_one_document]
            for array in (starts, counts, np.concatenate(anchors))
        )

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, side="right") - 1

    def _parcels(self, anchor_statuses: np.ndarray) -> "_Parcels":
        candidate_indices = np.flatnonzero(anchor_statuses[self._anchor_of] != _LONE)
        starts = self._starts[candidate_indices]
        anchors = self._anchor_of[candidate_indices]
        ends = starts + self._n_windows[candidate_indices] + self._layout.length - 1
        text = self._data.tobytes()
        strings = [
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        doc_ids = (
            self._docs["doc_id"].fill_null(_NO_ID).to_numpy()[self._rows_at(starts)]
        )
        segments = _DistinctStrings(
            pa.array(strings, pa.binary()), doc_ids, self._layout.length
        )
        anchors = anchors[segments.examples]
        is_hot = anchor_statuses[anchors] == _CROWDED
        return _Parcels(segments, self._addresses[anchors] >> 32, is_hot, self._layout)

    def _envelopes(self, shards: np.ndarray, **payload: pa.Array) -> pa.Table:
        pack_ids = pa.repeat(self._docs["pack"][0], len(shards))
        return pa.table({"pack": pack_ids, "shard": shards.astype(np.int32), **payload})


def classify_anchors(requests: pa.Table, config: WindowConfig) -> pa.Table:
    """Classify each anchor in a shard as unique, shared or hot across the corpus."""
    keys, offsets = _unpack_binary_column(requests["keys"], np.uint32)
    anchor_indices = np.unique(keys, return_inverse=True)[1]
    usage_counts = np.bincount(
        anchor_indices, _unpack_binary_column(requests["uses"], np.uint16)[0]
    )
    statuses = np.select(
        [usage_counts > config.crowd, usage_counts > 1], [_CROWDED, _SHARED], _LONE
    )
    return _build_responses(
        requests, statuses.astype(np.uint8)[anchor_indices], offsets
    )


def find_duplicate_windows(requests: pa.Table, config: WindowConfig) -> pa.Table:
    """Flag each candidate window in a shard that also occurs in a document with a smaller ID.

    Identical windows are adjacent in the suffix array of the shard's distinct candidate substrings.
    """
    lengths, bounds = _unpack_binary_column(requests["lengths"], np.int32)
    strings = to_binary_array(
        _unpack_binary_column(requests["text"], np.uint8)[0],
        lengths_to_offsets(lengths),
    )
    candidates = _DistinctStrings(
        strings, _unpack_binary_column(requests["owners"], np.int64)[0], config.length
    )
    text, offsets = flatten_bytes(candidates.strings)
    candidate_indices = np.repeat(
        np.arange(len(candidates.owners), dtype=np.int32), np.diff(offsets)
    )
    windows = concat_ranges(offsets[:-1], candidates.n_windows)
    is_duplicate = np.zeros(len(text), bool)
    sorter = SuffixSorter(text, config.length)
    for suffixes in sorter.sorted_buckets(windows):
        matches_next = sorter.share_prefix(suffixes[:-1], suffixes[1:], config.length)
        run_starts = np.flatnonzero(np.append(True, ~matches_next))
        doc_ids = candidates.owners[candidate_indices[suffixes]]
        min_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
        is_duplicate[suffixes] = doc_ids > np.repeat(
            min_doc_ids, np.diff(run_starts, append=len(doc_ids))
        )
    response_offsets = lengths_to_offsets(lengths - config.length + 1)[bounds]
    return _build_responses(
        requests, candidates.repeated_windows(is_duplicate[windows]), response_offsets
    )


class _DistinctStrings:
    """Deduplicated strings in order of first occurrence, each with its minimum doc ID (`owners`)."""

    def __init__(self, strings: pa.Array, owners: np.ndarray, window_length: int):
        encoded = strings.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self.strings = encoded.dictionary
        self.examples = np.flatnonzero(
            run_start_mask(np.maximum.accumulate(self._codes))
        )
        self.n_windows = np.diff(flatten_bytes(self.strings)[1]) - window_length + 1
        self.owners = np.full(len(self.strings), _NO_ID)
        np.minimum.at(self.owners, self._codes, owners)
        self._is_later = owners > self.owners[self._codes]

    def repeated_windows(self, duplicate_flags: np.ndarray) -> np.ndarray:
        """Expand per-window duplicate flags from the distinct strings to all input strings.

        If a string also occurs under a smaller doc ID, all of its windows are duplicates.
        """
        expanded_flags = _take_runs(duplicate_flags, self.n_windows, self._codes)
        return expanded_flags | np.repeat(self._is_later, self.n_windows[self._codes])


class _Parcels:
    """The candidate substrings that a pack sends for its segments, ordered by shard.

    A segment is routed whole to its anchor's shard. If the anchor is a hot key, each window is
    routed by its own hash instead, so that a very common phrase cannot cause shard skew.
    """

    def __init__(
        self,
        segments: _DistinctStrings,
        shards: np.ndarray,
        is_hot: np.ndarray,
        config: WindowConfig,
    ):
        self._pieces = segments
        self._piece_order = np.argsort(is_hot, kind="stable")
        data, offsets = flatten_bytes(segments.strings)
        starts = concat_ranges(offsets[:-1][is_hot], segments.n_windows[is_hot])
        windows = sliding_window_view(np.pad(data, (0, config.length)), config.length)[
            starts
        ]
        window_strings = to_binary_array(
            windows.ravel(), config.length * np.arange(len(starts) + 1)
        )
        hashes = _hash_windows(windows.ravel(), config.length, step=config.length)
        window_doc_ids = np.repeat(segments.owners[is_hot], segments.n_windows[is_hot])
        strings = pa.concat_arrays([segments.strings.filter(~is_hot), window_strings])
        doc_ids = np.concatenate([segments.owners[~is_hot], window_doc_ids])
        shards = np.concatenate([shards[~is_hot], config.addresses(hashes) >> 32])
        self._n_windows = np.concatenate(
            [segments.n_windows[~is_hot], np.ones_like(starts)]
        )
        self._order = np.argsort(shards, kind="stable")
        self.sent = _DistinctStrings(
            strings.take(self._order), doc_ids[self._order], config.length
        )
        self.shards = shards[self._order][self.sent.examples]

    def repeated_windows(self, duplicate_flags: np.ndarray) -> np.ndarray:
        """Map duplicate flags for the sent substrings back to the windows of all segments."""
        duplicate_flags = self.sent.repeated_windows(duplicate_flags)
        permutations = (self._n_windows, self._order), (
            self._pieces.n_windows,
            self._piece_order,
        )
        for n_windows, order in permutations:
            duplicate_flags = _take_runs(
                duplicate_flags, n_windows[order], np.argsort(order)
            )
        return self._pieces.repeated_windows(duplicate_flags)


def _hash_windows(text: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hash the `length`-byte window at every `step`-th position. `length` must be at least 8."""
    hashes = np.zeros((len(text) - length) // step + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8) if len(hashes) else ():
        hashes ^= hashes >> np.uint64(32)
        hashes += np.ndarray(len(hashes), "<u8", text, offset, step)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _take_runs(
    values: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Split `values` into runs of the given `lengths` and concatenate the runs at `indices`."""
    return values[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.append(run_starts, len(sorted_values))


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _build_responses(
    requests: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    routing_keys = requests.select(["pack", "shard"])
    return routing_keys.append_column("answer", to_binary_array(results, offsets))


def _decode_responses(responses: pa.Table) -> np.ndarray:
    return _unpack_binary_column(responses.sort_by("shard")["answer"], np.uint8)[0]
