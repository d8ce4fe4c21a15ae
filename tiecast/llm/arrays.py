"""Executor-side helpers for ragged arrays, as flat NumPy values with offsets or as Arrow arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `max_bytes` of data in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_cost(sizes, max_bytes):
            yield batch.slice(start, end - start)


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks that cost under `budget`, excluding their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(costs)[:-1] // budget)
    ).tolist()
    return zip(starts, [*starts[1:], len(costs)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log `window_size`) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash, with its published constants."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets, with one value per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(data.itemsize)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets, with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
