"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its rows into runs. Evenly spaced samples from every run are sorted, and evenly
spaced samples of those become the range bounds (splitters). Each run is split at these bounds, and
the slices of each range partition (segment) are shuffled to one task and merged. A row's global
rank is its rank within the segment plus the total size of the preceding segments.

Within a task, each row is encoded as a fixed-width byte string that preserves its sort order.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tiecast.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tiecast.session import collect_aggregates
from tiecast.sources.scratch import materialize

_SIGN_BIT = np.uint64(1 << 63)

# Approximate cap on the sample size. Sampling only affects how balanced the segments are.
_MAX_SAMPLES = 2**18
_MIN_SAMPLING_STEP = 32


def exact_ranks(df: DataFrame, run_rows: int = 2**20) -> DataFrame:
    """Add a 1-based `rank`, ascending by all columns, which must be non-null 64-bit integers.

    Duplicate rows get consecutive ranks and are distributed across segments like any other rows.
    A run holds at most about `run_rows` rows, and a segment rarely holds twice that. `df` is scanned
    three times.
    """
    spark = df.sparkSession
    n_rows, n_partitions = collect_aggregates(
        df.select(spark_partition_id().alias("id")),
        n="count(*)",
        ids="ifnull(max(id), 0) + 1",
    )
    n_full_runs = math.ceil(n_rows / run_rows)
    n_segments = max(n_full_runs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_samples = min(n_segments * (n_partitions + n_full_runs), _MAX_SAMPLES)
    step = max(n_rows // n_samples, _MIN_SAMPLING_STEP)
    with_row_id = df.withColumn("_row_no", monotonically_increasing_id())
    range_bounds = compute_range_bounds(with_row_id, run_rows, step, n_segments)
    merged = materialize(
        _range_partition_and_merge(with_row_id, run_rows, range_bounds)
    )
    sizes = np.zeros(len(range_bounds) + 1, np.int64)
    for segment, size in merged.groupBy("_segment").count().collect():
        sizes[segment] = size
    # Small enough to broadcast: one row per segment.
    offsets = pa.table(
        {"_segment": np.arange(len(sizes)), "_n_before": lengths_to_offsets(sizes)[:-1]}
    )
    with_offsets = merged.join(broadcast(spark.createDataFrame(offsets)), "_segment")
    return with_offsets.select(*df.columns, expr("_n_before + _place AS rank"))


def compute_range_bounds(
    df: DataFrame, run_rows: int, step: int, n_segments: int
) -> np.ndarray:
    """Return boundary keys for at most `n_segments` ranges, sampling every `step`-th row per run.

    Each run starts at a hash-derived offset so that similar runs do not all sample the same keys.
    """

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_sorted_runs(batches, run_rows):
            offset = xxhash.xxh3_64_intdigest(run[0]) % step
            yield pa.record_batch({"keys": [run[offset::step].tobytes()]})

    sampled = (
        df.mapInArrow(sample_runs, "keys binary").filter("length(keys) > 0").toArrow()
    )
    data, _ = flatten_bytes(sampled["keys"].combine_chunks())
    samples = np.sort(data.view(f"S{8 * len(df.columns)}"))
    indices = np.unique(np.arange(n_segments) * len(samples) // n_segments)
    return samples[indices[1:]]


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted arrays pairwise into a single sorted array."""
    if len(runs) == 1:
        return runs[0]
    left = merge_runs(runs[: len(runs) // 2])
    right = merge_runs(runs[len(runs) // 2 :])
    return np.insert(left, np.searchsorted(left, right), right)


def _range_partition_and_merge(
    df: DataFrame, run_rows: int, range_bounds: np.ndarray
) -> DataFrame:
    """Add each row's `_segment` and its rank within it (`_place`), dropping the last input column."""
    column_names = df.columns
    key_width = range_bounds.itemsize

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_sorted_runs(batches, run_rows):
            offsets = np.concatenate(
                [[0], np.searchsorted(run, range_bounds), [len(run)]]
            )
            segments = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            slices = to_binary_array(run.view(np.uint8), np.unique(offsets) * key_width)
            yield pa.record_batch({"segment": segments, "keys": slices})

    def merge_segment(slices: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(slices["keys"].combine_chunks())
        keys = merge_runs(
            np.split(data.view(f"S{key_width}"), offsets[1:-1] // key_width)
        )
        columns = (
            (keys.view(">u8").reshape(len(keys), -1) ^ _SIGN_BIT).astype(np.int64).T
        )
        segment = np.full(len(keys), slices["segment"][0].as_py())
        rank_columns = {"_segment": segment, "_place": np.arange(1, len(keys) + 1)}
        return pa.table(dict(zip(column_names[:-1], columns)) | rank_columns)

    schema = ", ".join(
        f"`{name}` long" for name in (*column_names[:-1], "_segment", "_place")
    )
    slices = df.mapInArrow(split_runs, "segment int, keys binary")
    repartitioned = slices.repartitionById(len(range_bounds) + 1, "segment")
    return repartitioned.groupBy("segment").applyInArrow(merge_segment, schema)


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        columns = np.column_stack([column.to_numpy() for column in batch.columns])
        keys = (columns.view(np.uint64) ^ _SIGN_BIT).astype(">u8", order="C")
        buffer.append(keys.view(f"S{8 * batch.num_columns}").ravel())
        n_buffered += batch.num_rows
        if n_buffered >= run_rows:
            yield np.sort(np.concatenate(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.sort(np.concatenate(buffer))
