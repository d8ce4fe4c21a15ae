"""Fixed-size table summaries that tasks can use for lookups before a shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get

from tiecast.llm.arrays import split_batches
from tiecast.sources.scratch import materialize

_BLOOM_BITS_PER_KEY = 64
_MIN_BLOOM_BITS = 2**20
_MAX_BLOOM_BITS = 2**27


def count_by_slot(
    df: DataFrame, column: str, slot_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count how often `slot_fn` returns each of `size` slots over a string or binary column.

    Counts are pre-aggregated per task, so a slot shared by all rows does not become a hot key.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in split_batches(batches, column):
            counts += np.bincount(slot_fn(chunk[column]), minlength=size)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.select(column).mapInArrow(
        count_partition, "slot long, count long"
    )
    slots, counts = partial_counts.groupBy("slot").sum("count").toArrow().columns
    totals = np.zeros(size, np.int64)
    totals[slots.to_numpy()] = counts.to_numpy()
    return totals


def build_dense_array(entries: DataFrame, size: int) -> DataFrame:
    """Return one row with an array of `size` integers: the bitwise OR of `value` for each `slot`.

    Slots missing from `entries` are 0. The array size is independent of the number of entries.
    """
    zeros = entries.sparkSession.range(size).selectExpr("id AS slot", "0 AS value")
    slot_values = (
        zeros.unionByName(entries).groupBy("slot").agg(bit_or("value").alias("value"))
    )
    sorted_packed = (
        "sort_array(collect_list(shiftleft(slot, 32) | (value & 4294967295)))"
    )
    unpack_value = "cell -> int(shiftright(shiftleft(cell, 32), 32))"
    return slot_values.selectExpr(
        f"transform({sorted_packed}, {unpack_value}) AS cells"
    )


class BloomFilter:
    """A Bloom filter of at most 16 MB over the 64-bit hashes that the SQL `key` computes for `df`.

    False positives are possible but false negatives are not. It only prefilters the input of an
    exact join, so an undersized filter costs time but never changes the result. `df` is scanned
    twice.
    """

    def __init__(self, df: DataFrame, key: str):
        target_bits = 1 << (df.count() * _BLOOM_BITS_PER_KEY).bit_length()
        n_slots = min(max(target_bits, _MIN_BLOOM_BITS), _MAX_BLOOM_BITS) // 32
        self._slot = expr(f"int(shiftright({key}, 5) & {n_slots - 1})")
        self._bit = expr(f"shiftleft(1, int({key} & 31))")
        entries = df.select(self._slot.alias("slot"), self._bit.alias("value"))
        self._cells = materialize(build_dense_array(entries, n_slots))

    def passes(self) -> Column:
        """Return a predicate that is true if a row's `key` might be in the filter."""
        return get(self._cells.scalar(), self._slot).bitwiseAND(self._bit) != 0

    def collect(self) -> np.ndarray:
        """Collect the bitset to the driver, for use with `bloom_might_contain`."""
        return self._cells.toArrow()["cells"][0].values.to_numpy()


def bloom_might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test an array of hashes inside a task; the NumPy equivalent of `BloomFilter.passes`."""
    return (bitset[(keys >> 5) & (len(bitset) - 1)] >> (keys & 31) & 1).astype(bool)
