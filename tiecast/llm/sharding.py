"""Reproducibly shuffle a corpus into shards using a Feistel permutation of its row numbers.

A row's shard and slot are computed from its row number, and vice versa, so the permutation is never
materialized. Uses only DataFrame operations.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tiecast.functions.numeric import integer_divide
from tiecast.operators.ordering import add_global_row_numbers
from tiecast.session import collect_aggregates, eager_shuffle_cleanup
from tiecast.sources import folders

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the integers in [0, `size`) (Black and Rogaway, 2002).

    The Feistel network permutes the smallest near-square grid with at least `size` cells. Results
    that are out of range are fed back through the network until they are in range (cycle walking).
    Fewer than sqrt(`size`) cells are out of range and a walk visits each at most once, so the loop
    is bounded and nearly all rows skip it.
    """

    size: int
    seed: int

    def apply(self, index: Column) -> Column:
        """Map an index to its position in the shuffled order."""
        return self._walk(index, self._forward, list(range(_FEISTEL_ROUNDS)))

    def invert(self, position: Column) -> Column:
        """Map a position in the shuffled order back to its original index."""
        return self._walk(
            position, self._backward, list(reversed(range(_FEISTEL_ROUNDS)))
        )

    @property
    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _forward(self, value: Column, round_no: Column) -> Column:
        height, width = self._grid
        left = integer_divide(value, width)
        right = value % width
        return right * height + pmod(left + self._noise(right, round_no), height)

    def _backward(self, value: Column, round_no: Column) -> Column:
        height, width = self._grid
        right = integer_divide(value, height)
        mixed = value % height
        return pmod(mixed - self._noise(right, round_no), height) * width + right

    def _noise(self, half: Column, round_no: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed).cast("long"), round_no, half), 2
        )

    def _walk(
        self,
        start: Column,
        apply_round: Callable[[Column, Column], Column],
        rounds: list[int],
    ) -> Column:
        n_out_of_range = math.prod(self._grid) - self.size

        def apply_network(value: Column) -> Column:
            return aggregate(lit(rounds), value, apply_round)

        def walk_step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(value: Column) -> Column:
            in_range_value = aggregate(
                array_repeat(value, n_out_of_range), value, walk_step
            )
            return when(value < self.size, value).otherwise(in_range_value)

        return aggregate(lit(rounds), start.cast("long"), apply_round, cycle_walk)


@dataclass(frozen=True)
class ShardLayout:
    """Round-robin sharding of shuffled rows. Slots are contiguous and sizes differ by at most 1."""

    n_rows: int
    n_shards: int
    seed: int

    def __post_init__(self) -> None:
        if self.n_shards < 1:
            raise ValueError(f"n_shards must be at least 1, not {self.n_shards}")

    def place(self, df: DataFrame) -> DataFrame:
        """Add the `shard` and `slot` columns, computed from `row_no`."""
        position = Permutation(self.n_rows, self.seed).apply(col("row_no"))
        return df.withColumn("slot", position).withColumns(
            {
                "shard": expr(f"int(slot % {self.n_shards})"),
                "slot": expr(f"slot div {self.n_shards}"),
            }
        )

    def row_no(self, shard: Column, slot: Column) -> Column:
        """Return the row number at a shard and slot, e.g. to trace a training step to its document."""
        return Permutation(self.n_rows, self.seed).invert(
            slot.cast("long") * self.n_shards + shard
        )


class IndexedCorpus:
    """A corpus that is indexed once and can then be sharded with any seed and shard count.

    Row numbers are ordered by `doc_id` (nulls first), then by row hash, so they do not depend on how
    the input is stored or partitioned. Every row is numbered, including duplicates, and texts are
    passed through unchanged, including nulls. Each text must fit in memory, but sorts can spill to
    disk. Extra columns are dropped unless listed in `carry`, and empty input gives empty output.
    """

    def __init__(self, docs: DataFrame, carry: tuple[str, ...] = ()):
        if {"shard", "slot"} & {name.lower() for name in carry}:
            raise ValueError(
                "`shard` and `slot` are columns of the result and cannot be carried"
            )
        packed = docs.select(
            struct("doc_id", "text", *carry).alias("row"),
            octet_length("text").alias("n_bytes"),
        ).withColumn("row_hash", xxhash64("row", "n_bytes"))
        with eager_shuffle_cleanup(docs.sparkSession):
            numbered = add_global_row_numbers(packed, ["row.doc_id", "row_hash"])
        self._rows = numbered.selectExpr("row", "rank - 1 AS row_no")
        self.n_rows, self._n_bytes = collect_aggregates(
            numbered, n="count(*)", size="ifnull(sum(n_bytes), 0)"
        )

    def shuffled(self, n_shards: int, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `text`, the `carry` columns, `shard` and `slot`, without repartitioning."""
        assigned = ShardLayout(self.n_rows, n_shards, seed).place(self._rows)
        return assigned.select("row.*", "shard", "slot")

    def write_shards(
        self, path: str, n_shards: int, seed: int = 0, passes: int = 2
    ) -> None:
        """Write one directory per shard, with each file holding a sorted, contiguous slot range.

        The target file size is the session's input partition size. Writing in several `passes`
        reduces the peak disk usage of the shuffle. `path` is published once all shards are complete.
        """
        spark = self._rows.sparkSession
        df = self.shuffled(n_shards, seed)
        files_per_shard = (
            self._n_bytes // (n_shards * spark._jconf.filesMaxPartitionBytes()) + 1
        )
        slots_per_file = self.n_rows // (n_shards * files_per_shard) + 1
        shards_per_pass = math.ceil(n_shards / passes)
        with folders.publishing(spark, path) as staging_path, eager_shuffle_cleanup(
            spark
        ):
            # Write an empty file so that an empty corpus still has a readable schema.
            if not self.n_rows:
                df.drop("shard").write.parquet(f"{staging_path}/shard=0")
            for first_shard in range(0, min(n_shards, self.n_rows), shards_per_pass):
                partition_id = expr(
                    f"int((shard - {first_shard}) * {files_per_shard} + slot div {slots_per_file})"
                )
                (
                    df.filter(
                        integer_divide(col("shard"), shards_per_pass)
                        == first_shard // shards_per_pass
                    )
                    .repartitionById(shards_per_pass * files_per_shard, partition_id)
                    .sortWithinPartitions("shard", "slot")
                    .write.parquet(
                        staging_path, "append", partitionBy="shard", compression="zstd"
                    )
                )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_shards`. Filters on `shard` benefit from partition pruning."""
    return spark.read.parquet(path).withColumn("shard", col("shard").cast("int"))
