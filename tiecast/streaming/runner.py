"""Parquet streaming source and an exactly-once sink that writes to a store."""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiecast.plans.backfill import DEFAULT_NUM_BATCHES
from tiecast.sources.folders import read_text
from tiecast.sources.parquet_files import read_parquet_table
from tiecast.sources.scratch import new_scratch_path, scratch_scope
from tiecast.sources.store import Commit, Store, Table

# Late records are always processed, so no watermark evicts state. RocksDB keeps it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BATCH_ROWS_PER_PARTITION = 25_000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class Sink:
    """An exactly-once streaming sink. A job restarted on the same store resumes from its checkpoint.

    Each micro-batch is committed under its query ID and batch ID. This makes writes idempotent when
    Spark retries a batch after a restart, even if other jobs have used the store in the meantime.

    Attributes:
        interval: Processing-time trigger interval, such as '1 minute'. If None, the query stops
            after processing all available input.
        partitions: Number of state partitions, fixed when the job first starts. Defaults to the
            session's number of shuffle partitions.
    """

    store: Store
    interval: str | None = None
    partitions: int | None = None

    def upsert(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation into `table`."""
        return self._start(
            stream, table, lambda batch_df, commit: commit.upsert(table, batch_df)
        )

    def apply(
        self,
        stream: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, Commit], None],
    ) -> StreamingQuery:
        """Start a query that updates `table` via `process_batch`, which may reread its batch."""

        def materialize_and_process(batch_df: DataFrame, commit: Commit) -> None:
            # Read the copy with the store's session, as the stream's session has no adaptive execution.
            path = new_scratch_path(self.store.spark, "batch")
            batch_df.write.parquet(path)
            process_batch(
                self.store.spark.read.schema(batch_df.schema).parquet(path), commit
            )

        return self._start(stream, table, materialize_and_process)

    def _start(
        self,
        stream: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, Commit], None],
    ) -> StreamingQuery:
        checkpoint_dir = f"{self.store.root}/_checkpoints/{table.name}"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                read_text(self.store.spark, f"{checkpoint_dir}/metadata")
            )["id"]
            label = f"stream-{query_id}-batch-{batch_id}"
            if self.store.has_batch(label):
                # The batch is already committed, but must still be consumed to update the state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.store.spark), self.store.commit(label) as commit:
                process_batch(batch_df, commit)

        settings = dict(_STATE_SETTINGS)
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _override_settings(stream.sparkSession, settings):
            return (
                stream.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint_dir)
                .foreachBatch(write_batch)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so a streaming query copies them when it starts."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    job: Callable[[DataFrame, Sink], StreamingQuery],
    n_batches: int = DEFAULT_NUM_BATCHES,
) -> Store:
    """Replay a stored table through a streaming job into a new store, in about `n_batches` batches.

    The table's files are streamed directly. If there are too few, they are first split into more
    files in scratch storage.
    """
    source_df = read_parquet_table(spark, path, schema)
    rows_per_batch = max(1, math.ceil(source_df.count() / n_batches))
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(2, math.ceil(rows_per_batch / _BATCH_ROWS_PER_PARTITION)),
    )
    store = Store(spark, new_scratch_path(spark, "store"))
    with scratch_scope(spark):
        if len(source_df.inputFiles()) < max(n_batches, 2):
            path = new_scratch_path(spark, "inbox")
            source_df.write.option("maxRecordsPerFile", rows_per_batch).parquet(path)
        n_files = len(read_parquet_table(spark, path, schema).inputFiles())
        stream = read_stream(
            spark, path, schema, files_per_batch=round(n_files / n_batches)
        )
        job(stream, Sink(store, partitions=partitions)).awaitTermination()
    return store
