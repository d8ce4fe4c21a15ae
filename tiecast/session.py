"""Spark session setup and helpers for task sizing, broadcasts and concurrent actions."""

import contextvars
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # High-degree nodes skew join partitions; split them even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and chained jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column makes wide expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 20_000
_ROWS_PER_SORT = 2_000_000
_MAX_WAVES = 128
_MAX_TASKS = 200_000
_NARROW_ROW_BYTES = 100
_MAX_BROADCAST_BYTES = 128 * 2**20
_DEFAULT_BROADCAST_THRESHOLD = 10 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tiecast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Intended for steps that write their result to shared storage and never reuse the shuffle files.
    """
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the queries that run inside the block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily limit partition sizes so each task can sort its share of `n_rows` in memory.

    Spark sizes tasks by compressed bytes, which are very few for narrow rows, and never splits a
    shuffle into more than the configured number of partitions. Settings are left unchanged if the
    rows fit in a single wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(n_rows / (cores * _ROWS_PER_SORT))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    overrides = {
        "spark.sql.shuffle.partitions": str(
            max(shuffle_partitions, min(waves * cores, _MAX_TASKS))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "256k",
    }
    with ExitStack() as stack:
        if n_rows > min(cores, shuffle_partitions) * _ROWS_PER_SORT:
            for name, value in overrides.items():
                stack.enter_context(setting(spark, name, value))
        yield


def collect_aggregates(df: DataFrame, **aggregates: str) -> Row:
    """Compute global SQL aggregates and collect them to the driver for planning later steps."""
    return df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in aggregates.items())
    ).collect()[0]


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the number of tasks for a stage that outputs about `n_rows` rows.

    Adaptive execution sizes a stage by its input bytes, which badly underestimates stages that
    explode arrays. The estimate targets a multiple of the core count, and for the largest stages
    it can be raised through `spark.sql.shuffle.partitions`.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = min(max(1, round(n_rows / (cores * _ROWS_PER_TASK))), _MAX_WAVES)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(waves * cores, _MAX_TASKS),
        min(shuffle_partitions, int(n_rows / _ROWS_PER_TASK)),
    )
    return max(2, min(n_tasks, math.ceil(n_rows / _MIN_ROWS_PER_TASK)))


def broadcast_if_small(df: DataFrame, n_rows: int, array_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if the size estimated from `n_rows` is within the broadcast limit.

    Intended for join inputs with a few numeric columns whose size Spark overestimates, for example
    after a filter. `array_bytes` is the total size of any array columns. The limit is 128 MB,
    unless the session sets a non-default broadcast threshold.
    """
    is_small = fits_broadcast(df.sparkSession, n_rows, array_bytes)
    return df.hint("broadcast") if is_small else df


def fits_broadcast(spark: SparkSession, n_rows: int, array_bytes: int = 0) -> bool:
    """Return whether `broadcast_if_small` would broadcast a table of this size."""
    limit = spark._jconf.autoBroadcastJoinThreshold()
    if limit == _DEFAULT_BROADCAST_THRESHOLD:
        limit = _MAX_BROADCAST_BYTES
    return n_rows * _NARROW_ROW_BYTES + array_bytes <= limit


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
