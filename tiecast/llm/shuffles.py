"""Helpers for avoiding data skew in shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tiecast.operators.ordering import Order, top_k

_NUM_SALT_BUCKETS = 64


def partial_top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows per key and salt (`heat`, the input partition id modulo 64).

    The result includes each key's overall top `k` rows. A final aggregation then has to merge at
    most 64 * `k` rows per key, regardless of how many tasks hold rows for that key.
    """
    salted = df.withColumn("heat", spark_partition_id() % _NUM_SALT_BUCKETS)
    return top_k(salted, [*keys, "heat"], order, k).drop("rank")
