"""Deterministic, bounded-size sampling for fitting small models."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

_OVERSAMPLING_FACTOR = 3


def bounded_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect at most `max_rows` distinct rows, sampled by a hash of their values.

    The input is counted and downsampled first. With a plain top-k, every task would send `max_rows`
    rows, so the total would grow with the table.
    """
    fraction = _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    row_hash = xxhash64(*df.columns)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
        .collect()
    )
