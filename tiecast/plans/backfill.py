"""Splitting historical data into arrival-ordered batches for backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tiecast.schemas import TIMESTAMP

DEFAULT_NUM_BATCHES = 3


def split_by_arrival(
    history: DataFrame, arrival_col: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split `history` into consecutive, equal-width ranges of `arrival_col`.

    The column must be a non-null timestamp or integer.
    """
    column = col(arrival_col)
    is_timestamp = history.schema[arrival_col].dataType == TIMESTAMP
    numeric_col, to_bound = (
        (unix_micros(column), timestamp_micros) if is_timestamp else (column, lit)
    )
    min_value, max_value = history.agg(F.min(numeric_col), F.max(numeric_col)).first()
    if min_value is None:
        return [history]
    width = (max_value - min_value) // n_batches + 1
    ranges = (
        (start, min(start + width - 1, max_value))
        for start in range(min_value, max_value + 1, width)
    )
    return [
        history.filter(column.between(to_bound(lit(lo)), to_bound(lit(hi))))
        for lo, hi in ranges
    ]
