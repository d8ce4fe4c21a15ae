"""Gap-based sessionization of interactions between node pairs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from tiecast.functions.clock import exceeds, slot_number
from tiecast.functions.numeric import sum_aggregates
from tiecast.functions.pairs import ordered_pair
from tiecast.schemas import PAIR

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    records: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each pair's records into partial sessions by tumbling windows of length `gap`.

    This produces at most one row per pair and window, regardless of the number of records.
    """
    events = records.select(
        *ordered_pair("a", "b"),
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).alias("n_records"),
        expr("bigint(c_ab) + bigint(c_ba) AS messages"),
        expr("a < b AS a_began"),
        expr("a > b AS b_began"),
    )
    by_slot = events.groupBy(*PAIR, slot_number("session_start", gap).alias("slot"))
    return by_slot.agg(*_session_aggregates()).drop("slot")


def filter_mergeable_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return stored sessions ending no more than `gap` before their pair's earliest new session."""
    earliest_starts = new_sessions.groupBy(PAIR).agg(
        F.min("session_start").alias("earliest")
    )
    mergeable = stored_sessions.join(earliest_starts, PAIR).filter(
        ~exceeds("session_end", "earliest", gap)
    )
    return mergeable.drop("earliest")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each pair's partial or complete sessions that overlap or are at most `gap` apart."""
    pair_window = Window.partitionBy(PAIR).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("opens", exceeds(max_previous_end, "session_start", gap))
        .withColumn("session", count_if("opens").over(pair_window))
        .groupBy(*PAIR, "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sum_aggregates(["n_records", "messages"]),
        *(bool_or(flag).alias(flag) for flag in ("a_began", "b_began")),
    ]
