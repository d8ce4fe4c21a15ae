"""Clean raw rows into canonical integer edges and report data quality issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from tiecast.defaults import NUM_GROUPS
from tiecast.functions import validity
from tiecast.functions.numeric import alias_columns, sum_aggregates
from tiecast.functions.pairs import ordered_pair
from tiecast.schemas import CHANNELS, COUNTERS, EDGE_COUNTERS, INTERACTIONS, PAIR


def filter_valid_rows(
    interactions: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Return rows with no nulls and in-range groups and counters. Keeps duplicates and self-loops."""
    return interactions.filter(validity.is_valid_row(num_groups))


def get_valid_records(feed: DataFrame) -> DataFrame:
    """Return the valid feed records, deduplicated. Records that share an id are exact duplicates."""
    return deduplicate_records(feed.filter(validity.is_valid_record()))


def get_invalid_records(feed: DataFrame) -> DataFrame:
    """Return the records that fail validation, with the rejection `reason`."""
    return feed.withColumn("reason", validity.record_error_reason()).filter(
        "reason <> 'ok'"
    )


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Drop redelivered records by `record_id`. Works on batch and streaming DataFrames."""
    return feed.dropDuplicates(["record_id"])


def canonicalize_edges(
    df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert valid rows to edges with the smaller id first and counters truncated toward zero.

    Groups and counters are swapped along with the ids. `passthrough_cols` are kept unchanged.
    """
    source_cols = {"node": ("a", "b"), "group": ("x_a", "x_b")}
    source_cols |= {
        channel: (f"{code}_ab", f"{code}_ba") for channel, code in CHANNELS.items()
    }
    select_exprs = []
    for name, (col_a, col_b) in source_cols.items():
        select_exprs.append(f"bigint(if(a <= b, {col_a}, {col_b})) AS {name}_a")
        select_exprs.append(f"bigint(if(a <= b, {col_b}, {col_a})) AS {name}_b")
    return df.selectExpr(*passthrough_cols, *select_exprs)


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and merge parallel edges, summing their traffic counters."""
    return (
        edges.filter("node_a <> node_b")
        .groupBy(PAIR)
        .agg(count("*").alias("n_rows"), *sum_aggregates(EDGE_COUNTERS))
    )


def distinct_nodes(df: DataFrame) -> DataFrame:
    """Return the distinct non-null node ids in columns `a` and `b`."""
    return df.selectExpr("explode(array(a, b)) AS node").dropna().distinct()


def distinct_links(df: DataFrame) -> DataFrame:
    """Return the distinct unordered node pairs, excluding self-loops and ignoring other columns."""
    return (
        df.filter(validity.has_distinct_endpoints())
        .select(ordered_pair("a", "b"))
        .distinct()
    )


def reciprocal_links(feed: DataFrame) -> DataFrame:
    """Return the pairs that exchanged messages in both directions within one record."""
    return distinct_links(feed.filter(validity.is_reciprocated()))


def validation_report(
    interactions: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Compute the count and share of rows that match each data quality rule, in a single scan."""
    is_valid = col("valid")
    n_copies = col("copies")
    rules = validity.row_error_conditions(num_groups) | {
        "invalid": ~is_valid,
        "fractional": is_valid
        & expr(" OR ".join(f"{name} <> rint({name})" for name in COUNTERS)),
        "silent": is_valid & expr(" AND ".join(f"{name} = 0" for name in COUNTERS)),
        "loop": is_valid & expr("a = b"),
    }
    counts = {
        rule: F.sum(when(condition, n_copies)) for rule, condition in rules.items()
    }
    counts["repeated_row"] = F.sum(when(is_valid, n_copies - 1))
    counts["repeated_pair"] = F.sum(when(is_valid, n_copies)) - 1
    return (
        interactions.groupBy(INTERACTIONS.names)
        .agg(count("*").alias("copies"))
        .withColumn("valid", validity.is_valid_row(num_groups))
        .groupBy(ordered_pair("a", "b"))
        .agg(*sum_aggregates(["copies"]), *alias_columns(counts))
        .agg(*sum_aggregates(["copies", *counts]))
        .fillna(0)
        .unpivot("copies", list(counts), "rule", "n_rows")
        .select("rule", "n_rows", try_divide("n_rows", "copies").alias("share"))
    )
