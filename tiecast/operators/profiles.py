"""Per-node aggregates: adjacency lists, degrees and outgoing traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, explode, expr, sort_array

from tiecast.functions.numeric import sum_aggregates
from tiecast.functions.pairs import explode_endpoints
from tiecast.operators.ordering import PART_SIZE, split_into_parts
from tiecast.schemas import CHANNELS


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions as `node`, `neighbor` and `extra_cols`."""
    return edges.select(
        explode_endpoints("node_{0} AS node, node_{1} AS neighbor"), *extra_cols
    )


def to_directed_activity(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions with the messages, calls and files sent by `node`."""
    traffic_sql = ", ".join(f"{channel}_{{0}} AS {channel}" for channel in CHANNELS)
    return edges.select(
        explode_endpoints("node_{0} AS node, node_{1} AS neighbor, " + traffic_sql),
        *extra_cols,
    )


def aggregate_node_activity(activity: DataFrame) -> DataFrame:
    """Aggregate `to_directed_activity` rows into traffic totals and degree per node.

    Self-loops count twice.
    """
    return activity.groupBy("node").agg(
        *sum_aggregates(CHANNELS), count("*").alias("degree")
    )


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Count the edge endpoints at each node."""
    return symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))


def build_node_profiles(node_groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Add traffic totals and degree to `node_groups`. Fails the job if a node has no edges."""
    has_edges_check = expr(
        "assert_true(degree IS NOT NULL, concat('node ', node, ' has no edges'))"
    )
    totals = aggregate_node_activity(to_directed_activity(edges))
    return node_groups.join(totals, "node", "left").filter(has_edges_check.isNull())


def build_adjacency_lists(arcs: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Collect `symmetrize_edges` rows into ascending `neighbors` arrays, keeping duplicates.

    Lists longer than `part_size` are split into `n_parts` rows, numbered by `part`, to bound the
    row size for high-degree nodes. Use `ordering.concat_parts` to reassemble them.
    """
    return (
        split_into_parts(arcs, "node", ["neighbor"], part_size)
        .groupBy("node", "part", "n_parts")
        .agg(sort_array(collect_list("neighbor")).alias("neighbors"))
    )


def explode_adjacency_lists(adjacency: DataFrame) -> DataFrame:
    """Explode the output of `build_adjacency_lists` into one row per list entry."""
    return adjacency.select("node", explode("neighbors").alias("neighbor"))
