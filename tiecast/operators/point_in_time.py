"""Point-in-time features for new links, computed from earlier events only to prevent leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_micros, unix_micros

from tiecast.functions.indices import adamic_adar_term
from tiecast.functions.numeric import sum_aggregates
from tiecast.operators.closeness import orient_by_degree
from tiecast.operators.graph import Graph
from tiecast.operators.ordering import add_running_totals
from tiecast.operators.profiles import to_directed_activity, symmetrize_edges
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize

# Sentinel timestamp, in microseconds, assigned to all base-period edges.
_MIN_EVENT_TIME = -(2**63)


def compute_point_in_time_features(
    base_edges: DataFrame, feed_edges: DataFrame
) -> DataFrame:
    """Compute degrees, messages sent and common neighbors for pairs that appear only in the feed.

    Features use the base period and records with an `event_time` strictly before the pair's first
    event. `answered` is true if any single record has messages in both directions. Self-loops are
    ignored.
    """
    base = base_edges.withColumn("time", lit(_MIN_EVENT_TIME))
    feed = feed_edges.withColumn("time", unix_micros("event_time")).select(base.columns)
    edges = base.union(feed).filter("node_a <> node_b")
    edges = materialize(
        edges.withColumn("answered", expr("least(messages_a, messages_b) >= 1"))
    )
    links = materialize(
        edges.groupBy(PAIR).agg(
            F.min("time").alias("time"), F.max("answered").alias("answered")
        )
    )
    arcs = symmetrize_edges(links, "time")
    new_links = links.filter(col("time") > _MIN_EVENT_TIME)
    common_neighbors = materialize(
        _find_prior_common_neighbors(Graph.from_links(links), arcs, new_links)
    )
    node_stats = materialize(_compute_prior_node_stats(arcs, edges, common_neighbors))
    similarity_features = (
        common_neighbors.join(node_stats, ["node", "time"])
        .groupBy(PAIR)
        .agg(
            count("*").alias("common_neighbors"),
            F.sum(adamic_adar_term("degree")).alias("adamic_adar"),
        )
    )
    features = new_links.join(similarity_features, PAIR, "left").fillna(0)
    for side in "ab":
        endpoint_stats = node_stats.toDF(
            f"node_{side}", "time", f"degree_{side}", f"total_messages_{side}"
        )
        features = features.join(endpoint_stats, [f"node_{side}", "time"])
    return features.select(
        *PAIR,
        timestamp_micros("time").alias("first_event_time"),
        *(f"{name}_{side}" for name in ("degree", "total_messages") for side in "ab"),
        "common_neighbors",
        "adamic_adar",
        "answered",
    )


def _find_prior_common_neighbors(
    graph: Graph, arcs: DataFrame, new_links: DataFrame
) -> DataFrame:
    """Return one row per new link and common neighbor (`node`) that predates the link."""
    return (
        orient_by_degree(graph, new_links)
        .join(arcs.toDF("near", "node", "near_since"), "near")
        .join(arcs.toDF("far", "node", "far_since"), ["far", "node"])
        .filter("near_since < time AND far_since < time")
        .select(*PAIR, "node", "time")
    )


def _compute_prior_node_stats(
    arcs: DataFrame, edges: DataFrame, lookup_times: DataFrame
) -> DataFrame:
    """Compute each node's `degree` and `messages` just before its new links and lookup times."""
    deltas = (
        arcs.selectExpr("node", "time", "1 AS links", "0 AS sent", "1 AS asked")
        .union(
            to_directed_activity(edges, "time").selectExpr(
                "node", "time", "0", "messages", "0"
            )
        )
        .union(lookup_times.selectExpr("node", "time", "0", "0", "1"))
        .groupBy("node", "time")
        .agg(*sum_aggregates(["links", "sent", "asked"]))
    )
    return (
        add_running_totals(
            deltas, ["node"], ["time"], degree=col("links"), messages=col("sent")
        )
        .filter("asked > 0")
        .selectExpr(
            "node", "time", "degree - links AS degree", "messages - sent AS messages"
        )
    )
