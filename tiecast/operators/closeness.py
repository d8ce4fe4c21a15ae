"""Find the common neighbours of given pairs, at a cost proportional to each pair's lower degree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, expr, lit, when, xxhash64

from tiecast.functions import indices
from tiecast.functions.numeric import alias_columns
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.graph import Graph
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize


def orient_by_degree(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add `near` (the lower-degree endpoint) and `far`, dropping pairs with an isolated endpoint."""
    return graph.with_pair_degrees(pairs).selectExpr(
        *pairs.columns,
        "if(degree_a <= degree_b, node_a, node_b) AS near",
        "if(degree_a <= degree_b, node_b, node_a) AS far",
    )


def join_common_neighbors(
    graph: Graph, pairs: DataFrame, arcs: DataFrame | None = None
) -> DataFrame:
    """Return each row of `pairs` once for every `hub` linked to both `node_a` and `node_b`.

    Only the lower-degree endpoint's neighbours are expanded; the other endpoint is checked with a
    semi join, so querying a high-degree node is cheap. `arcs` restricts the search to a subset of
    `graph.arcs`.
    """
    arcs = graph.arcs if arcs is None else arcs
    return (
        orient_by_degree(graph, pairs)
        .join(arcs.selectExpr("node AS near", "neighbor AS hub"), "near")
        .join(
            arcs.selectExpr("node AS far", "neighbor AS hub"),
            ["far", "hub"],
            "left_semi",
        )
        .select(*pairs.columns, "hub")
    )


def common_neighbor_scores(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Compute `common_neighbors` and `adamic_adar` for the pairs that have a common neighbour.

    `pairs` must not contain duplicates.
    """
    shared_hubs = graph.with_degree(
        join_common_neighbors(graph, pairs), "hub", "hub_degree"
    )
    return shared_hubs.groupBy(PAIR).agg(
        count("*").alias("common_neighbors"),
        F.sum(indices.adamic_adar_term("hub_degree")).alias("adamic_adar"),
    )


def with_common_neighbors(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add a `common_neighbors` count, defaulting to 0. `pairs` must not contain duplicate pairs."""
    shared_hubs = join_common_neighbors(graph, pairs.select(PAIR))
    counts = shared_hubs.groupBy(PAIR).agg(count("*").alias("common_neighbors"))
    return pairs.join(counts, PAIR, "left").fillna(0, "common_neighbors")


def group_by_neighbor_set(arcs: DataFrame) -> DataFrame:
    """Map each `node` to its `twin`, the smallest node id with the same neighbour set.

    `arcs` must not contain duplicates. Sets are compared by size and a 128-bit hash to avoid
    collecting adjacency lists.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "neighbor")) for seed in range(2))
    fingerprints = materialize(
        arcs.groupBy("node").agg(array(count("*"), *hashes).alias("set"))
    )
    representatives = materialize(
        fingerprints.groupBy("set").agg(F.min("node").alias("twin"))
    )
    return materialize(fingerprints.join(representatives, "set").drop("set"))


def score_pair_requests(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the `status` and four similarity indices of each requested (`node`, `peer`) pair."""
    requested_pairs = requests.select(
        "request_id",
        expr("(node <> peer) IS TRUE AS valid"),
        *ordered_pair("node", "peer"),
    )
    scores = common_neighbor_scores(
        graph, requested_pairs.filter("valid").select(PAIR).distinct()
    )
    enriched_pairs = (
        graph.with_pair_degrees(requested_pairs, "left")
        .join(scores, PAIR, "left")
        .join(graph.links.withColumn("linked", lit(True)), PAIR, "left")
        .fillna(0, ["common_neighbors", "adamic_adar"])
    )
    common_neighbors = col("common_neighbors")
    degrees = (col("degree_a"), col("degree_b"))
    is_known = expr("valid AND degree_a IS NOT NULL AND degree_b IS NOT NULL")
    status = (
        when(~col("valid"), "invalid")
        .when(~is_known, "unknown")
        .when(col("linked"), "linked")
        .when(common_neighbors > 0, "candidate")
        .otherwise("far")
    )
    score_cols = {
        "common_neighbors": common_neighbors,
        "adamic_adar": col("adamic_adar"),
        "jaccard": indices.jaccard(common_neighbors, *degrees),
        "preferential_attachment": indices.preferential_attachment(*degrees),
    }
    masked_score_cols = {
        name: when(is_known, value) for name, value in score_cols.items()
    }
    return enriched_pairs.select(
        "request_id", status.alias("status"), *alias_columns(masked_score_cols)
    )
