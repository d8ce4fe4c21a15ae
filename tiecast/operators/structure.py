"""Graph structure metrics: degree distribution, triangles and neighborhood similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, try_divide

from tiecast.functions.indices import jaccard
from tiecast.functions.numeric import count_pairs
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.closeness import orient_by_degree, join_common_neighbors
from tiecast.operators.graph import Graph
from tiecast.operators.joins import tiled_join
from tiecast.operators.ordering import add_row_numbers, add_running_totals
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize

# Prevents floating-point error from excluding values that fall exactly on an integer bound.
_FLOAT_TOLERANCE = 1e-9


def compute_degree_distribution(degrees: DataFrame) -> DataFrame:
    """Count nodes and two-hop paths per degree.

    Also returns the cumulative node count and path share at or above each degree.
    """
    histogram = (
        degrees.groupBy("degree")
        .agg(count("*").alias("n_nodes"))
        .withColumn("n_paths", col("n_nodes") * count_pairs(col("degree")))
    )
    increments = {"nodes_at_least": col("n_nodes"), "paths": col("n_paths")}
    return add_running_totals(histogram, [], [desc("degree")], **increments).selectExpr(
        "degree",
        "n_nodes",
        "nodes_at_least",
        "n_paths",
        "try_divide(paths, paths_total) AS path_share_at_least",
    )


def find_triangles(graph: Graph) -> DataFrame:
    """Return each triangle once, as `near`, `far` and `apex` in ascending order of degree.

    Links are oriented toward the higher-degree endpoint. With m links, this bounds every node's
    out-degree by sqrt(2m) and leaves hubs with very few outgoing links.
    """
    oriented_links = orient_by_degree(graph, graph.links)
    out_neighbors = materialize(
        oriented_links.groupBy("near").agg(collect_list("far").alias("of_near"))
    )
    return (
        out_neighbors.selectExpr("*", "explode(of_near) AS far")
        .join(out_neighbors.selectExpr("near AS far", "of_near AS of_far"), "far")
        .selectExpr("near", "far", "explode(array_intersect(of_near, of_far)) AS apex")
    )


def compute_clustering_coefficients(graph: Graph) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    triangle_nodes = find_triangles(graph).selectExpr(
        "explode(array(near, far, apex)) AS node"
    )
    triangle_counts = triangle_nodes.groupBy("node").agg(count("*").alias("triangles"))
    coefficient = try_divide("triangles", count_pairs(col("degree")))
    with_counts = graph.nodes.join(triangle_counts, "node", "left")
    return with_counts.select(
        "node", "degree", "triangles", coefficient.alias("clustering")
    ).fillna(0)


def compute_link_overlap(graph: Graph) -> DataFrame:
    """Compute, for each link, the fraction of its endpoints' other neighbors that they share."""
    triangle_edges = find_triangles(graph).selectExpr(
        "stack(3, near, far, near, apex, far, apex) AS (u, v)"
    )
    triangle_counts = triangle_edges.groupBy(ordered_pair("u", "v")).agg(
        count("*").alias("common_neighbors")
    )
    return (
        graph.with_pair_degrees(graph.links)
        .join(triangle_counts, PAIR, "left")
        .fillna(0, "common_neighbors")
        .selectExpr(
            *PAIR,
            "common_neighbors",
            "try_divide(common_neighbors, degree_a + degree_b - 2 - common_neighbors) AS overlap",
            "common_neighbors = 0 AS local_bridge",
        )
    )


def find_similar_neighborhoods(
    graph: Graph,
    threshold: float = 0.5,
    min_degree: int = 3,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Find all pairs whose neighbor sets have a Jaccard index of at least `threshold`.

    Uses positional prefix filtering (Xiao et al., 2008), which has no false negatives. Neighbors
    are sorted by ascending degree, and similar nodes must share a neighbor in their prefixes, so
    hubs, which sort last, generate very few candidates. `nodes` restricts which nodes are compared.
    """
    arcs = graph.arcs if nodes is None else graph.arcs.join(nodes, "node", "left_semi")
    arcs_with_degree = graph.with_degree(arcs.drop("weight"), "node", "degree")
    neighbors = graph.with_degree(
        arcs_with_degree.filter(col("degree") >= min_degree), "neighbor", "hub_degree"
    )
    prefixes = materialize(
        add_row_numbers(neighbors, ["node"], ["hub_degree", "neighbor"])
        .selectExpr(
            "neighbor AS hub", "node", "degree", "degree - rank + 1 AS remaining"
        )
        .filter(f"remaining >= {threshold}D * degree - {_FLOAT_TOLERANCE}")
    )
    min_overlap_ratio = threshold / (1 + threshold)
    probe_prefixes = prefixes.toDF("hub", "large", "large_degree", "large_remaining")
    index_prefixes = prefixes.filter(
        f"remaining >= {2 * min_overlap_ratio}D * degree - {_FLOAT_TOLERANCE}"
    )
    candidate_pairs = (
        tiled_join(index_prefixes, probe_prefixes, "hub", graph.block_size)
        .filter("degree < large_degree OR (degree = large_degree AND node < large)")
        .filter(
            f"least(remaining, large_remaining) >= {min_overlap_ratio}D * (degree + large_degree) - {_FLOAT_TOLERANCE}"
        )
        .select(*ordered_pair("node", "large"), "degree", "large_degree")
        .distinct()
    )
    similarity = jaccard(col("common_neighbors"), col("degree"), col("large_degree"))
    return (
        join_common_neighbors(graph, candidate_pairs)
        .groupBy(candidate_pairs.columns)
        .agg(count("*").alias("common_neighbors"))
        .select(*PAIR, "common_neighbors", similarity.alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
