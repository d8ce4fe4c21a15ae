"""Walk counts and shortest paths between requested node pairs.

Searches expand the lower-degree endpoint and probe the other, so a high-degree node's adjacency
list is never exploded once per request.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tiecast.functions.numeric import sum_columns
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.closeness import orient_by_degree, join_common_neighbors
from tiecast.operators.graph import Graph
from tiecast.schemas import PAIR
from tiecast.session import broadcast_if_small
from tiecast.sources.scratch import materialize

# A function that returns the `first_step` of each path of a fixed length between the given pairs.
PathSearch = Callable[[Graph, DataFrame], DataFrame]

_SUBPATH_COLUMNS = ["step", "far"]


def katz_scores(graph: Graph, requests: DataFrame, decay: float = 0.05) -> DataFrame:
    """Return each request's counts of 1-, 2- and 3-hop walks from `node` to `peer`, and Katz score.

    A walk of length n contributes `decay`^n (Katz, 1953). The counts and score are null unless
    both ids are non-null and distinct.
    """
    request_pairs = requests.select(
        "request_id", expr("node <> peer AS valid"), *ordered_pair("node", "peer")
    )
    pairs = request_pairs.filter("valid").select(PAIR).distinct()
    first_hops = materialize(
        orient_by_degree(graph, pairs)
        .join(graph.arcs_as("near", "step"), "near")
        .drop("near")
    )
    subpath_pairs = (
        first_hops.filter("step <> far")
        .selectExpr("step AS node_a", "far AS node_b")
        .distinct()
    )
    two_hop_walks = join_common_neighbors(graph, subpath_pairs).groupBy(PAIR).count()
    # If the first hop reaches the far endpoint, each of its edges adds a closed walk of length 2.
    closed_walks = graph.nodes.select("node", "node", "degree")
    walks = (
        first_hops.join(
            two_hop_walks.union(closed_walks).toDF("step", "far", "onward"),
            _SUBPATH_COLUMNS,
            "left",
        )
        .join(
            graph.arcs_as(*_SUBPATH_COLUMNS).withColumn("arrives", lit(1)),
            _SUBPATH_COLUMNS,
            "left",
        )
        .groupBy(PAIR)
        .agg(
            expr("count_if(step = far) AS walks_1"),
            count("arrives").alias("walks_2"),
            F.sum("onward").alias("walks_3"),
        )
    )
    counts = {n: when(col("valid"), zeroifnull(f"walks_{n}")) for n in (1, 2, 3)}
    return request_pairs.join(walks, PAIR, "left").select(
        "request_id",
        *(walk_count.alias(f"walks_{n}") for n, walk_count in counts.items()),
        sum_columns(decay**n * walk_count for n, walk_count in counts.items()).alias(
            "katz"
        ),
    )


def request_distances(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return each request's `hops` from `node` to `peer`, up to four, and minimum `first_step`.

    Each path length is searched only for the pairs that have no shorter path.
    """
    request_pairs = requests.selectExpr(
        "request_id", "node AS node_a", "peer AS node_b"
    )
    pending = request_pairs.filter("node_a <> node_b").select(PAIR).distinct()
    distances = None
    for hops, search in enumerate(
        (
            _find_one_hop_paths,
            _find_two_hop_paths,
            _find_three_hop_paths,
            _find_four_hop_paths,
        ),
        start=1,
    ):
        resolved = materialize(
            _select_min_first_step(search(graph, pending))
        ).withColumn("hops", lit(hops))
        distances = resolved if distances is None else distances.union(resolved)
        pending = pending.join(resolved, PAIR, "left_anti")
    return request_pairs.join(distances, PAIR, "left").selectExpr(
        "request_id", "if(node_a = node_b, 0, hops) AS hops", "first_step"
    )


def _select_min_first_step(paths: DataFrame) -> DataFrame:
    return paths.groupBy(PAIR).agg(F.min("first_step").alias("first_step"))


def _find_one_hop_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    return pairs.join(graph.arcs_as(*PAIR), PAIR).withColumn(
        "first_step", col("node_b")
    )


def _find_two_hop_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    return join_common_neighbors(graph, pairs).withColumnRenamed("hub", "first_step")


def _find_three_hop_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    first_hops = orient_by_degree(graph, pairs).join(
        graph.arcs_as("near", "step"), "near"
    )
    return _extend_paths(graph, first_hops, _find_two_hop_paths)


def _find_four_hop_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Search bidirectionally via low-degree nodes; from a high-degree one, search three more hops."""
    pairs = materialize(pairs)
    endpoints = pairs.select(*PAIR, explode(array(*PAIR)).alias("near"))
    two_hop_neighbors = materialize(
        graph.arcs_as("near", "step")
        .join(endpoints.select("near"), "near", "left_semi")
        .join(graph.whole_lists.selectExpr("node AS step", "members"), "step")
        .select("near", "step", explode("members").alias("middle"))
        .groupBy("near", "middle")
        .agg(F.min("step").alias("step"))
    )
    low_degree_paths = (
        orient_by_degree(graph, pairs)
        .join(two_hop_neighbors, "near")
        .join(two_hop_neighbors.toDF("far", "middle", "far_step"), ["far", "middle"])
        .selectExpr(*PAIR, "if(near = node_a, step, far_step) AS first_step")
    )
    if not graph.n_big:
        return low_degree_paths
    high_degree_nodes = broadcast_if_small(
        graph.big_nodes.selectExpr("node AS step"), graph.n_big
    )
    high_degree_hops = endpoints.join(
        graph.arcs_as("near", "step").join(high_degree_nodes, "step"), "near"
    )
    return low_degree_paths.unionByName(
        _extend_paths(graph, high_degree_hops, _find_three_hop_paths)
    )


def _extend_paths(graph: Graph, first_hops: DataFrame, search: PathSearch) -> DataFrame:
    """Complete the paths that start with a hop from `near` to `step`, using a shorter `search`."""
    subpath_pairs = materialize(
        first_hops.selectExpr(
            *PAIR,
            "if(near = node_a, step, node_a) AS origin",
            "if(near = node_a, node_b, step) AS target",
        )
    )
    subpaths = _select_min_first_step(
        search(graph, subpath_pairs.select("origin", "target").distinct().toDF(*PAIR))
    )
    return subpath_pairs.join(
        subpaths.toDF("origin", "target", "onward"), ["origin", "target"]
    ).selectExpr(*PAIR, "if(origin = node_a, onward, origin) AS first_step")
