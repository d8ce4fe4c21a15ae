"""Cold-start suggestions for nodes that have no common-neighbour candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tiecast.operators.graph import Graph
from tiecast.operators.ordering import explode_range, add_row_numbers, top_k
from tiecast.sources.scratch import materialize


def nodes_without_candidates(graph: Graph) -> DataFrame:
    """Return the non-isolated nodes that are adjacent to their entire connected component.

    Each node is assigned a leader: the highest-degree node among itself and its neighbours. If no
    link leaves a leader's cluster, that cluster is a connected component. The leader is adjacent
    to all of it, as is every member with the same degree. Runs in time linear in the link count.
    """
    neighbors = graph.with_degree(graph.arcs, "neighbor", "degree")
    closed_neighborhoods = neighbors.selectExpr(
        "node", "degree", "neighbor AS id"
    ).unionByName(graph.nodes.selectExpr("node", "degree", "node AS id"))
    node_leaders = materialize(
        closed_neighborhoods.groupBy("node")
        .agg(
            expr("max(struct(degree, id)) AS top"),
            expr("max(if(id = node, degree, 0)) own"),
        )
        .selectExpr("node", "top.id AS leader", "own = top.degree AS equals_leader")
    )
    cross_linked_leaders = (
        graph.arcs.join(node_leaders, "node")
        .join(
            node_leaders.selectExpr("node AS neighbor", "leader AS other_leader"),
            "neighbor",
        )
        .filter("leader <> other_leader")
        .select("leader")
        .distinct()
    )
    return (
        node_leaders.filter("equals_leader")
        .join(cross_linked_leaders, "leader", "left_anti")
        .select("node")
    )


def cold_start_suggestions(
    graph: Graph, node_groups: DataFrame, k: int = 5
) -> DataFrame:
    """For each node without candidates, return its group's `k` highest-degree non-neighbours."""
    with_degrees = graph.with_degree(node_groups, "node", "degree", "left").fillna(
        0, "degree"
    )
    ranked_members = materialize(
        add_row_numbers(with_degrees, ["group_id"], [desc("degree"), "node"], "place")
    )
    cold_nodes = ranked_members.join(
        nodes_without_candidates(graph), "node", "left_semi"
    ).unionByName(ranked_members.filter("degree = 0"))
    candidate_pool = ranked_members.selectExpr(
        "group_id", "place", "node AS candidate", "degree AS candidate_degree"
    )
    # This limit leaves k non-neighbours even if the node and all its neighbours rank first.
    rank_limit = expr(f"least(place_total, degree + {k + 1})")
    target_nodes = cold_nodes.select("node", "group_id", rank_limit.alias("n_places"))
    candidates = (
        explode_range(target_nodes, col("n_places"), "place")
        .join(candidate_pool, ["group_id", "place"])
        .filter("candidate <> node")
        .join(graph.arcs_as("node", "candidate"), ["node", "candidate"], "left_anti")
    )
    top_candidates = top_k(candidates, ["node"], ["place"], k)
    return top_candidates.select(
        "node", "candidate", "rank", "group_id", "candidate_degree"
    )
