"""Infer the groups of nodes that never report one from their neighbours."""

from collections import Counter, defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, count, expr, lit, when

from tiecast.algorithms.components import component_labels
from tiecast.defaults import NUM_GROUPS
from tiecast.functions.pairs import explode_endpoints
from tiecast.functions.validity import has_distinct_endpoints
from tiecast.operators.groups import endpoint_groups, argmax_group
from tiecast.sources.scratch import materialize

ARCS_PER_COMPONENT = 1_000_000

_FIRST_SPLIT = 6


def infer_missing_groups(
    interactions: DataFrame,
    num_groups: int = NUM_GROUPS,
    arcs_per_piece: int = ARCS_PER_COMPONENT,
) -> DataFrame:
    """Return the inferred `group_id` and `round_no` of each unlabeled node that has an edge.

    Groups propagate breadth-first from the labeled nodes, one hop per round. A node takes the most
    frequent group in the first round that reaches it. Both columns are null if it is unreachable.

    Nodes still unvisited after the first rounds, such as long chains, are split into connected
    components. Those with at most `arcs_per_piece` arcs are completed in parallel, each in one step.
    Larger ones continue round by round and are split again whenever the round count has doubled.
    """
    reported_groups = endpoint_groups(interactions).filter("node IS NOT NULL")
    node_groups = materialize(_select_majority_group(reported_groups, num_groups))
    unlabeled_nodes = materialize(node_groups.filter("group_id IS NULL").select("node"))
    arcs = materialize(
        interactions.filter(has_distinct_endpoints())
        .select(explode_endpoints("{0} AS node, {1} AS neighbor"))
        .join(unlabeled_nodes, "node", "left_semi")
        .distinct()
    )
    target_nodes = arcs.select("node").distinct()
    frontiers = []
    round_no = 0
    next_split = _FIRST_SPLIT
    frontier = node_groups.filter("group_id IS NOT NULL")
    while True:
        votes = arcs.join(
            frontier.selectExpr("node AS neighbor", "group_id"), "neighbor"
        )
        # Edges are undirected, so any visited neighbour is in one of the last two frontiers.
        for recent_frontier in frontiers[-2:]:
            votes = votes.join(recent_frontier.select("node"), "node", "left_anti")
        frontier = materialize(_select_majority_group(votes, num_groups))
        round_no = round_no + 1
        frontiers.append(frontier.withColumn("round_no", lit(round_no)))
        if frontier.isEmpty():
            return target_nodes.join(reduce(DataFrame.union, frontiers), "node", "left")
        if round_no == next_split:
            visited = reduce(DataFrame.union, frontiers)
            components = _pieces(arcs.join(visited, "node", "left_anti"), frontier)
            is_small = col("n_arcs") <= arcs_per_piece
            frontiers = [
                materialize(
                    visited.union(
                        _propagate_within_components(
                            components.filter(is_small), round_no
                        )
                    )
                )
            ]
            arcs = components.filter(~is_small).select("node", "neighbor")
            next_split = 2 * round_no


def _pieces(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Add the component id (`piece`) and its `n_arcs` to the arcs of unvisited nodes.

    Arcs that lead to a frontier node also get that node's `group_id`.
    """
    arcs = materialize(
        arcs.join(frontier.toDF("neighbor", "group_id"), "neighbor", "left")
    )
    internal_edges = arcs.filter("group_id IS NULL AND node < neighbor")
    labels = component_labels(
        internal_edges.selectExpr("node AS node_a", "neighbor AS node_b")
    )
    component_arcs = materialize(
        arcs.join(labels, "node", "left").selectExpr(
            *arcs.columns, "ifnull(label, node) AS piece"
        )
    )
    sizes = materialize(component_arcs.groupBy("piece").agg(count("*").alias("n_arcs")))
    return component_arcs.join(sizes, "piece")


def _propagate_within_components(
    components: DataFrame, completed_rounds: int
) -> DataFrame:
    """Run all remaining propagation rounds in memory for each component."""

    def propagate(component: pa.Table) -> pa.Table:
        neighbors, votes, visited, round_no = (
            defaultdict(list),
            defaultdict(Counter),
            {},
            completed_rounds,
        )
        for arc in component.select(["node", "neighbor", "group_id"]).to_pylist():
            if arc["group_id"] is None:
                neighbors[arc["node"]].append(arc["neighbor"])
            else:
                votes[arc["node"]][arc["group_id"]] += 1
        while votes:
            frontier = {
                node: max(sorted(counts), key=counts.get)
                for node, counts in votes.items()
            }
            votes, round_no = defaultdict(Counter), round_no + 1
            for node, group in frontier.items():
                visited[node] = {"node": node, "group_id": group, "round_no": round_no}
                for neighbor in neighbors[node]:
                    if neighbor not in visited and neighbor not in frontier:
                        votes[neighbor][group] += 1
        fields = {"node": pa.int64(), "group_id": pa.int64(), "round_no": pa.int32()}
        return pa.Table.from_pylist(list(visited.values()), pa.schema(fields))

    return components.groupBy("piece").applyInArrow(
        propagate, "node long, group_id long, round_no int"
    )


def _select_majority_group(votes: DataFrame, num_groups: int) -> DataFrame:
    """Return each node's most voted group (lowest id on ties), or null if no vote is in range."""
    count_exprs = ", ".join(
        f"count_if(group_id = {group})" for group in range(num_groups)
    )
    majority_group = when(array_max("counts") > 0, argmax_group("counts"))
    vote_counts = votes.groupBy("node").agg(expr(f"array({count_exprs}) AS counts"))
    return vote_counts.select("node", majority_group.alias("group_id"))
