"""Balanced graph partitioning by label propagation with shard size constraints.

Nodes are sorted by community and split into equal shards. In each iteration, nodes then move to the
shard that holds most of their neighbours, subject to the size limits (Ugander and Backstrom, 2013).
Every iteration increases the number of intra-shard edges, which guarantees termination.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, struct, when, xxhash64

from tiecast.algorithms.communities import propagate_labels
from tiecast.algorithms.messaging import (
    IterationState,
    own_state_aggregates,
    send_to_neighbors,
)
from tiecast.defaults import NUM_SHARDS
from tiecast.operators.graph import Graph
from tiecast.operators.ordering import add_global_row_numbers, add_row_numbers
from tiecast.session import broadcast_if_small
from tiecast.sources.scratch import Snapshot, materialize


def balanced_shards(
    graph: Graph,
    num_shards: int = NUM_SHARDS,
    slack_percent: int = 10,
    restless_percent: int = 1,
) -> DataFrame:
    """Return each `node` with its `degree`, `shard`, `shard_size` and intra-shard `inside_links`.

    Shard sizes stay within `slack_percent` of the mean, with the bounds rounded outward. At most
    `restless_percent` of the nodes could still gain from an individual move within these limits.
    The result depends only on the edges.
    """
    min_size = (100 - slack_percent) * graph.n_nodes // (100 * num_shards)
    max_size = -((100 + slack_percent) * graph.n_nodes // -(100 * num_shards))
    ranked_nodes = add_global_row_numbers(
        graph.nodes.join(propagate_labels(graph), "node"), ["label", "node"]
    )
    shard_expr = f"int({num_shards} * (rank - 1) div rank_total) AS shard"
    state = IterationState(ranked_nodes.selectExpr("node", "degree", shard_expr))
    sizes = _totals(state.rows.selectExpr("shard", "1 AS amount"), num_shards)
    state.advance(partial(_propose_moves, graph, sizes, min_size, max_size))
    while True:
        candidates = state.rows.filter("gain > 0")
        n_candidates = candidates.count()
        if 100 * n_candidates <= restless_percent * graph.n_nodes:
            size = _lookup_by_shard(sizes, "shard").alias("shard_size")
            return state.rows.select("node", "degree", "shard", size, "inside_links")
        safe_moves = materialize(
            _filter_guaranteed_gains(graph, candidates, n_candidates)
        )
        moves = Snapshot(_enforce_size_limits(safe_moves, sizes, min_size, max_size))
        size_deltas = moves.rows.selectExpr(
            "stack(2, target, 1, origin, -1) AS (shard, amount)"
        )
        sizes = [
            size + delta for size, delta in zip(sizes, _totals(size_deltas, num_shards))
        ]
        assignments = (
            state.rows.select("node", "degree", "shard")
            .join(broadcast_if_small(moves.rows, n_candidates), "node", "left")
            .selectExpr("node", "degree", "coalesce(target, shard) AS shard")
        )
        state.advance(
            lambda _: _propose_moves(graph, sizes, min_size, max_size, assignments)
        )
        moves.release()


def _propose_moves(
    graph: Graph, sizes: Sequence[int], fewest: int, most: int, placed: DataFrame
) -> DataFrame:
    """Add `inside_links`, the best `target` shard for an individual move, and that move's `gain`."""
    has_capacity = ~col("own") & (_lookup_by_shard(sizes, "shard") < most)
    candidate = struct("links", xxhash64("node", "shard").alias("draw"), "shard")
    return (
        send_to_neighbors(graph, placed)
        .groupBy("node", "shard")
        .agg(
            expr("count_if(NOT own) AS links"),
            bool_or("own").alias("own"),
            *own_state_aggregates("degree"),
        )
        .groupBy("node")
        .agg(
            *own_state_aggregates("degree", "shard", "links"),
            F.max(when(has_capacity, candidate)).alias("best"),
        )
        .select(
            "node",
            "degree",
            "shard",
            col("links").alias("inside_links"),
            col("best.shard").alias("target"),
            when(
                _lookup_by_shard(sizes, "shard") > fewest, expr("best.links - links")
            ).alias("gain"),
        )
    )


def _filter_guaranteed_gains(
    graph: Graph, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Keep the proposed moves that have a positive gain regardless of which others are applied.

    A move's gain counts neighbours in the target shard, but those may move too. Each such loss is
    charged to the endpoint with the lower-ranked proposal, so the top proposal is always kept.
    """
    proposals = candidates.selectExpr(
        "node", "shard", "target", "gain", "xxhash64(node) AS draw"
    )
    neighbor_proposals = proposals.selectExpr("node AS neighbor", "struct(*) AS other")
    losses = (
        graph.arcs.join(broadcast_if_small(proposals, n_candidates), "node")
        .join(broadcast_if_small(neighbor_proposals, n_candidates), "neighbor")
        .filter("array(gain, draw, node) < array(other.gain, other.draw, other.node)")
        .groupBy("node")
        .agg(
            expr(
                "count_if(target = other.shard) + count_if(other.target = shard) AS loss"
            )
        )
    )
    return proposals.join(losses, "node", "left").filter("gain > ifnull(loss, 0)")


def _enforce_size_limits(
    proposals: DataFrame, sizes: Sequence[int], fewest: int, most: int
) -> DataFrame:
    """Keep the moves ranked within both the origin's outflow and the target's inflow quota."""
    shard_flows = proposals.selectExpr(
        "*", "posexplode(array(shard, target)) AS (entering, gate)"
    )
    size = _lookup_by_shard(sizes, "gate")
    quota = when(col("entering") == 1, most - size).otherwise(size - fewest)
    return (
        add_row_numbers(
            shard_flows, ["gate", "entering"], [desc("gain"), "draw", "node"]
        )
        .filter(col("rank") <= quota)
        .groupBy("node", col("shard").alias("origin"), "target")
        .count()
        .filter("count = 2")
    )


def _lookup_by_shard(values: Sequence[int], shard_col: str) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[{shard_col}]")


def _totals(amounts: DataFrame, num_shards: int) -> list[int]:
    totals = dict(amounts.groupBy("shard").sum("amount").collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]
