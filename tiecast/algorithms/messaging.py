"""Iterative message passing along the edges of a graph."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, expr, lit, sequence, when

from tiecast.operators.graph import Graph
from tiecast.session import broadcast_if_small
from tiecast.sources.scratch import Snapshot


def send_to_neighbors(
    graph: Graph,
    state: DataFrame,
    should_send: Column | bool = True,
    limit_col: str | None = None,
) -> DataFrame:
    """Send each row of `state` to its own node and, where `should_send` is true, to all neighbours.

    `state` requires `node` and `degree`. In the result, `node` is the receiver, `own` flags the row
    a node sends to itself, and `weight` is the arc weight. High-degree nodes send one adjacency
    block at a time. If set, `limit_col` names a column that limits how many neighbours receive the
    row, in ascending id order.

    `state` is read once, so the query plan grows only linearly when steps are chained.
    """
    block_size = graph.block_size
    fanout_expr = "degree"
    members_expr = "members"
    if limit_col:
        fanout_expr = f"least(degree, {limit_col})"
        members_expr = f"slice(members, 1, int(least({limit_col} - block * {block_size}, {block_size})))"
    last_block = when(
        lit(should_send), expr(f"({fanout_expr} - 1) div {block_size}")
    ).otherwise(-1)
    adjacency = broadcast_if_small(
        graph.blocks.drop("degree", "strength"), graph.n_nodes, 16 * graph.n_arcs
    )
    return (
        state.withColumn("block", explode_outer(sequence(lit(-1), last_block)))
        .join(adjacency, ["node", "block"], "left")
        .selectExpr("*", f"posexplode_outer({members_expr}) AS (place, addressee)")
        .selectExpr(
            "coalesce(addressee, node) AS node",
            *(name for name in state.columns if name != "node"),
            "block < 0 AS own",
            "weights[place] AS weight",
        )
    )


def own_state_aggregates(*names: str) -> list[Column]:
    """Return aggregates that extract the receiver's own values from `send_to_neighbors` output."""
    return [expr(f"max(if(own, {name}, NULL)) AS {name}") for name in names]


class IterationState:
    """The state table of an iterative algorithm, retaining only its latest snapshot.

    Every version is written to storage, so losing an executor costs at most the steps since the
    last snapshot.
    """

    def __init__(self, start: DataFrame):
        self.rows = start
        self._written: Snapshot | None = None

    def advance(
        self, step: Callable[[DataFrame], DataFrame], n_steps: int = 1
    ) -> DataFrame:
        """Apply `step` `n_steps` times in one query and return the new state."""
        df = self.rows
        for _ in range(n_steps):
            df = step(df)
        snapshot = Snapshot(df)
        if self._written:
            self._written.release()
        self.rows, self._written = snapshot.rows, snapshot
        return self.rows
