"""Approximate k-hop neighbourhood sizes using HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tiecast.algorithms.messaging import own_state_aggregates, send_to_neighbors
from tiecast.operators.graph import Graph

# HyperLogLog sketches of 2^9 registers have a standard error of 4.6 %.
_SKETCH_BITS = 9


def neighborhood_reach(graph: Graph, max_steps: int = 3) -> DataFrame:
    """Return each node's `degree` and `reach_<n>` for n = 2 to `max_steps`.

    `reach_<n>` estimates the number of other nodes within n hops. A node's n-hop sketch is the
    union of the (n - 1)-hop sketches of itself and its neighbours (Boldi, Rosa and Vigna, 2011),
    so each step sends one bounded-size sketch per arc.
    """
    state = graph.nodes.selectExpr("node", "degree", "node AS sketch")
    sketch_agg = hll_sketch_agg("sketch", _SKETCH_BITS)
    reach_col = "degree"
    for hops in range(1, max_steps + 1):
        passthrough_cols = [
            name for name in state.columns if name not in ("node", "sketch")
        ]
        state = (
            send_to_neighbors(graph, state)
            .groupBy("node")
            .agg(*own_state_aggregates(*passthrough_cols), sketch_agg.alias("sketch"))
        )
        sketch_agg = hll_union_agg("sketch")
        if hops > 1:
            estimate = greatest(hll_sketch_estimate("sketch") - 1, reach_col)
            reach_col = f"reach_{hops}"
            state = state.withColumn(reach_col, estimate)
    return state.drop("sketch")
