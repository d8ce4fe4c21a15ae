"""Weighted PageRank."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from tiecast.algorithms.messaging import IterationState
from tiecast.algorithms.parts import (
    ARCS_PER_PARTITION,
    GraphPartition,
    PartitionedGraph,
)
from tiecast.functions.numeric import sum_columns
from tiecast.operators.graph import BLOCK_SIZE, Graph
from tiecast.operators.profiles import to_directed_activity
from tiecast.session import collect_aggregates

# Step numbers within a single pass.
_STEPS = range(1, 6)


def message_graph(simple_edges: DataFrame, block_size: int = BLOCK_SIZE) -> Graph:
    """Build a graph from merged edges, weighting each arc by its message count."""
    arcs = to_directed_activity(simple_edges).withColumnRenamed("messages", "weight")
    return Graph.from_arcs(arcs, block_size)


def pagerank(
    graph: Graph,
    damping: float = 0.85,
    tolerance: float = 0.001,
    part_arcs: int = ARCS_PER_PARTITION,
) -> DataFrame:
    """Return each node's `pagerank`, within the relative `tolerance` of its true value.

    The ranks are proportional to the solution of x = 1 + damping * (incoming contributions of x),
    which needs no term for dangling nodes. The convergence check uses this bound: if one more step
    changes no entry by more than e, every entry has a relative error of at most e.

    Each pass runs a few steps. The next pass starts from the combination of their iterates with
    the smallest residual (reduced rank extrapolation), as long as that outperforms plain iteration.
    """
    parts = PartitionedGraph(graph, part_arcs)
    ranks = IterationState(graph.nodes)
    last_col = f"x{_STEPS[-1]}"
    start = lit(1 / (1 - damping))
    residual_bound = np.inf
    extrapolating = True
    while True:
        stats = _compute_residual_stats(
            ranks.advance(partial(_run_pass, parts, damping, start))
        )
        if not graph.n_nodes or stats.largest_move <= tolerance / (2 + tolerance):
            return ranks.rows.select(
                "node", (col(last_col) / stats.total).alias("pagerank")
            )
        extrapolating = extrapolating and stats.all_moves <= residual_bound
        residual_bound = min(residual_bound, stats.all_moves) * damping ** len(_STEPS)
        start = (
            _extrapolate_iterates(stats.products) if extrapolating else col(last_col)
        )


def _run_pass(
    parts: PartitionedGraph, damping: float, start: Column, state: DataFrame
) -> DataFrame:
    """Return each node with `start` as x0 and the iterate of each step as x1, x2 and so on."""
    messages = parts.send("arriving", state.select("node", start.alias("x0")))
    for step in _STEPS:
        messages = parts.step(partial(_send_contributions, damping, step - 1), messages)
    iterate_fields = ", ".join(f"x{step} double" for step in (0, *_STEPS))
    return parts.step(
        partial(_emit_iterates, damping), messages, f"node long, {iterate_fields}"
    )


def _send_contributions(damping: float, step: int, part: GraphPartition) -> pa.Table:
    """Send the rank contributions of `step` along the arcs, pre-aggregated by receiver."""
    iterates = _compute_iterates(damping, step, part)
    weights = part.weights()
    has_out_weight = part.strengths != 0
    rank_per_weight = np.divide(
        iterates[f"x{step}"],
        part.strengths,
        np.zeros(len(has_out_weight)),
        where=has_out_weight,
    )
    receivers, indices = np.unique(part.neighbors()[weights != 0], return_inverse=True)
    contributions = (np.repeat(rank_per_weight, part.n_arcs) * weights)[weights != 0]
    state_messages = (part.keep(name, values) for name, values in iterates.items())
    return pa.concat_tables(
        [
            *state_messages,
            part.send("arriving", receivers, np.bincount(indices, contributions)),
        ]
    )


def _emit_iterates(damping: float, part: GraphPartition) -> pa.Table:
    return part.rows(**_compute_iterates(damping, _STEPS[-1], part))


def _compute_iterates(
    damping: float, step: int, part: GraphPartition
) -> dict[str, np.ndarray]:
    """Return the iterates from x0 to `step`, computing the last from the received contributions."""
    nodes, contributions = part.received("arriving", 2)
    incoming = np.bincount(
        part.places(nodes), contributions.view(float), len(part.nodes)
    ).astype(float)
    previous = {f"x{n}": part.received(f"x{n}", 1)[0].view(float) for n in range(step)}
    return previous | {f"x{step}": 1 + damping * incoming if step else incoming}


def _compute_residual_stats(state: DataFrame) -> Row:
    """Return the rank total, the last residual's max and L1 norms, and the residual Gram matrix."""
    residuals = [f"(x{step} - x{step - 1})" for step in _STEPS]
    return collect_aggregates(
        state,
        total=f"sum(x{_STEPS[-1]})",
        largest_move=f"max(abs({residuals[-1]}))",
        all_moves=f"sum(abs({residuals[-1]}))",
        products=f"array({', '.join(f'sum({p} * {q})' for p in residuals for q in residuals)})",
    )


def _extrapolate_iterates(dot_products: list[float]) -> Column:
    """Combine the iterates with coefficients that sum to 1 and minimize the residual norm."""
    gram = np.reshape(dot_products, (len(_STEPS), len(_STEPS)))
    ridge = 1e-12 * np.trace(gram) * np.eye(len(_STEPS))
    coeffs = np.linalg.solve(gram + ridge, np.ones(len(_STEPS)))
    return sum_columns(
        col(f"x{n}") * coeff for n, coeff in zip(_STEPS, coeffs / coeffs.sum())
    )
