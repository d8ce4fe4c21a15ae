"""K-core decomposition by iteratively lowering an upper bound on each node's core number."""

import math
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tiecast.algorithms.components import component_labels
from tiecast.algorithms.messaging import IterationState
from tiecast.algorithms.parts import (
    ARCS_PER_PARTITION,
    GraphPartition,
    PartitionedGraph,
)
from tiecast.operators.graph import Graph
from tiecast.sources.scratch import materialize

_STEPS_PER_PASS = 8
_STATE_SCHEMA = "node long, degree long, core long, announced long, holders long"


def core_numbers(
    graph: Graph, steps_per_chain_cut: int = 32, part_arcs: int = ARCS_PER_PARTITION
) -> DataFrame:
    """Return each node's `degree` and `core` (Montresor, De Pellegrini and Miorandi, 2013).

    Estimates are initialized from the degrees. Each node keeps a histogram of its neighbours'
    estimates, with one entry per distinct value up to its own, and notifies them only when its own
    estimate decreases. Histograms are packed, so a superstep with few updates shuffles only a few
    bytes per node.
    """
    parts = PartitionedGraph(graph, part_arcs)
    n_steps = min(_STEPS_PER_PASS, steps_per_chain_cut)
    # A k-core has more than k * k arcs.
    initial_bounds = graph.nodes.selectExpr(
        "node", f"least(degree, {math.isqrt(graph.n_arcs)}) AS core"
    )
    state = IterationState(parts.send("bound", initial_bounds))
    for total_steps in count(n_steps, n_steps):
        messages = state.advance(partial(parts.step, _run_superstep), n_steps)
        node_state = parts.step(_emit_node_state, messages, _STATE_SCHEMA)
        if messages.where("kind = 'news'").isEmpty():
            return node_state.select("node", "degree", "core")
        if total_steps % steps_per_chain_cut < n_steps:
            node_state = materialize(node_state)
            demoted_nodes = node_state.where("core = 1 AND announced > 1").select(
                "node"
            )
            if not demoted_nodes.isEmpty():
                chain_bounds = _find_unstable_chains(
                    graph, node_state, demoted_nodes
                ).selectExpr("node", "1L AS core")
                state.advance(parts.send("bound", chain_bounds).union)


def _run_superstep(part: GraphPartition) -> pa.Table:
    announced, core, (indices, levels, counts) = _compute_estimates(part)
    senders = np.repeat(np.arange(len(core)), part.n_arcs * (core != announced))
    receivers = part.neighbors()[np.repeat(core != announced, part.n_arcs)]
    deltas = pd.DataFrame(
        {
            "node": np.tile(receivers, 2),
            "level": np.concatenate([core[senders], announced[senders]]),
            "n": np.repeat([1, -1], len(receivers)),
        }
    )
    updates = deltas[deltas.level > 0].groupby(["node", "level"], as_index=False).sum()
    return pa.concat_tables(
        [
            part.keep("announced", core),
            part.keep("tally", np.diff(indices, prepend=0), levels, counts),
            part.send("news", *updates.to_numpy(np.int64).T),
        ]
    )


def _emit_node_state(part: GraphPartition) -> pa.Table:
    """Return one state row per node; `holders` counts the neighbours with a level above 1."""
    announced, core, (indices, levels, counts) = _compute_estimates(part)
    support_counts = np.bincount(indices, counts * (levels > 1), len(core)).astype(
        np.int64
    )
    return part.rows(
        degree=part.degrees, core=core, announced=announced, holders=support_counts
    )


def _compute_estimates(
    part: GraphPartition,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the estimates last sent, the current estimates, and the neighbour histogram."""
    (announced,) = part.received("announced", 1)
    core = np.zeros_like(part.nodes)
    if len(announced):
        indices, levels, counts = histogram = _count_neighbor_levels(part, announced)
        # The h-index: the largest k such that k neighbours have an estimate of at least k.
        cumulative_counts = (
            np.cumsum(counts) - (np.cumsum(part.degrees) - part.degrees)[indices]
        )
        np.maximum.at(core, indices, np.minimum(levels, cumulative_counts))
    else:
        announced = core.copy()
        histogram = np.empty((3, 0), np.int64)
    nodes, bounds = part.received("bound", 2)
    core[part.places(nodes)] = bounds
    return announced, core, histogram


def _count_neighbor_levels(part: GraphPartition, announced: np.ndarray) -> np.ndarray:
    """Return node index, level and neighbour count, sorted by node and then descending level."""
    index_deltas, *previous = part.received("tally", 3)
    nodes, *updates = part.received("news", 3)
    indices, levels, counts = np.hstack(
        [[np.cumsum(index_deltas), *previous], [part.places(nodes), *updates]]
    )
    end_offsets = np.cumsum(announced)
    bin_counts = np.bincount(
        end_offsets[indices] - np.minimum(levels, announced[indices]), counts
    )
    bins = np.flatnonzero(bin_counts)
    indices = np.searchsorted(end_offsets, bins, "right")
    return np.array(
        [indices, end_offsets[indices] - bins, bin_counts[bins].astype(np.int64)]
    )


def _find_unstable_chains(
    graph: Graph, node_state: DataFrame, demoted_nodes: DataFrame
) -> DataFrame:
    """Return the nodes of chains that would otherwise be peeled one node per superstep.

    A level-2 node with exactly two supporting neighbours drops to level 1 as soon as either does.
    """
    candidates = (
        node_state.where("core = 2 AND holders = 2").select("node").union(demoted_nodes)
    )
    chains = materialize(
        component_labels(
            graph.links.join(candidates.toDF("node_a"), "node_a", "left_semi").join(
                candidates.toDF("node_b"), "node_b", "left_semi"
            )
        )
    )
    return chains.join(
        chains.join(demoted_nodes, "node").select("label"), "label", "left_semi"
    )
