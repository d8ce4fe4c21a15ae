"""Tests that compare the iterative graph algorithms with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.comparing import get_expected_result
from tests.helpers import (
    create_df,
    create_graph,
    create_links_df,
    build_neighbor_sets,
    load_neighbor_sets,
    query_rows,
    parametrize_computation,
    parametrize_analyses,
    rows,
)
from tiecast.algorithms import components, cores, influence
from tiecast.operators.graph import Graph
from tiecast.queries import cleaning, structure

CLIQUE_WITH_CHAINS = [
    *combinations(range(6), 2),
    *pairwise([0, *range(100, 700)]),
    *pairwise([1, *range(1000, 1100), 2]),
]
DIRECTED_EDGES = [
    *pairwise([*range(1, 8), 1]),
    (0, 1),
    *((leaf, 0) for leaf in range(10, 20)),
]
RING_ARCS = [(a, b, 3) for a, b in DIRECTED_EDGES] + [
    (b, a, 0) for a, b in DIRECTED_EDGES
]


def find_reachable(start, neighbors, max_hops=None, within=None):
    visited, frontier, hops = {start}, {start}, 0
    while frontier and hops != max_hops:
        frontier = {
            other for node in frontier for other in neighbors.get(node, ())
        } - visited
        frontier = frontier if within is None else frontier & within
        visited, hops = visited | frontier, hops + 1
    return visited


def compute_reference_cores(neighbors):
    remaining = {node: set(adjacent) for node, adjacent in neighbors.items()}
    core_number = 0
    core_rows = []
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_number = max(core_number, len(remaining[node]))
        core_rows.append((node, len(neighbors[node]), core_number))
        for other in remaining.pop(node):
            remaining[other].remove(node)
    return sorted(core_rows)


def compute_modularity(labels, neighbors):
    total_degree = sum(map(len, neighbors.values()))
    volumes = Counter(
        labels[node] for node, adjacent in neighbors.items() for _ in adjacent
    )
    internal_degree = sum(
        labels[node] == labels[other]
        for node, adjacent in neighbors.items()
        for other in adjacent
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def compute_stationary_distribution(transition_matrix, restart_vector):
    distribution = restart_vector
    for _ in range(200):
        distribution = 0.15 * restart_vector + 0.85 * (transition_matrix @ distribution)
    return distribution


def exact_pagerank(arcs):
    node_index = {node: i for i, node in enumerate(sorted({arc[0] for arc in arcs}))}
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in arcs:
        weights[node_index[dst], node_index[src]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    ranks = compute_stationary_distribution(
        weights / weights.sum(axis=0), np.ones(len(node_index))
    )
    return dict(zip(node_index, ranks / ranks.sum()))


@parametrize_analyses(structure.connected_components)
def test_components(result, data_dir):
    neighbors = load_neighbor_sets(data_dir)
    nodes = {
        node
        for row in query_rows(data_dir, "SELECT a, b FROM interactions")
        for node in row
    }
    component_by_node = {
        node: find_reachable(node, neighbors) for node in nodes - {None}
    }
    assert rows(result) == sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def chain_and_pair(spark):
    labels = components.component_labels(
        create_links_df(spark, [*pairwise(range(3000)), (-1, -2)])
    )
    return labels.groupBy("label").count()


@parametrize_computation(chain_and_pair)
def test_components_on_long_chain(result):
    assert rows(result, "count") == [(2,), (3000,)]


@parametrize_analyses(structure.core_numbers)
def test_core_numbers(result, data_dir):
    assert rows(result) == compute_reference_cores(load_neighbor_sets(data_dir))


def cores_of_chains(spark):
    graph = create_graph(spark, CLIQUE_WITH_CHAINS, block_size=4)
    return cores.core_numbers(graph, steps_per_chain_cut=4)


@parametrize_computation(cores_of_chains)
def test_core_numbers_distinguish_dangling_chain_from_cycle(result):
    assert rows(result) == compute_reference_cores(
        build_neighbor_sets(CLIQUE_WITH_CHAINS)
    )


def ring_ranks(spark):
    arcs = create_df(spark, "node long, neighbor long, weight long", RING_ARCS)
    return influence.pagerank(Graph.from_arcs(arcs, block_size=4))


@parametrize_computation(ring_ranks)
def test_pagerank_on_directed_cycle_with_upstream_hub(result):
    assert dict(rows(result)) == pytest.approx(exact_pagerank(RING_ARCS), rel=0.001)


@parametrize_analyses(structure.modularity_communities)
def test_modularity_communities(result, data_dir):
    neighbors = load_neighbor_sets(data_dir)
    labels = dict(rows(result, "node", "community"))
    assert labels.keys() == neighbors.keys()
    if not labels:
        return
    modularity = compute_modularity(labels, neighbors)
    for node, community, size, reported_modularity in rows(result):
        members = {other for other in labels if labels[other] == community}
        assert (community, size, reported_modularity) == (
            min(members),
            len(members),
            pytest.approx(modularity),
        )
        assert find_reachable(node, neighbors, within=members) == members
    propagated_labels = dict(
        rows(get_expected_result(data_dir, "label_communities"), "node", "community")
    )
    assert modularity >= max(compute_modularity(propagated_labels, neighbors), 0.2)
    for first, second in combinations(set(labels.values()), 2):
        merged_labels = {
            node: first if label == second else label for node, label in labels.items()
        }
        assert compute_modularity(merged_labels, neighbors) <= modularity + 0.001


@parametrize_analyses(cleaning.infer_missing_groups)
def test_inferred_groups(result, data_dir):
    def majority_vote(votes):
        return min(votes, key=lambda group: (-votes.count(group), group))

    neighbors = load_neighbor_sets(data_dir)
    reported_groups = defaultdict(list)
    query = "SELECT unnest([a, b]), unnest([x_a, x_b]) FROM interactions"
    for node, group in query_rows(data_dir, query):
        if group in range(5):
            reported_groups[node].append(group)
    labeled = {
        node: (majority_vote(votes), 0) for node, votes in reported_groups.items()
    }
    unlabeled = neighbors.keys() - labeled.keys()
    for round_no in range(1, len(unlabeled) + 1):
        pending = unlabeled - labeled.keys()
        votes = {
            n: [labeled[o][0] for o in neighbors[n] if o in labeled] for n in pending
        }
        labeled |= {
            node: (majority_vote(node_votes), round_no)
            for node, node_votes in votes.items()
            if node_votes
        }
    assert rows(result) == sorted(
        (node, *labeled.get(node, (None, None))) for node in unlabeled
    )


@parametrize_analyses(
    structure.approx_neighborhood_reach, on=("medium", "odd", "empty")
)
def test_reach_estimates(result, data_dir):
    neighbors = load_neighbor_sets(data_dir)
    assert rows(result, "node", "degree") == sorted(
        (n, len(adjacent)) for n, adjacent in neighbors.items()
    )
    assert all(
        degree <= reach_2 <= reach_3 for _, degree, reach_2, reach_3 in rows(result)
    )
    for hops in (2, 3):
        errors = []
        for node, estimate in rows(result, "node", f"reach_{hops}"):
            exact = len(find_reachable(node, neighbors, hops)) - 1
            errors.append(
                abs(estimate - exact) / exact if abs(estimate - exact) > 2 else 0
            )
        assert max(errors, default=0) <= 0.5
        assert sum(error > 0.15 for error in errors) <= 0.05 * len(errors)
