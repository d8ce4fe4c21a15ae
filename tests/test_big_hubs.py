"""Tests that splitting hubs into blocks and handling their pairs separately preserves results.

No node in the test datasets exceeds the default block size, so these tests use smaller blocks.
"""

import random
from functools import partial
from itertools import combinations
from math import log

import pytest
from tests.helpers import (
    create_graph,
    create_links_df,
    build_neighbor_sets,
    parametrize_computation,
    rows,
)
from tiecast.algorithms import communities, paths
from tiecast.operators import (
    backtest,
    candidates,
    cleaning,
    evaluation,
    lift,
    top_candidates,
)
from tiecast.operators.graph import Graph
from tiecast.operators.profiles import symmetrize_edges
from tiecast.queries import inputs
from tiecast.schemas import FEED
from tiecast.sources.tables import load_table, table_path
from tiecast.streaming import links
from tiecast.streaming.runner import replay

BLOCK_SIZE = 8


def generate_candidates(spark, data_dir):
    arcs = symmetrize_edges(inputs.load_edges(spark, data_dir))
    return candidates.generate_candidates(Graph.from_repeated_arcs(arcs, BLOCK_SIZE))


def weighted_candidates(spark, data_dir):
    edges = cleaning.simplify_edges(inputs.load_edges(spark, data_dir))
    return candidates.weighted_candidates(candidates.traffic_graph(edges, BLOCK_SIZE))


def adamic_adar_suggestions(spark, data_dir):
    return top_candidates.compute_adamic_adar_suggestions(
        inputs.load_graph(spark, data_dir, BLOCK_SIZE)
    )


def closure_by_common_neighbors(spark, data_dir):
    graph = inputs.load_graph(spark, data_dir, BLOCK_SIZE)
    return evaluation.closure_by_common_neighbors(
        graph, inputs.load_later_links(spark, data_dir)
    )


def backtest_heuristics(spark, data_dir):
    graph = inputs.load_graph(spark, data_dir, BLOCK_SIZE)
    return backtest.backtest_heuristics(graph, inputs.load_later_links(spark, data_dir))


def suggestion_lift(spark, data_dir):
    tables = inputs.scores(spark, data_dir), inputs.load_later_links(spark, data_dir)
    return lift.compute_suggestion_lift(
        inputs.load_graph(spark, data_dir, BLOCK_SIZE), *tables
    )


def request_distances(spark, data_dir):
    requests = load_table(spark, data_dir, "pair_requests")
    return paths.request_distances(
        inputs.load_graph(spark, data_dir, BLOCK_SIZE), requests
    )


def label_communities(spark, data_dir):
    return communities.label_communities(inputs.load_graph(spark, data_dir, BLOCK_SIZE))


def stream_candidate_counts(spark, data_dir):
    job = partial(links.candidate_counts, block_size=2)
    store = replay(spark, table_path(data_dir, "interaction_feed"), FEED, job)
    return store.read(links.CANDIDATE_COUNTS)


def make_overlapping_hubs():
    rng = random.Random(5)
    link_probs = {1001: 1.0, 1002: 0.9, 1003: 0.8, 1004: 0.3, 3: 0.2}
    pairs = [
        (hub, n)
        for hub, prob in link_probs.items()
        for n in range(200)
        if rng.random() < prob
    ]
    return (
        pairs
        + [rng.sample(range(200), 2) for _ in range(120)]
        + [*combinations(range(6), 2)]
    )


def top_fours(spark):
    graph = create_graph(spark, make_overlapping_hubs(), block_size=16)
    return top_candidates.compute_adamic_adar_suggestions(graph, k=4)


@parametrize_computation(top_fours)
def test_top_k_is_exact_with_overlapping_hubs(result):
    neighbors = build_neighbor_sets(make_overlapping_hubs())
    expected = []
    for node, adjacent in neighbors.items():
        common_neighbors = {
            other: adjacent & neighbors[other]
            for other in neighbors.keys() - adjacent - {node}
        }
        scores = {
            other: round(sum(1 / log(len(neighbors[hub])) for hub in hubs), 6)
            for other, hubs in common_neighbors.items()
            if hubs
        }
        top_k = sorted(scores, key=lambda other: (-scores[other], other))[:4]
        expected += [
            (node, c, rank, scores[c], len(common_neighbors[c]))
            for rank, c in enumerate(top_k, start=1)
        ]
    assert rows(result) == sorted(expected)


def huge_star(spark):
    """Build a star graph with 100,000 leaves, whose five billion pairs are too many to enumerate."""
    return Graph.from_links(
        spark.range(1, 100_001).selectExpr("0L AS node_a", "id AS node_b")
    )


def mentions_by_rank(spark):
    suggestions = top_candidates.compute_adamic_adar_suggestions(huge_star(spark), k=2)
    return suggestions.groupBy("candidate", "rank").count()


@parametrize_computation(mentions_by_rank)
def test_top_k_on_large_star_graph(result):
    assert rows(result) == [(1, 1, 99_999), (2, 1, 1), (2, 2, 99_998), (3, 2, 2)]


def star_backtest(spark):
    later_links = create_links_df(spark, [(1, 2), (1, 4), (1, 6), (2, 3)])
    return backtest.backtest_heuristics(huge_star(spark), later_links)


@parametrize_computation(star_backtest)
def test_backtest_on_large_star_graph_breaks_ties_by_id(result):
    assert (
        rows(result, "n_pairs", "positives", "auc", "hits")
        == [(4_999_950_000, 4, 0.5, 2)] * 4
    )


def test_all_leaf_pairs_of_star_graph_are_candidates(spark):
    scored_pairs = candidates.pair_scores(
        create_graph(spark, [(0, leaf) for leaf in range(1, 2001)])
    )
    score_counts = rows(scored_pairs.groupBy("common_neighbors", "adamic_adar").count())
    assert score_counts == [(1, pytest.approx(1 / log(2000)), 1_999_000)]
