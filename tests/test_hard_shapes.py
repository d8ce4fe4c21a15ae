"""Tests that stars, long chains and shared hubs give complete results without one iteration per link."""

from itertools import combinations, pairwise
from math import log

import numpy as np

from tests.helpers import (
    create_df,
    create_graph,
    create_links_df,
    parametrize_computation,
    parametrize_analyses,
    rows,
)
from tiecast.algorithms import group_inference, matching
from tiecast.operators import backtest, evaluation, top_candidates
from tiecast.operators.graph import Graph
from tiecast.plans import persons
from tiecast.queries import inputs
from tiecast.sources import folders
from tiecast.sources.scratch import materialize, new_scratch_path

STAR = [(0, leaf) for leaf in range(1, 2_001)]
CHAINS = [
    *((a, b, 0.5) for a, b in pairwise(range(3_001))),
    *((a, b, 1 / a) for a, b in pairwise(range(10_000, 13_001))),
    *((a, b, 0.5) for a, b in combinations(range(-60, 0), 2)),
]
UNLABELED_LINKS = [
    *pairwise(range(3_001)),
    *pairwise([0, *range(5_000, 5_011)]),
    (9_000, 9_001),
]


def with_table_count(df):
    """Add an `n_tables` column counting the intermediate tables left in the scratch directory."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "probe").rpartition("/")[0]
    return df.selectExpr(
        "*", f"{len(folders.find(spark, scratch_dir + '/table-*'))} AS n_tables"
    )


def estimate_star_suggestions(spark):
    return top_candidates.compute_approx_suggestions(
        create_graph(spark, STAR, block_size=100)
    )


def matched_chains(spark, **options):
    scores = create_df(spark, "node long, candidate long, score double", CHAINS)
    return with_table_count(matching.match_introductions(scores, **options))


def matched_in_short_walks(spark):
    return matched_chains(spark, pairs_per_walk=2_000)


@parametrize_analyses(matched_chains, matched_in_short_walks, on=[None])
def test_matching_on_chains_with_tied_and_decreasing_scores(result):
    matched_nodes, expected = set(), []
    for a, b, score in sorted(CHAINS, key=lambda pair: (-pair[2], pair)):
        if not matched_nodes & {a, b}:
            matched_nodes |= {a, b}
            expected.append((a, b, score))
    assert rows(result, "node_a", "node_b", "score") == sorted(expected)
    assert result["n_tables"][0].as_py() < 70


def create_unlabeled_interactions(spark, links, groups):
    records = [(a, b, groups.get(a), groups.get(b)) for a, b in links]
    return create_df(spark, "a long, b long, x_a long, x_b long", records)


def inferred_along_chains(spark):
    interactions = create_unlabeled_interactions(
        spark, UNLABELED_LINKS, {0: 3, 3_000: 1}
    )
    return with_table_count(group_inference.infer_missing_groups(interactions))


@parametrize_computation(inferred_along_chains)
def test_groups_propagate_from_both_ends_of_long_chain(result):
    expected = [(n, 3 if n < 1_500 else 1, min(n, 3_000 - n)) for n in range(1, 3_000)]
    expected += [(5_000 + n, 3, n + 1) for n in range(11)]
    expected += [(9_000, None, None), (9_001, None, None)]
    assert rows(result, "node", "group_id", "round_no") == expected
    assert result["n_tables"][0].as_py() < 40


def inferred_with_small_pieces(spark):
    interactions = create_unlabeled_interactions(
        spark, [*pairwise(range(15)), *pairwise(range(-8, 1))], {0: 2}
    )
    return group_inference.infer_missing_groups(interactions, arcs_per_piece=5)


@parametrize_computation(inferred_with_small_pieces)
def test_component_too_large_for_one_task_falls_back_to_iterative_propagation(result):
    assert rows(result) == [(n, 2, abs(n)) for n in range(-8, 15) if n]


def create_hubs_with_shared_neighbors(spark, n_hubs):
    """Create links from `n_hubs` hubs with negative IDs to the same 100,000 nodes."""
    hub_expr = f"explode(sequence(-{n_hubs}L, -1L)) AS node_a"
    return spark.range(1, 100_001).selectExpr(hub_expr, "id AS node_b")


def closure_of_two_hubs(spark):
    later_links = create_links_df(spark, [(1, 2), (1, 4), (1, 6), (2, 3)])
    graph = Graph.from_links(create_hubs_with_shared_neighbors(spark, 2))
    return evaluation.closure_by_common_neighbors(graph, later_links)


@parametrize_computation(closure_of_two_hubs)
def test_pairs_sharing_two_large_hubs_are_counted_without_enumeration(result):
    counts = rows(result, "common_neighbors", "n_pairs", "n_linked", "n_new")
    assert counts == [(2, 4_999_950_000, 0, 4), (100_000, 1, 0, 0)]


def backtest_of_two_hubs(spark):
    later_links = create_links_df(spark, [(1, 2), (1, 4), (1, 5), (2, 3)])
    return backtest.backtest_heuristics(
        Graph.from_links(create_hubs_with_shared_neighbors(spark, 2)), later_links
    )


@parametrize_computation(backtest_of_two_hubs)
def test_backtest_ranks_hub_pair_first_then_breaks_ties_by_id(result):
    assert rows(result, "n_pairs", "positives", "hits") == [(4_999_950_001, 4, 2)] * 4


def persons_among_twins(spark):
    store = inputs.create_scratch_store(spark)
    persons.merge_duplicate_accounts(store, create_hubs_with_shared_neighbors(spark, 3))
    return persons.read_accounts_with_degrees(store).drop("node").distinct()


@parametrize_computation(persons_among_twins)
def test_accounts_with_identical_contacts_merge_without_enumerating_pairs(result):
    assert rows(result) == [(-3, 3, 1), (1, 100_000, 1)]
