"""Tests for candidate generation, pair features, scaling and the train/test split."""

from collections import Counter, defaultdict
from itertools import combinations
from math import log

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import worked_example
from tests.helpers import create_df, rows
from tiecast import schemas
from tiecast.operators import candidates, features, groups, profiles
from tiecast.operators.cleaning import canonicalize_edges
from tiecast.operators.graph import Graph
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize


@pytest.fixture(scope="module")
def tables(spark):
    """Return the pair scores, node profiles and group links for the worked example."""
    interactions = create_df(spark, schemas.INTERACTIONS, worked_example.ROWS)
    nodes = materialize(groups.resolve_groups(interactions))
    edges = groups.repair_edge_groups(canonicalize_edges(interactions), nodes)
    pairs = candidates.pair_scores(
        Graph.from_repeated_arcs(profiles.symmetrize_edges(edges))
    )
    dfs = (
        pairs,
        profiles.build_node_profiles(nodes, edges),
        groups.group_links(edges, nodes),
    )
    return [materialize(df) for df in dfs]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(-3, 5), st.integers(-3, 5)), min_size=8, max_size=40)
)
@example([(1, 2), (2, 1), (2, 3)])
def test_candidates_match_all_adjacency_list_pairs(spark, edges):
    adjacency = defaultdict(list)
    counts = Counter()
    scores = Counter()
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for neighbors in adjacency.values():
        for pair in combinations(sorted(neighbors), 2):
            counts[pair] += 1
            scores[pair] += 1 / log(len(neighbors))
    arcs = profiles.symmetrize_edges(
        create_df(spark, "node_a long, node_b long", edges)
    )

    actual = rows(
        candidates.generate_candidates(Graph.from_repeated_arcs(arcs, block_size=3))
    )

    assert actual == [
        (*p, counts[p], pytest.approx(scores[p]), p[0] % 100) for p in sorted(counts)
    ]


def test_duplicate_edges_are_counted_without_exploding(spark):
    edges = spark.range(1_000_001).selectExpr(
        "1L AS node_a", "if(id = 0, 3L, 2L) AS node_b"
    )
    graph = Graph.from_repeated_arcs(profiles.symmetrize_edges(edges))
    actual = rows(candidates.generate_candidates(graph), *PAIR, "common_neighbors")
    assert actual == [
        (1, 1, 499_999_500_000),
        (2, 2, 499_999_500_000),
        (2, 3, 1_000_000),
    ]


def test_features_match_worked_example(tables):
    columns = ["common_neighbors", "adamic_adar", "jaccard", "preferential_attachment"]
    columns += ["degree_weighted_adamic_adar", "group_link_odds", "label"]
    actual = rows(features.pair_features(*tables), *PAIR, *columns)
    np.testing.assert_allclose(actual, worked_example.CANDIDATES, atol=1e-6)


def test_features_with_float_division(tables):
    features_df = features.pair_features(*tables, integer_division=False)
    actual = rows(features_df, *PAIR, "degree_weighted_adamic_adar", "group_link_odds")
    np.testing.assert_allclose(
        actual[:2], [(0, 1, 0.341340, 3), (0, 2, 0.300561, 1 / 3)], atol=1e-6
    )


def test_missing_profile_raises_even_if_no_feature_is_read(tables):
    pairs, node_profiles, links = tables
    with pytest.raises(PySparkException, match="node 9 has no profile"):
        features.pair_features(pairs, node_profiles.filter("node <> 9"), links).count()


def test_missing_group_pair_raises(tables):
    pairs, node_profiles, links = tables
    with pytest.raises(PySparkException, match="groups 0 and 0 have no link count"):
        features.pair_features(
            pairs, node_profiles, links.filter("group_hi > 0")
        ).count()


def test_split_depends_on_seed_but_not_partitioning(spark):
    pairs = spark.range(500).selectExpr("id div 20 AS node_a", "id AS node_b")
    split = rows(features.split_examples(pairs))
    assert split == rows(features.split_examples(pairs.repartition(7)))
    assert split != rows(features.split_examples(pairs, seed=1))
