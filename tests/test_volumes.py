"""Tests that analyses limit shuffles and materialization while matching reference results."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import col

from tests.helpers import (
    create_df,
    create_graph,
    build_neighbor_sets,
    parametrize_computation,
    rows,
)
from tests.test_graph_algorithms import exact_pagerank, compute_reference_cores
from tiecast.algorithms import cores, influence
from tiecast.models import tuning
from tiecast.operators import candidates, features
from tiecast.operators.contenders import prune_to_top_k
from tiecast.operators.graph import Graph
from tiecast.operators.top_candidates import compute_adamic_adar_suggestions
from tiecast.queries import features as feature_queries
from tiecast.sources.scratch import materialize

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CLIQUE_AND_HUB = [
    *combinations(range(-2, 3), 2),
    *((2**62, n) for n in range(30)),
    (7, 8),
]
HUB_ARCS = [
    (a, b, (a + 2 * b) % 4) for link in CLIQUE_AND_HUB for a, b in (link, link[::-1])
]


@pytest.fixture
def session(spark):
    """Return a SparkSession isolated from other tests."""
    return spark.newSession()


@pytest.mark.parametrize(
    "run",
    [
        feature_queries.pair_features,
        feature_queries.standardize_examples,
        feature_queries.scaler_drift,
        feature_queries.feature_correlations,
        feature_queries.approx_feature_quantiles,
    ],
)
def test_pair_features_are_not_shuffled_or_materialized(
    scattered, data_dirs, capsys, run
):
    run(scattered, data_dirs["worked"]).explain()
    plan = capsys.readouterr().out
    assert "posexplode(partners" in plan
    assert not re.search(r"partitioning\([^)]*node_b", plan)


def test_node_attributes_of_any_magnitude_match_left_join_with_large_hub(session):
    graph = create_graph(session, CLIQUE_AND_HUB, block_size=8)
    attributes_df = graph.nodes.filter("node <> 5").selectExpr(
        "node", "-node far", "degree + 98 near"
    )
    expected_df = candidates.pair_scores(graph)
    for side in "ab":
        endpoint_df = attributes_df.toDF(
            *(f"{name}_{side}" for name in attributes_df.columns)
        )
        expected_df = expected_df.join(endpoint_df, f"node_{side}", "left")
    assert rows(
        candidates.pair_scores(graph.with_traits(attributes_df)), *expected_df.columns
    ) == rows(expected_df)


def make_random_examples(session, n_rows):
    """Generate pairs with random features and a rare label correlated with `degree_a`."""
    feature_exprs = (
        f"pmod(hash(id, '{name}'), 99) / 9 AS {name}"
        for name in features.NUMERIC_FEATURES
    )
    endpoint_exprs = (
        "id AS node_a",
        "id + 1 AS node_b",
        "id % 5 AS group_a",
        "id % 4 AS group_b",
    )
    features_df = session.range(n_rows, numPartitions=1).selectExpr(
        *endpoint_exprs, *feature_exprs
    )
    return features_df.selectExpr(
        "*", "double(pmod(hash(node_a), 100) < degree_a) AS label"
    )


@pytest.fixture
def split_sizes(session, monkeypatch):
    """Record the maximum input split size in effect for each estimator fit in the session."""
    sizes, original_fit = [], JavaEstimator._fit

    def record_and_fit(estimator, dataset):
        sizes.extend(
            [session.conf.get(MAX_PARTITION_BYTES_KEY)]
            if dataset.sparkSession is session
            else []
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(JavaEstimator, "_fit", record_and_fit)
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    return sizes


def cores_in_small_parts(spark):
    return cores.core_numbers(create_graph(spark, CLIQUE_AND_HUB), part_arcs=14)


@parametrize_computation(cores_in_small_parts)
def test_core_numbers_with_hub_spanning_multiple_partitions(result):
    assert rows(result) == compute_reference_cores(build_neighbor_sets(CLIQUE_AND_HUB))


@pytest.mark.parametrize("held_entries", [50, 10**6])
def test_pruning_retains_top_k_per_node_with_ties_and_nulls(session, held_entries):
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    choice = random.Random(3).choice
    score_values = [None, 0, 1, 2**40]
    pairs = [
        (a, b, choice(score_values), choice(score_values))
        for a, b in combinations(range(-5, 25), 2)
    ]
    pairs += [(0, 99, None, 7)]
    pairs_df = create_df(
        session, "node_a long, node_b long, x long, y long", pairs
    ).coalesce(2)
    retained = rows(prune_to_top_k(pairs_df, [col("x"), col("y")], 3, held_entries))
    entries = [
        (*endpoints, scores)
        for a, b, *scores in pairs
        for endpoints in ((a, b), (b, a))
    ]
    assert (
        all(entry in entries for entry in retained) and len(retained) < len(entries) / 2
    )
    for node in (*range(-5, 25), 99):
        for score_index in (0, 1):
            node_entries = [entry for entry in entries if entry[0] == node]
            node_entries.sort(
                key=lambda entry: (
                    entry[2][score_index] is None,
                    -(entry[2][score_index] or 0),
                    entry[1],
                )
            )
            assert all(retained.count(entry) == 1 for entry in node_entries[:3])


def ranks_in_small_parts(spark):
    arcs_df = create_df(spark, "node long, neighbor long, weight long", HUB_ARCS)
    return influence.pagerank(Graph.from_arcs(arcs_df), part_arcs=14)


@parametrize_computation(ranks_in_small_parts)
def test_pagerank_with_hub_spanning_multiple_partitions(result):
    assert dict(rows(result)) == pytest.approx(exact_pagerank(HUB_ARCS), rel=0.001)


def test_warm_start_reduces_full_passes_without_changing_report(session, monkeypatch):
    examples_df = materialize(make_random_examples(session, 150_000))
    original_totals = tuning._totals
    full_pass_counts = []

    def spy_totals(table, weights):
        full_pass_counts[-1] += table.inputFiles() == examples_df.inputFiles()
        return original_totals(table, weights)

    def run_tuning(min_rows):
        full_pass_counts.append(0)
        monkeypatch.setattr(tuning, "_totals", spy_totals)
        monkeypatch.setattr(tuning, "_MIN_ROWS_TO_REHEARSE", min_rows)
        return rows(tuning.tune_link_model(examples_df))

    np.testing.assert_allclose(run_tuning(0), run_tuning(10**9), 1e-6)
    assert 0 < full_pass_counts[0] < full_pass_counts[1]


def test_suggestions_for_many_selected_nodes_avoid_joining_paths(scattered, capsys):
    graph = create_graph(scattered, CLIQUE_AND_HUB)
    selected_nodes = [(-1,), (7,), (7,), (99,), (None,)]
    suggestions_df = compute_adamic_adar_suggestions(
        graph, 3, create_df(scattered, "node long", selected_nodes)
    )
    suggestions_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert rows(suggestions_df) == rows(
        compute_adamic_adar_suggestions(graph, 3).filter("node IN (-1, 7)")
    )
