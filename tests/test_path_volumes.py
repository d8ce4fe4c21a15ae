"""Tests that two-hop paths are shuffled compactly and the number of paths per task is bounded."""

import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import create_df, create_graph, rows
from tiecast.functions.packing import Packing
from tiecast.operators import candidates, fans, features
from tiecast.queries import features as feature_queries
from tiecast.session import collect_aggregates

STAR_AND_TAIL = [*((0, n) for n in range(1, 30)), (29, 30), (30, 31), (7, 8)]


@pytest.mark.parametrize(
    ("values", "n_words"),
    [
        ([0], 1),
        ([0, 4, 2**21 - 1], 1),
        ([0, 1, 2**21, 2**41], 2),
        ([-(2**63), -1, 2**63 - 1], 4),
    ],
)
def test_bit_packing_is_lossless(scattered, values, n_words):
    df = create_df(scattered, "x long, y long, z long", product(values, repeat=3))
    packing = Packing.of(
        collect_aggregates(df, **{name: f"bit_or({name})" for name in "xyz"}).asDict()
    )
    packed_df = df.selectExpr(*packing.pack())
    assert len(packed_df.columns) == n_words
    assert rows(packed_df.selectExpr(*packing.unpack()), *"xyz") == rows(df)


def test_packed_profiles_match_joined_profiles_with_large_totals(scattered):
    graph = create_graph(scattered, STAR_AND_TAIL, block_size=8)
    total_exprs = (
        f"if(node % 7 = 0, {2**62} + node, node) AS {name}"
        for name in ("calls", "files")
    )
    profiles_df = graph.nodes.selectExpr(
        "node", "node % 5 group_id", "degree", "0L messages", *total_exprs
    )
    expected_df = features.attach_profiles(candidates.pair_scores(graph), profiles_df)
    assert rows(
        features.pair_scores_with_profiles(graph, profiles_df), *expected_df.columns
    ) == rows(expected_df)


@pytest.mark.parametrize(
    ("run", "arrays"),
    [
        (feature_queries.scaler_drift, {"weight", "word0"}),
        (feature_queries.feature_correlations, {"weight", "word0"}),
        (feature_queries.approx_feature_quantiles, {"weight", "word0"}),
    ],
)
def test_small_profile_is_packed_into_one_word(
    scattered, data_dirs, capsys, run, arrays
):
    run(scattered, data_dirs["worked"]).explain()
    assert set(re.findall(r"partner_(\w+)s#", capsys.readouterr().out)) == arrays


def test_paths_into_one_hub_block_span_multiple_partitions(scattered):
    graph = create_graph(scattered, [(0, n) for n in range(1, 201)], block_size=8)
    last_block_df = fans.ascending_fans(graph).filter("partners[0] = 193")
    node_partitions = rows(last_block_df.select("node_a", spark_partition_id()))
    assert [node for node, _ in node_partitions] == list(range(1, 193))
    assert len({partition_id for _, partition_id in node_partitions}) > 1


def test_partitions_average_at_most_one_million_paths(scattered):
    large_graph = replace(
        create_graph(scattered, STAR_AND_TAIL), n_arcs=10**7, n_walks=4e8
    )
    assert fans.ascending_fans(large_graph).rdd.getNumPartitions() >= 200


def test_attribute_array_is_null_when_no_block_member_has_a_value(scattered):
    sparse_attributes_df = create_df(scattered, "node long, rare long", [(31, 5)])
    blocks_df = (
        create_graph(scattered, STAR_AND_TAIL).with_traits(sparse_attributes_df).blocks
    )
    assert rows(blocks_df.dropna(subset="member_rare"), "node", "member_rare") == [
        (30, [None, 5])
    ]
