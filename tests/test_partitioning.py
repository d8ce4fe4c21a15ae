"""Tests that shards are balanced, near a local optimum, and no worse than a community baseline."""

import math
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import get_expected_result
from tests.helpers import (
    create_graph,
    build_neighbor_sets,
    load_neighbor_sets,
    parametrize_computation,
    parametrize_analyses,
    rows,
)
from tiecast import cli
from tiecast.algorithms.partitioning import balanced_shards
from tiecast.plans.sharded_graph import ShardedGraph
from tiecast.queries import structure

# Four 10-node cliques with interleaved ids, plus a hub linked to every member and to 30 leaves.
CLIQUES = [
    pair for first in range(1, 5) for pair in combinations(range(first, 41, 4), 2)
]
CLIQUES += [(0, node) for node in range(1, 71)]


def check_invariants(result, neighbors, num_shards=100, restless_percent=1):
    """Validate the output columns and limits, and return the sum of intra-shard link counts."""
    shard_by_node = dict(rows(result, "node", "shard"))
    n_nodes = len(neighbors)
    sizes = Counter(shard_by_node.values())
    min_size = 9 * n_nodes // (10 * num_shards)
    max_size = math.ceil(11 * n_nodes / (10 * num_shards))
    assert set(sizes) <= set(range(num_shards))
    assert all(min_size <= sizes[shard] <= max_size for shard in range(num_shards))
    expected, n_improvable = [], 0
    for node in sorted(neighbors):
        node_shard, link_counts = shard_by_node[node], Counter(
            shard_by_node[neighbor] for neighbor in neighbors[node]
        )
        expected.append(
            (
                node,
                len(neighbors[node]),
                node_shard,
                sizes[node_shard],
                link_counts[node_shard],
            )
        )
        better_shards = [
            shard
            for shard in link_counts
            if link_counts[shard] > link_counts[node_shard] and sizes[shard] < max_size
        ]
        n_improvable += bool(better_shards) and sizes[node_shard] > min_size
    assert rows(result) == expected
    assert 100 * n_improvable <= restless_percent * n_nodes
    return sum(row[-1] for row in expected)


@parametrize_analyses(structure.partition_graph)
def test_partitioning_satisfies_invariants_and_is_no_worse_than_baseline(
    result, data_dir
):
    neighbors = load_neighbor_sets(data_dir)
    sorted_nodes = rows(
        get_expected_result(data_dir, "label_communities"), "community", "node"
    )
    baseline_shards = {
        node: 100 * index // len(sorted_nodes)
        for index, (_, node) in enumerate(sorted_nodes)
    }
    baseline_links = sum(
        baseline_shards[node] == baseline_shards[neighbor]
        for node in baseline_shards
        for neighbor in neighbors[node]
    )
    assert check_invariants(result, neighbors) >= baseline_links


def circles_in_four_shards(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return balanced_shards(
        create_graph(spark, CLIQUES, block_size=16), 4, restless_percent=0
    )


@parametrize_computation(circles_in_four_shards)
def test_reaches_local_optimum_with_large_hub(result):
    check_invariants(
        result, build_neighbor_sets(CLIQUES), num_shards=4, restless_percent=0
    )


def test_reading_one_shard_skips_other_shards(spark, data_dirs, tmp_path):
    command = [
        "partition",
        data_dirs["worked"],
        f"{tmp_path}/graph",
        "--num-shards",
        "3",
    ]
    cli.main(command)
    with pytest.raises(FileExistsError):
        cli.main(command)
    sharded_graph = ShardedGraph(spark, f"{tmp_path}/graph")
    neighbors = load_neighbor_sets(data_dirs["worked"])
    check_invariants(sharded_graph.nodes().toArrow(), neighbors, num_shards=3)
    for file in tmp_path.glob("graph/adjacency/shard=[02]/part-*"):
        file.write_text("deliberately broken for the test")
    shard_nodes = [
        node
        for node, shard in rows(sharded_graph.nodes(), "node", "shard")
        if shard == 1
    ]
    adjacency_lists = rows(sharded_graph.adjacency([1]), "node", "neighbors")
    assert adjacency_lists == [(node, sorted(neighbors[node])) for node in shard_nodes]
