"""Tests for scoring with shuffle joins on a skewed graph, where two nodes have most candidates."""

import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.helpers import create_df, create_links_df, build_neighbor_sets, rows
from tiecast.operators import features
from tiecast.operators.lanes import Lanes
from tiecast.schemas import PAIR

FIRST, LAST = 0, 9_999
WEIGHTS = np.linspace(-0.5, 0.7, 26)

# The lowest and highest ids each reach 600 leaves in two hops, and already link to every tenth.
EDGES = [(hub, n) for n in range(1, 21) for hub in (FIRST, LAST)]
EDGES += [(1 + leaf % 20, leaf) for leaf in range(1_000, 1_600)]
EDGES += [(hub, leaf) for leaf in range(1_000, 1_600, 10) for hub in (FIRST, LAST)]
EDGES += [(FIRST, 1_000)] * 50


def get_unlinked_candidates():
    neighbors = build_neighbor_sets(EDGES)
    pairs = {
        pair
        for neighbor_set in neighbors.values()
        for pair in combinations(sorted(neighbor_set), 2)
    }
    return sorted((a, b) for a, b in pairs if b not in neighbors[a])


def get_max_task_share(pairs_df, endpoint_col, node):
    """Return the largest fraction of a node's pairs that falls in a single partition."""
    node_partitions = rows(pairs_df.select(endpoint_col, spark_partition_id()))
    partition_counts = Counter(
        partition_id for endpoint, partition_id in node_partitions if endpoint == node
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("pairs", [[], [(1, 2)]])
@pytest.mark.parametrize("edges", [[], [(1, 2)]])
def test_drop_known_edges_handles_empty_inputs(scattered, pairs, edges):
    remaining_df = features.drop_known_edges(
        create_links_df(scattered, pairs), create_links_df(scattered, edges)
    )
    assert rows(remaining_df, *PAIR) == [pair for pair in pairs if pair not in edges]


@pytest.mark.parametrize(
    ("threshold", "min_lane_rows"), [("10MB", 4), ("-1", 4), ("-1", 10**6)]
)
def test_duplicates_and_null_endpoints_are_consistent_across_join_strategies(
    scattered, threshold, min_lane_rows
):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    null_pairs = [(None, 3), (0, None), (None, None)]
    pairs = [(0, b) for b in range(-20, 60) for _ in range(1 + b % 3)] + [
        (5, 6),
        *null_pairs,
    ]
    edges = [(0, b) for b in range(-16, 80, 4)] * 2
    input_dfs = (
        create_df(scattered, "node_a long, node_b long", data)
        for data in (pairs, edges + null_pairs)
    )
    remaining_df = features.drop_known_edges(*input_dfs, min_lane_rows=min_lane_rows)
    assert Counter(rows(remaining_df)) == Counter(
        (*pair, False) for pair in pairs if pair not in edges
    )


@pytest.mark.parametrize("n_rows", [0, 300, 30_000])
def test_salted_join_splits_only_hot_key_and_preserves_rows(scattered, n_rows):
    skewed_df = scattered.range(n_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS x"
    )
    small_df = scattered.range(40).selectExpr("id div 2 AS key", "id AS y")
    (salting,) = Lanes.sampled(skewed_df, ["key"], min_rows=4)
    joined_df = salting.join(skewed_df, small_df, xxhash64("x"))
    actual = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert rows(actual, "key", "x", "y") == rows(skewed_df.join(small_df, "key"))
    partitions_per_key = Counter(key for key, _ in set(rows(actual, "key", "task")))
    assert [key for key in partitions_per_key if partitions_per_key[key] > 1] == (
        [0] if n_rows else []
    )
