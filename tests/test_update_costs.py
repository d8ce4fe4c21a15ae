"""Tests that incremental updates read and recompute few rows and match a full rebuild."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.helpers import create_df, create_graph, create_links_df, rows
from tiecast.operators.top_candidates import compute_adamic_adar_suggestions
from tiecast.plans import publishing
from tiecast.schemas import LONG, schema
from tiecast.sources.store import Store, Table

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark.newSession(), str(tmp_path / "store"), max_layers=3)


def count_scanned_rows(df):
    """Run the query and return the total rows output by its scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("fold", [None, {"value": "sum(value)"}])
def test_compaction_merges_small_deltas_and_rewrites_table_only_for_large_ones(
    store, fold
):
    table = Table("numbers", schema(key=LONG, value=LONG), ["key"], fold=fold)
    keys_df = store.spark.range(20_000, numPartitions=1).toDF("key")
    with store.commit() as commit:
        commit.replace(table, keys_df.withColumn("value", lit(1)))

    def commit_delta(key_filter, value):
        with store.commit() as commit:
            delta_df = keys_df.filter(key_filter).withColumn("value", lit(value))
            if fold:
                commit.fold_in(table, delta_df)
            else:
                commit.upsert(
                    table, delta_df, deleted=keys_df.filter(f"key = {value - 10}")
                )
        return [Path(layer).suffix for layer in store.layers(table)]

    assert [commit_delta("key = 9", value) for value in (10, 11, 12)][-1] == [
        ".whole",
        ".gathered",
    ]
    actual = dict(rows(store.read(table)))
    assert (len(actual), actual[8], actual[9]) == (
        (20_000, 1, 34) if fold else (19_997, 1, 12)
    )
    assert [commit_delta("key >= 9", value) for value in (13, 14)][-1] == [".whole"]
    actual = dict(rows(store.read(table)))
    assert (len(actual), actual[8], actual[9]) == (
        (20_000, 1, 61) if fold else (19_995, 1, 14)
    )


def assert_lists_match_recomputation(store, links, departed=()):
    graph = create_graph(
        store.spark, [pair for pair in links if not set(pair) & set(departed)]
    )
    expected_df = compute_adamic_adar_suggestions(graph, k=3)
    assert rows(store.read(publishing.LISTS)) == rows(
        expected_df, "node", "candidate", "rank"
    )


def update(store, links, departed=(), **options):
    departed_df = create_df(store.spark, "node long", [(node,) for node in departed])
    return publishing.update_lists(
        store, create_links_df(store.spark, links), departed_df, k=3, **options
    )


def test_new_link_recomputes_only_affected_lists(store):
    ring = [(node, (node + 1) % 500) for node in range(500)]
    publishing.initialize_lists(store, create_links_df(store.spark, ring), k=3)
    assert update(store, [(10, 300), (20, 21)]) == 6
    assert_lists_match_recomputation(store, [*ring, (10, 300)])
    assert update(store, [(10, 300)]) == 0


def test_removing_and_restoring_nodes_with_large_hubs_matches_rebuild(store):
    randrange = random.Random(1).randrange
    links = [(randrange(150), randrange(150)) for _ in range(220)] + [
        (0, n) for n in range(5, 150, 9)
    ]
    publishing.initialize_lists(store, create_links_df(store.spark, links), k=3)
    update(store, [(3, 77), (8, 120)], departed=[3, 40], block_size=6)
    assert_lists_match_recomputation(store, [*links, (8, 120)], departed=[3, 40])
    update(store, [], departed=[40])
    assert_lists_match_recomputation(store, [*links, (3, 77), (8, 120)], departed=[40])
