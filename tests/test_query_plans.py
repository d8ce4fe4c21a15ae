"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import create_graph, rows
from tiecast.operators import candidates
from tiecast.operators.joins import tiled_join
from tiecast.plans.backfill import split_by_arrival
from tiecast.queries import cleaning, evaluation, features, inputs
from tiecast.session import broadcast_if_small, estimate_task_count
from tiecast.sources.scratch import materialize
from tiecast.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    """Return a function that renders a DataFrame's physical plan as text, root operator first."""

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("run", [features.pair_features, evaluation.f1_by_threshold])
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    scattered, data_dirs, plan_of, run
):
    plan = plan_of(run(scattered, data_dirs["small"]))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_shards_need_no_shuffle_after_exploding_paths(scattered, data_dirs, plan_of):
    pairs_df = candidates.generate_candidates(
        inputs.load_graph(scattered, data_dirs["odd"])
    )
    plan = plan_of(pairs_df)
    assert "Exchange" not in plan[: plan.index("posexplode(partners")]
    shard_partitions = rows(pairs_df.select("shard", spark_partition_id()).distinct())
    assert len(shard_partitions) == len(dict(shard_partitions))


def test_high_degree_node_paths_span_multiple_partitions(scattered):
    edges = [(0, n) for n in range(1, 50)] + [(n, 100 + n) for n in range(1, 50)]
    pairs_df = candidates.pair_scores(create_graph(scattered, edges, block_size=8))
    node_partitions = rows(pairs_df.select("node_a", spark_partition_id()))
    assert (
        len({partition_id for node, partition_id in node_partitions if node == 0}) > 1
    )


def test_resolve_groups_uses_one_shuffle_with_partial_aggregation(
    spark, data_dirs, plan_of
):
    plan = plan_of(cleaning.resolve_groups(spark, data_dirs["small"]))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
    assert "partial_sum" in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dirs, plan_of):
    links_plan = plan_of(inputs.links(spark, data_dirs["small"]), "formatted")
    assert "ReadSchema: struct<a:bigint,b:bigint>" in links_plan
    feed_df = load_table(spark, data_dirs["small"], "interaction_feed")
    batch_plan = plan_of(split_by_arrival(feed_df, "logged_at")[0], "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(logged_at", batch_plan)


def test_broadcasts_only_small_tables(spark, plan_of):
    df = spark.range(10**12)
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(df, 1000), "id"))
    assert "Broadcast" not in plan_of(df.join(broadcast_if_small(df, 10**8), "id"))
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(df, 1000, array_bytes=10**10), "id")
    )


def test_respects_lower_broadcast_threshold(scattered, plan_of):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = scattered.range(10**12)
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(df, 100), "id"))
    assert "Broadcast" not in plan_of(df.join(broadcast_if_small(df, 1000), "id"))


def test_task_count_scales_with_row_count(spark):
    task_counts = [estimate_task_count(spark, n_rows) for n_rows in (0, 10**7, 10**13)]
    assert 1 < task_counts[0] < task_counts[1] < task_counts[2]


def test_tiled_join_matches_inner_join_and_splits_hot_key(scattered):
    left_df = scattered.range(60).selectExpr(
        "if(id < 50, 0, id) AS key", "id % 45 AS x"
    )
    right_df = scattered.range(10, 70).selectExpr(
        "if(id < 55, 0, id) AS key", "id AS y"
    )
    actual = (
        tiled_join(left_df, right_df, "key", 8)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert rows(actual, "key", "x", "y") == rows(left_df.join(right_df, "key"))
    assert (
        len(
            {
                partition_id
                for key, partition_id in rows(actual, "key", "task")
                if key == 0
            }
        )
        > 1
    )
