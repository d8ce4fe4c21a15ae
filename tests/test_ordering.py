"""Tests that range-partitioned scans match window functions, even when a key spans many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    row_number,
    sort_array,
    spark_partition_id,
)

from tests.helpers import create_df, rows
from tiecast.operators import ordering


@pytest.fixture
def skewed(scattered):
    """Return a skewed DataFrame where key 5 has about half the rows and `value` is often null."""
    return scattered.range(0, 600, 1, 4).selectExpr(
        "if(id % 2 = 0, 5, id % 11) AS key",
        "hash(id) AS position",
        "if(id % 7 < 2, id, NULL) AS value",
    )


def test_row_numbers_and_counts_per_key(skewed):
    order_by = [desc("position")]
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", row_number().over(window.orderBy(order_by)), count("*").over(window)
    )
    assert rows(ordering.add_row_numbers(skewed, ["key"], order_by)) == rows(expected)


def test_running_totals_without_partition_key(skewed):
    actual = ordering.add_running_totals(skewed, [], ["position"], so_far=col("key"))
    expected = skewed.selectExpr(
        "*", "sum(key) OVER (ORDER BY position)", "sum(key) OVER ()"
    )
    assert rows(actual) == rows(expected)


def test_running_maxima_ignore_nulls(skewed):
    actual = ordering.add_running_maxima(
        skewed, ["key"], ["position"], top=col("value")
    )
    expected = skewed.selectExpr(
        "*", "max(value) OVER (PARTITION BY key ORDER BY position)"
    )
    assert rows(actual) == rows(expected)


def test_hot_key_is_ranked_across_multiple_partitions(skewed):
    ranked = ordering.add_row_numbers(skewed, ["key"], ["position"])
    key_partitions = rows(
        ranked.withColumn("task", spark_partition_id()), "key", "task"
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 5}) > 1


def test_explode_range_in_chunks(spark):
    limits = create_df(spark, "n int", [(0,), (1,), (3,), (7,), (None,)])
    actual = rows(ordering.explode_range(limits, col("n"), "i", step=3))
    assert actual == [(n, i) for n in (1, 3, 7) for i in range(1, n + 1)]


def test_split_and_concat_round_trip_with_bounded_part_size(skewed):
    sorted_positions = sort_array(collect_list("position")).alias("positions")
    split_df = ordering.split_into_parts(skewed, "key", ["position"], part_size=28)
    parts = split_df.groupBy("key", "part", "n_parts").agg(sorted_positions)
    assert max(len(values) for (values,) in rows(parts, "positions")) == 28
    concatenated = ordering.concat_parts(parts, "key", "positions")
    assert rows(concatenated) == rows(skewed.groupBy("key").agg(sorted_positions))
