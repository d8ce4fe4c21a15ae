"""Test that partial top-k keeps each key's true top-k rows and bounds the input to the final top-k."""

from tests.helpers import rows
from tiecast.llm.shuffles import partial_top_k
from tiecast.operators.ordering import top_k


def test_partial_top_k_keeps_top_rows_and_is_bounded_regardless_of_partition_count(
    spark,
):
    df = spark.range(0, 3_000, 1, 150).selectExpr(
        "if(id % 3 = 0, 0, id) key", "hash(id) value"
    )
    candidates_df = partial_top_k(df, ["key"], ["value"], 2).drop("heat")
    assert rows(top_k(candidates_df, ["key"], ["value"], 2)) == rows(
        top_k(df, ["key"], ["value"], 2)
    )
    assert candidates_df.filter("key = 0").count() == 2 * 64
