"""Helpers for normalizing document tables and joining operator results back to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Combined with `doc_id`, this distinguishes rows even when ids are null or duplicated.
ROW_KEY = "xxhash64(bigint(doc_id), coalesce(string(text), ''))"


def select_id_and_text(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns` to avoid column name collisions.

    Null text is replaced with an empty string.
    """
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text", *extra_columns
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a `row_key` column containing a hash of `doc_id` and `text`."""
    return docs.withColumn("row_key", expr(ROW_KEY))


def join_by_row(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames on `doc_id` and `row_key`, treating null ids as equal."""
    renamed_right = right.withColumnsRenamed(
        {"doc_id": "their_id", "row_key": "their_key"}
    )
    join_condition = expr("row_key = their_key AND coalesce(doc_id = their_id, true)")
    return left.join(renamed_right, join_condition, how).drop("their_id", "their_key")
