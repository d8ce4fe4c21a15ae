"""Validation rules for input rows. None of these expressions evaluates to null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tiecast.defaults import COUNTER_LIMIT, NUM_GROUPS
from tiecast.schemas import COUNTERS, GROUP_COLUMNS, ID_COLUMNS


def _any_column_matches(template: str, columns: tuple[str, ...]) -> Column:
    return expr(f"({' OR '.join(template.format(name) for name in columns)}) IS TRUE")


def row_error_conditions(num_groups: int = NUM_GROUPS) -> dict[str, Column]:
    """Map each error reason for a raw row to its condition. Spark sorts NaN above every number."""
    return {
        "null_id": _any_column_matches("{0} IS NULL", ID_COLUMNS),
        "null_group": _any_column_matches("{0} IS NULL", GROUP_COLUMNS),
        "bad_group": _any_column_matches(
            f"{{0}} < 0 OR {{0}} >= {num_groups}", GROUP_COLUMNS
        ),
        "null_counter": _any_column_matches("{0} IS NULL", COUNTERS),
        "bad_counter": _any_column_matches(
            f"{{0}} < 0 OR {{0}} >= {COUNTER_LIMIT}", COUNTERS
        ),
    }


def row_error_reason(num_groups: int = NUM_GROUPS) -> Column:
    """Return the first validation error for a raw row, or 'ok'."""
    reasons = [
        when(condition, name)
        for name, condition in row_error_conditions(num_groups).items()
    ]
    return coalesce(*reasons, lit("ok"))


def record_error_reason() -> Column:
    """Return the first validation error for a feed record, or 'ok'."""
    return when(col("event_time").isNull(), "null_time").otherwise(row_error_reason())


def is_valid_row(num_groups: int = NUM_GROUPS) -> Column:
    """Check that a raw row is valid, using a conjunction that supports Parquet predicate pushdown.

    To find invalid rows, filter on `row_error_reason` instead of negating this: file statistics
    exclude NaN, so the scan would skip files whose only invalid values are NaN.
    """
    limits = dict.fromkeys(GROUP_COLUMNS, num_groups) | dict.fromkeys(
        COUNTERS, COUNTER_LIMIT
    )
    predicates = [f"{name} IS NOT NULL" for name in (*ID_COLUMNS, *limits)]
    predicates += [
        f"{name} >= 0 AND {name} < {limit}" for name, limit in limits.items()
    ]
    return expr(" AND ".join(predicates))


def is_valid_record() -> Column:
    """Check that a feed record has an event time and passes row validation."""
    return col("event_time").isNotNull() & is_valid_row()


def has_distinct_endpoints() -> Column:
    """Check that a row has two distinct, non-null node ids. Other columns are not validated."""
    return expr("a IS NOT NULL AND b IS NOT NULL AND a <> b")


def is_timestamped_contact() -> Column:
    """Check that a feed record has an event time and two distinct node ids."""
    return col("event_time").isNotNull() & has_distinct_endpoints()


def is_reciprocated() -> Column:
    """Check that both endpoints sent at least one message."""
    has_sent_template = "{0} IS NOT NULL AND {0} >= 1 AND NOT isnan({0})"
    return expr(has_sent_template.format("c_ab")) & expr(
        has_sent_template.format("c_ba")
    )


def is_valid_change(num_groups: int = NUM_GROUPS) -> Column:
    """Check that a directory change is a delete or has a valid group id."""
    return expr(f"(removed OR group_id BETWEEN 0 AND {num_groups - 1}) IS TRUE")


def is_valid_score() -> Column:
    """Check that a suggestion row has both ids and a score that is neither null nor NaN."""
    return expr(
        "node IS NOT NULL AND candidate IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)"
    )


def is_labeled_trial() -> Column:
    """Check that a scored pair has a score in [0, 1] and a binary label."""
    return expr(
        "score IS NOT NULL AND score >= 0 AND score <= 1 AND label IS NOT NULL AND label IN (0, 1)"
    )
