"""Small arithmetic helpers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

_MIN_PROBABILITY = 1e-15


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def sum_aggregates(column_names: Iterable[str]) -> list[Column]:
    """Build one `sum` aggregate per column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in column_names]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Perform floating-point division, returning 0 if the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact 64-bit integer division, truncating toward zero."""
    return call_function("div", numerator, lit(denominator))


def count_pairs(n: Column) -> Column:
    """Return the number of unordered pairs among `n` items."""
    return integer_divide(n * (n - 1), 2)


def to_millionths(value: Column) -> Column:
    """Convert a non-negative score to the nearest integer number of millionths."""
    return floor(value * 1e6 + 0.5)


def round_to_six_decimals(value: Column) -> Column:
    """Round a non-negative score to six decimals so that summation order cannot break ties.

    Spark's built-in `round` uses BigDecimal, which is too slow to call once per pair.
    """
    return to_millionths(value) / 1e6


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1 / (1 + exp(-margin))


def log_loss(score: Column, label: Column) -> Column:
    """Return the log loss (natural log) of one prediction, clipped to stay finite."""
    likelihood = when(label == 1, score).otherwise(1 - score)
    return -log(greatest(likelihood, lit(_MIN_PROBABILITY)))
