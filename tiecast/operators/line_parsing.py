"""Parse raw text lines, given as `file_name`, `line_no` and `line`, into typed rows."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    transform,
    translate,
    when,
)

from tiecast.functions.numeric import alias_columns
from tiecast.functions.text import PADDING, split_fields, unpad
from tiecast.schemas import COUNTERS, EDGES, INTERACTIONS
from tiecast.sources.scratch import materialize

# Patterns for valid fields. Eighteen digits always fit into 64 bits.
_ID_PATTERN = r"-?[0-9]{1,18}"
_COUNTER_PATTERN = _ID_PATTERN + r"(?:\.[0-9]+)?"
_EDGE_FIELD_PATTERN = r"[+-]?[0-9]{1,18}"


def _build_line_pattern(field_patterns: list[str]) -> str:
    return r"\A" + ",".join(
        f"[{PADDING}]*{pattern}[{PADDING}]*" for pattern in field_patterns
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the field count (`width`) and column indices (`places`) of each file's header.

    Files whose header lacks a required column are omitted.
    """
    lowercase_line = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    index_exprs = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in INTERACTIONS.names
    )
    return (
        lines.filter("line_no = 1")
        .select(
            "file_name", transform(split_fields(lowercase_line), unpad).alias("names")
        )
        .selectExpr(
            "file_name", "size(names) AS width", f"array({index_exprs}) AS places"
        )
        .filter("array_min(places) >= 0")
    )


def parse_interaction_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of CSV exports, using each file's own header.

    Adds `status` ('ok', 'bad_header', 'bad_width' or 'bad_field') and the columns of an
    interaction, which are null unless the line is 'ok'. Blank lines are skipped.
    """
    data_lines = lines.filter((col("line_no") > 1) & (unpad(col("line")) != ""))
    field_exprs = ", ".join(
        f"get(fields, places[{index}])" for index in range(len(INTERACTIONS))
    )
    valid_pattern = _build_line_pattern(
        [
            _COUNTER_PATTERN if name in COUNTERS else _ID_PATTERN
            for name in INTERACTIONS.names
        ]
    )
    status = (
        when(col("width").isNull(), "bad_header")
        .when(size("fields") != col("width"), "bad_width")
        .when(array_join("values", ",").rlike(valid_pattern + r"\z"), "ok")
        .otherwise("bad_field")
    )
    is_ok = col("status") == "ok"
    typed_columns = {
        field.name: when(is_ok, unpad(col("values")[index]).try_cast(field.dataType))
        for index, field in enumerate(INTERACTIONS)
    }
    return (
        data_lines.join(materialize(parse_file_headers(lines)), "file_name", "left")
        .withColumn("fields", split_fields("line"))
        .selectExpr("*", f"array({field_exprs}) AS values")
        .withColumn("status", status)
        .select("file_name", "line_no", "line", "status", *alias_columns(typed_columns))
    )


def validate_edge_files(lines: DataFrame) -> DataFrame:
    """Count each edge file's total and malformed lines, and find the first malformed line, if any.

    A valid line starts with ten integers; further fields are ignored.
    """
    valid_pattern = (
        _build_line_pattern([_EDGE_FIELD_PATTERN] * len(EDGES)) + r"(?:,|\z)"
    )
    checked_lines = lines.withColumn(
        "bad", ~coalesce(col("line").rlike(valid_pattern), lit(False))
    )
    validation_results = checked_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if("bad").alias("n_bad"),
        expr("min(if(bad, line_no, NULL)) AS first_bad_line_no"),
    )
    return materialize(validation_results)


def get_rejected_edge_files(
    lines: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the files with malformed lines, with the line number and text of the first one."""
    rejected_files = validation_results.filter("n_bad > 0").withColumnRenamed(
        "first_bad_line_no", "line_no"
    )
    return lines.join(rejected_files, ["file_name", "line_no"])


def parse_edge_lines(lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Parse the edges from files that have no malformed lines."""
    typed_columns = {
        name: unpad(col("fields")[index]).cast("long")
        for index, name in enumerate(EDGES.names)
    }
    return (
        lines.join(validation_results.filter("n_bad = 0"), "file_name", "left_semi")
        .withColumn("fields", split_fields("line"))
        .select("file_name", "line_no", *alias_columns(typed_columns))
    )
