"""Helpers for comparing analysis results with their reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa

from tiecast.queries import catalog
from tiecast.sources.tables import INPUT_TABLES, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory.

    The tables are loaded into DuckDB first because it relies on Parquet statistics, which omit NaN.
    """
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.read_parquet(table_path(data_dir, name)).create(name)
        return conn.sql(query).to_arrow_table()


def get_expected_result(data_dir: str, analysis_name: str) -> pa.Table:
    """Return the expected result of an analysis by running its reference SQL."""
    return run_sql(data_dir, catalog.load_reference_sql(analysis_name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if f.type != pa.float64() and not f.type.num_fields
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-8,
                1e-10,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name
