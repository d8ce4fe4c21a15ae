"""Helpers for building test inputs and inspecting results."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.comparing import run_sql
from tiecast.operators.graph import BLOCK_SIZE, Graph
from tiecast.queries import catalog
from tiecast.sources.tables import create_small_dataframe


def parametrize_analyses(*analyses, on=("small", "odd", "empty")):
    """Parametrize a test by analysis and dataset, for the `result` and `data_dir` fixtures."""
    cases = [
        pytest.param(f, name, id=f"{f.__name__}-{name}")
        for f in analyses
        for name in on
    ]
    return pytest.mark.parametrize(("analysis", "data_set"), cases)


def parametrize_computation(computation):
    """Parametrize a test with a slow function that takes only a session and builds its own input.

    Otherwise behaves like `parametrize_analyses`.
    """
    return parametrize_analyses(computation, on=[None])


def create_df(spark, schema, data) -> DataFrame:
    """Create a DataFrame from tuples. The schema may be a StructType or a DDL string."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(spark, list(data), parsed_schema)


def create_links_df(spark, pairs) -> DataFrame:
    """Create a DataFrame of distinct undirected links from node pairs, dropping self-loops."""
    links = sorted({(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]})
    return create_df(spark, "node_a long, node_b long", links)


def create_graph(spark, pairs, block_size=BLOCK_SIZE) -> Graph:
    """Create a simple undirected graph from node pairs."""
    return Graph.from_links(create_links_df(spark, pairs), block_size=block_size)


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    records = zip(
        *(arrow_table[name].to_pylist() for name in columns or arrow_table.column_names)
    )
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [line for path in part_files for line in path.read_text().splitlines()]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and the shared views, returning sorted rows."""
    return rows(run_sql(data_dir, catalog.prepend_shared_views(query)))


def build_neighbor_sets(pairs) -> dict[int, set[int]]:
    """Map each linked node to its set of neighbors, ignoring self-loops."""
    neighbors = defaultdict(set)
    for a, b in pairs:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    return dict(neighbors)


def load_neighbor_sets(data_dir: str) -> dict[int, set[int]]:
    """Load the neighbor set of each linked node from a data directory."""
    return build_neighbor_sets(query_rows(data_dir, "SELECT * FROM links"))


def collect_ranked_scores(result: pa.Table) -> dict[int, dict[int, float]]:
    """Return each node's candidate scores in descending order, asserting that `rank` matches."""
    scores_by_node = defaultdict(list)
    for node, rank, candidate, score in rows(
        result, "node", "rank", "candidate", "score"
    ):
        scores_by_node[node].append((candidate, score))
        assert rank == len(scores_by_node[node])
    for entries in scores_by_node.values():
        assert entries == sorted(
            entries, key=lambda entry: (-(entry[1] or 0), entry[0])
        )
        assert len(dict(entries)) == len(entries)
    return {node: dict(entries) for node, entries in scores_by_node.items()}
