"""Registry of queries by name, with reference SQL for those that have a deterministic result."""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tiecast.queries import (
    cleaning,
    evaluation,
    features,
    feed,
    jobs,
    modelling,
    streams,
    structure,
    suggestions,
)

QUERY_MODULES = (
    jobs,
    cleaning,
    features,
    modelling,
    evaluation,
    suggestions,
    structure,
    feed,
    streams,
)

_SQL_DIR = files(__package__) / "sql"


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement that computes the query's expected result from the input tables.

    Reference SQL is written for clarity, not for scale.
    """
    return prepend_shared_views((_SQL_DIR / f"{name}.sql").read_text())


def prepend_shared_views(statement: str) -> str:
    """Prepend the `sql/shared` views that a statement depends on as CTEs, in dependency order."""
    views = {
        path.name.removesuffix(".sql"): path.read_text()
        for path in (_SQL_DIR / "shared").iterdir()
    }

    def find_referenced_views(sql: str) -> list[str]:
        return sorted(set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & views.keys())

    dependencies = {}
    pending = find_referenced_views(statement)
    while pending:
        view = pending.pop()
        dependencies[view] = find_referenced_views(views[view])
        pending += dependencies[view]
    if not dependencies:
        return statement
    ctes = (
        f"{view} AS (\n{views[view]})"
        for view in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
