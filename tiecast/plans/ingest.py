"""Ingest text exports into typed tables, skipping files that have already been loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tiecast.operators import line_parsing
from tiecast.schemas import (
    EDGES,
    INTERACTIONS,
    LINES,
    LONG,
    STRING,
    long_fields,
    schema,
)
from tiecast.sources.scratch import materialize, scratch_scope
from tiecast.sources.store import Store, Table

_LINEAGE_SCHEMA = schema(file_name=STRING, line_no=LONG)

INTERACTION_ROWS = Table("interactions", StructType([*_LINEAGE_SCHEMA, *INTERACTIONS]))
BAD_LINES = Table(
    "bad_lines", StructType([*LINES, *schema(status=STRING)]), _LINEAGE_SCHEMA.names
)
INTERACTION_FILES = Table("interaction_files", schema(file_name=STRING))

EDGE_ROWS = Table("supplier_edges", StructType([*_LINEAGE_SCHEMA, *EDGES]))
EDGE_FILES = Table("edge_files", schema(file_name=STRING, n_lines=LONG))
REJECTED_FILES = Table(
    "refused_files",
    StructType([*LINES, *schema(**long_fields("n_lines", "n_bad"))]),
    ["file_name"],
)


def ingest_interaction_files(store: Store, lines: DataFrame) -> None:
    """Append valid lines to `INTERACTION_ROWS` and upsert invalid ones into `BAD_LINES`.

    Each invalid line is stored with its rejection reason. A file rejected for an invalid header
    can be resubmitted, which replaces its previous entries in `BAD_LINES`.
    """
    new_lines = lines.join(store.read(INTERACTION_FILES), "file_name", "left_anti")
    with scratch_scope(store.spark), store.commit() as commit:
        parsed = materialize(line_parsing.parse_interaction_lines(new_lines))
        invalid = parsed.filter("status <> 'ok'")
        previous_invalid = store.read(
            BAD_LINES, matching=new_lines.select("file_name").distinct()
        )
        commit.append(INTERACTION_ROWS, parsed.filter("status = 'ok'"))
        commit.upsert(
            BAD_LINES,
            invalid,
            deleted=previous_invalid.join(invalid, _LINEAGE_SCHEMA.names, "left_anti"),
        )
        commit.append(INTERACTION_FILES, line_parsing.parse_file_headers(new_lines))


def load_edge_files(store: Store, lines: DataFrame) -> None:
    """Append fully valid files to `EDGE_ROWS` and record the others in `REJECTED_FILES`.

    A rejected file can be resubmitted under the same name. Once accepted, it is removed from
    `REJECTED_FILES`.
    """
    new_lines = lines.join(store.read(EDGE_FILES), "file_name", "left_anti")
    with scratch_scope(store.spark), store.commit() as commit:
        validation_results = line_parsing.validate_edge_files(new_lines)
        accepted = validation_results.filter("n_bad = 0")
        rejected = line_parsing.get_rejected_edge_files(new_lines, validation_results)
        commit.append(
            EDGE_ROWS, line_parsing.parse_edge_lines(new_lines, validation_results)
        )
        commit.append(EDGE_FILES, accepted)
        commit.upsert(REJECTED_FILES, rejected, deleted=accepted)
