"""Tests for loading and updating stored tables via the CLI, including out-of-order and repeated runs."""

import pyarrow.parquet as pq
import pytest
from tests.helpers import create_graph, query_rows, rows
from tiecast import cli
from tiecast.operators.candidates import pair_scores
from tiecast.operators.top_candidates import compute_adamic_adar_suggestions
from tiecast.plans import ingest, publishing
from tiecast.sources.store import Store
from tiecast.sources.tables import table_path

VALID_LINE = "1,2,3,4,5,6,7,8,9,10"


@pytest.fixture
def odd(data_dirs):
    return data_dirs["odd"]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def unruly_batches(odd, tmp_path):
    """Return a function that splits a table into out-of-order batch files.

    The batches are the later rows, an overlapping set of earlier rows, then the later rows again.
    """

    def write_batches(table_name, sort_key):
        table = pq.read_table(table_path(odd, table_name)).sort_by(sort_key)
        pq.write_table(table[len(table) // 3 :], tmp_path / "later")
        pq.write_table(table[: len(table) // 2], tmp_path / "earlier")
        return [str(tmp_path / batch) for batch in ("later", "earlier", "later")]

    return write_batches


def test_rejected_edge_file_can_be_reloaded(store, tmp_path):
    (tmp_path / "good.csv").write_text(VALID_LINE)
    (tmp_path / "mended.csv").write_text(f"{VALID_LINE}\nmade-up junk\n\n")
    command = ["load", "edges", str(tmp_path / "*.csv"), store.root]
    cli.main(command)
    assert store.read(ingest.EDGE_ROWS).count() == 1
    assert rows(store.read(ingest.REJECTED_FILES).drop("file_name")) == [
        (2, "made-up junk", 3, 2)
    ]

    (tmp_path / "mended.csv").write_text(f"{VALID_LINE}\n{VALID_LINE}\n")
    cli.main(command)
    assert store.read(ingest.EDGE_ROWS).count() == 3
    assert store.read(ingest.REJECTED_FILES).isEmpty()


def test_update_lists_matches_full_recompute_and_is_idempotent(spark, odd, store):
    for _ in range(2):
        cli.main(["update-lists", odd, store.root])
    assert store.last_version() == 1
    links = query_rows(
        odd,
        """FROM (SELECT * FROM links UNION SELECT node_a, node_b FROM answered_pairs)
           WHERE COLUMNS(*) NOT IN (FROM leavers)""",
    )
    expected = compute_adamic_adar_suggestions(create_graph(spark, links))
    assert rows(store.read(publishing.LISTS)) == rows(
        expected, "node", "candidate", "rank"
    )
