"""Tests that streaming jobs resume after stopping before or after a commit, on unordered input."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_expected_result
from tests.helpers import query_rows, rows
from tiecast import cli
from tiecast.operators.suggestions import rank_suggestions
from tiecast.schemas import FEED
from tiecast.sources.store import Store
from tiecast.sources.tables import table_path
from tiecast.streaming import links, traffic


class CrashingStore(Store):
    """A store that simulates a crash just before or just after committing batch 1."""

    def __init__(self, spark, root, crash_after_commit):
        super().__init__(spark, root)
        self.after_publishing = crash_after_commit

    @contextmanager
    def commit(self, label=None):
        is_second_commit = self.last_version() == 0
        with super().commit(label) as commit:
            yield commit
            if is_second_commit and not self.after_publishing:
                raise OSError("stopped")
        if is_second_commit:
            raise OSError("stopped")


def write_input_files(data_dir, table_name, input_dir):
    """Split an unordered table into three Parquet files and return their directory."""
    input_dir.mkdir()
    table = pq.read_table(table_path(data_dir, table_name))
    for file_index in range(3):
        pq.write_table(table[file_index::3], input_dir / f"{file_index}.parquet")
    return str(input_dir)


def test_invalid_records_are_quarantined_once(spark, data_dirs, tmp_path):
    input_dir = write_input_files(data_dirs["odd"], "interaction_feed", tmp_path / "in")
    store_root = f"{tmp_path}/out"
    cli.main(["stream", "clean_edges", input_dir, store_root, "--files-per-batch", "2"])
    assert rows(
        Store(spark, store_root).read(traffic.QUARANTINE), "record_id"
    ) == query_rows(
        data_dirs["odd"],
        "SELECT record_id FROM interaction_feed EXCEPT SELECT record_id FROM valid_records",
    )


def test_restart_processes_only_new_requests(spark, data_dirs, tmp_path):
    requests = pq.read_table(table_path(data_dirs["odd"], "pair_requests"))
    store_root = f"{tmp_path}/out"
    (tmp_path / "in").mkdir()
    command = [
        "stream",
        "score_requests",
        f"{tmp_path}/in",
        store_root,
        "--data-dir",
        data_dirs["odd"],
    ]
    for file_index in range(2):
        pq.write_table(
            requests[file_index::2], tmp_path / "in" / f"{file_index}.parquet"
        )
        cli.main(command)
    responses_df = Store(spark, store_root).read(links.ANSWERS)
    assert_same_rows(
        responses_df.toArrow(),
        get_expected_result(data_dirs["odd"], "stream_score_requests"),
    )
