"""Tests for appends, upserts, deletes and atomic commits on stored tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.helpers import create_df, rows
from tiecast.schemas import LONG, STRING, schema
from tiecast.sources.store import Store, Table

KEYED_TABLE = Table("keyed", schema(key=LONG, value=STRING), ["key"])
LOG_TABLE = Table("log", KEYED_TABLE.schema)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), max_layers=3)


def commit_changes(store, records, deleted=()):
    df = create_df(store.spark, KEYED_TABLE.schema, records)
    with store.commit() as commit:
        commit.upsert(
            KEYED_TABLE,
            df,
            create_df(store.spark, "key long", [(key,) for key in deleted]),
        )
        commit.append(LOG_TABLE, df)


def test_empty_store_returns_empty_tables(store):
    assert store.is_empty()
    assert rows(store.read(KEYED_TABLE)) == []


def test_last_write_wins_before_and_after_compaction(store):
    commit_changes(store, [(1, "a"), (2, "b"), (3, "c")])
    first_snapshot_df = store.read(KEYED_TABLE)
    commit_changes(store, [(1, None)], deleted=[2, 3])
    commit_changes(store, [(3, "back")])
    assert rows(store.read(KEYED_TABLE)) == [(1, None), (3, "back")]
    assert rows(
        store.read(KEYED_TABLE, create_df(store.spark, "key long", [(2,), (3,)]))
    ) == [(3, "back")]

    commit_changes(store, [(4, "d")], deleted=[3])
    assert rows(store.read(KEYED_TABLE)) == [(1, None), (4, "d")]
    assert (len(store.layers(KEYED_TABLE)), len(store.superseded(KEYED_TABLE))) == (
        1,
        3,
    )
    assert store.read(LOG_TABLE).count() == 6
    assert rows(first_snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_commit_leaves_all_tables_unchanged(store):
    commit_changes(store, [(1, "a")])
    df = create_df(store.spark, KEYED_TABLE.schema, [(1, "b")]).repartition(1)
    with pytest.raises(Exception, match="stopped"), store.commit() as commit:
        commit.replace(KEYED_TABLE, df)
        commit.append(LOG_TABLE, df.withColumn("value", raise_error("stopped")))
    assert store.last_version() == 0
    assert rows(store.read(KEYED_TABLE)) == rows(store.read(LOG_TABLE)) == [(1, "a")]


def test_key_lookup_reads_only_matching_partition(store):
    table = Table("parted", KEYED_TABLE.schema, KEYED_TABLE.key, n_parts=8)
    with store.commit() as commit:
        commit.replace(
            table,
            create_df(store.spark, table.schema, [(key, "a") for key in range(100)]),
        )
    with store.commit() as commit:
        commit.upsert(
            table,
            create_df(store.spark, table.schema, [(key, "b") for key in range(50)]),
        )
    assert rows(store.read(table)) == [(key, "ba"[key // 50]) for key in range(100)]
    for file in Path(store.root).rglob("part-*"):
        if 7 not in pq.read_table(file)["key"].to_pylist():
            file.write_text("deliberately broken for the test")
    assert rows(store.read(table, create_df(store.spark, "key long", [(7,)]))) == [
        (7, "b")
    ]
    assert rows(store.read(table, create_df(store.spark, "key long", []))) == []


def test_removes_only_superseded_layers_from_current_run(store):
    commit_changes(store, [(1, "earlier run")])
    reopened_store = Store(store.spark, store.root)
    for value in ("replaced", "current"):
        with reopened_store.commit() as commit:
            commit.replace(
                KEYED_TABLE, create_df(store.spark, KEYED_TABLE.schema, [(1, value)])
            )
    previous_run_layer, _ = reopened_store.superseded(KEYED_TABLE)
    assert reopened_store.remove_superseded(KEYED_TABLE) == [previous_run_layer]
    assert rows(reopened_store.read(KEYED_TABLE)) == [(1, "current")]
