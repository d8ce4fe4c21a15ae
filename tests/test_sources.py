"""Tests for readers, writers, atomic output and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import create_df, rows
from tiecast import schemas
from tiecast.sources import folders, parquet_files, scratch


def test_writes_requested_number_of_parquet_files(spark, tmp_path):
    parquet_files.write_parquet_table(
        spark.range(100), str(tmp_path / "out"), num_files=4
    )
    assert len(list(tmp_path.glob("out/part-*"))) == 4


def test_reads_only_requested_shards(spark, tmp_path):
    pairs_df = create_df(
        spark, schemas.PAIR_SCORES, [(1, 2, 1, 0.5, 1), (-7, 2, 1, 0.5, 93)]
    )
    parquet_files.write_pair_shards(pairs_df, str(tmp_path), [1, 2, 93])
    for part_file in tmp_path.glob("shard=1/part-*"):
        part_file.write_text("deliberately unreadable")
    assert (
        rows(parquet_files.read_pair_shards(spark, str(tmp_path), [2, 93]))
        == rows(pairs_df)[:1]
    )
    with pytest.raises(FileNotFoundError, match=r"\[3\]"):
        parquet_files.read_pair_shards(spark, str(tmp_path), [2, 3])


def test_output_is_published_atomically(spark, tmp_path):
    output_path = str(tmp_path / "out")
    with pytest.raises(KeyboardInterrupt), folders.publishing(
        spark, output_path
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []

    with folders.publishing(spark, output_path) as staging_path:
        spark.range(2).write.parquet(staging_path)
    with pytest.raises(FileExistsError), folders.publishing(spark, output_path):
        pass
    assert spark.read.parquet(output_path).count() == 2


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert scratch.get_shared_root(spark).removeprefix("file:") in file
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)


def test_cluster_never_uses_local_scratch_directory(monkeypatch):
    def make_cluster_session(file_system, **conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context, file_system=file_system)

    def fake_qualified(spark, path):
        is_stub = isinstance(spark, SimpleNamespace)
        return spark.file_system + path if is_stub else folders.qualified(spark, path)

    monkeypatch.setattr(scratch, "qualified", fake_qualified)
    configured_session = make_cluster_session(
        "file:", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_root(configured_session) == "hdfs:///shared"
    assert (
        scratch.get_shared_root(make_cluster_session("hdfs://cluster"))
        == "hdfs://cluster/tmp"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_cluster_session("file:"))
