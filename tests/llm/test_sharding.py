"""Test that the permutation is bijective and that shards store every row at a deterministic position."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.helpers import parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    read_table_rows,
)
from tiecast.llm import queries
from tiecast.llm.sharding import IndexedCorpus, Permutation, ShardLayout, read_shards


def make_corpus():
    generator = TextGenerator(4)
    docs = assign_random_ids(
        [
            *(generator.prose(1) for _ in range(200)),
            *EDGE_CASE_TEXTS,
            generator.prose(2_000),
        ]
    )
    return [
        *docs,
        docs[0],
        (docs[1][0], "other"),
        (None, None),
        *[(None, "copy")] * 100,
    ]


def assert_balanced_and_contiguous(assignments, n_shards):
    assert sorted(slot * n_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )
    assert all(0 <= shard < n_shards for shard, _ in assignments)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 7, 13, 16, 17, 1_000, 10_101])
def test_permutation_is_bijective_and_round_trips(spark, size):
    for seed in range(3):
        permutation = Permutation(size, seed)
        permuted_df = spark.range(size).withColumn(
            "place", permutation.apply(col("id"))
        )
        result_rows = rows(
            permuted_df.withColumn("back", permutation.invert(col("place")))
        )
        ids, positions, recovered_ids = zip(*result_rows)
        assert tuple(sorted(positions)) == ids == recovered_ids


def test_permutation_is_uncorrelated_with_input_order_and_depends_on_seed(spark):
    position_cols = (
        Permutation(20_000, seed).apply(col("id")).alias(f"p{seed}") for seed in (0, 1)
    )
    ids, first, second = np.array(
        rows(spark.range(20_000).select("id", *position_cols))
    ).T
    for other in (ids, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.03
    cell_counts = np.array(list(Counter(zip(ids // 2_000, first % 10)).values()))
    assert ((cell_counts - 200) ** 2 / 200).sum() < 140


def test_shard_and_slot_map_back_to_row_number_in_large_corpus(spark):
    layout = ShardLayout(n_rows=10**12 + 7, n_shards=1_000, seed=5)
    assigned_df = layout.place(spark.range(0, layout.n_rows, 10**9 + 9).toDF("row_no"))
    assert (
        assigned_df.filter(
            layout.row_no(assigned_df.shard, assigned_df.slot) == assigned_df.row_no
        ).count()
        == 1_000
    )


def test_written_shards_contain_all_rows_in_slot_order(scattered, tmp_path):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    IndexedCorpus(create_documents_df(scattered, make_corpus())).write_shards(
        f"{tmp_path}/shards", 5, seed=1
    )
    shards_df = read_shards(scattered, f"{tmp_path}/shards")
    assert rows(shards_df, "doc_id", "text") == sort_rows(make_corpus())
    assert_balanced_and_contiguous(rows(shards_df, "shard", "slot"), 5)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        files = sorted(shard_dir.glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_shard_assignment_is_independent_of_input_order_and_partitioning(
    spark, scattered
):
    first = IndexedCorpus(create_documents_df(spark, make_corpus()), carry=("row_no",))
    second = IndexedCorpus(
        create_documents_df(scattered, make_corpus()[::-1]).repartition(7),
        carry=("row_no",),
    )
    assert (
        rows(first.shuffled(4))
        == rows(second.shuffled(4))
        != rows(second.shuffled(4, seed=1))
    )
    assert set(rows(first.shuffled(4), "row_no")) == {("extra",)}


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    IndexedCorpus(create_documents_df(spark, make_corpus()[:n_rows])).write_shards(
        f"{tmp_path}/shards", 16
    )
    shards_df = read_shards(spark, f"{tmp_path}/shards")
    assert rows(shards_df, "shard", "slot") == [(shard, 0) for shard in range(n_rows)]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="n_shards"):
        ShardLayout(10, 0, 0)
    with pytest.raises(ValueError, match="carried"):
        IndexedCorpus(create_documents_df(spark, []), carry=("shard",))


@parametrize_analyses(queries.shuffled_shards, on=["medium"])
def test_sample_data(result, data_dir):
    texts = [
        (i, text.encode())
        for i, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [(i, len(text) + 1, zlib.crc32(text), "rows", None) for i, text in texts]
    assert (
        rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 16)
