"""Test the query plan properties that the corpus operators rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import rows
from tests.llm.corpora import TextGenerator, create_documents_df, assign_random_ids
from tiecast.llm import queries
from tiecast.llm.line_dedup import remove_similar_lines
from tiecast.llm.lookup import BloomFilter
from tiecast.llm.quality import judge_quality
from tiecast.llm.sampling import bounded_sample
from tiecast.llm.sharding import IndexedCorpus, read_shards
from tiecast.sources.scratch import new_scratch_path


def written_shards(docs):
    path = new_scratch_path(docs.sparkSession, "shards")
    IndexedCorpus(docs).write_shards(path, 2)
    return read_shards(docs.sparkSession, path)


@pytest.mark.parametrize(
    "operator", [judge_quality, remove_similar_lines, written_shards]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, capsys, monkeypatch, operator):
    session = spark.newSession()
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        if writer._spark is session:
            writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    docs = create_documents_df(session, assign_random_ids([TextGenerator(0).prose(4)]))
    operator(docs.selectExpr("*", "'en' AS lang", "'web' AS source")).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plans)
    # Projecting the word frequency table as a separate column would copy it into every row.
    assert "AS grades" not in plans


def test_substring_dedup_shuffles_texts_once(spark, data_dirs, capsys):
    result = queries.repeated_substrings(spark, data_dirs["small"])
    result.collect()
    result.explain("formatted")
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(20_000), "xxhash64(id)")
    matched_df = spark.range(100_000).where(bloom_filter.passes())
    ((true_positives, false_positives),) = rows(
        matched_df.selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
    )
    assert true_positives == 20_000 and false_positives < 1_600


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (bounded_sample(spark.range(0, 50_000, 1, n), 100) for n in (1, 7))
    assert len(first) == 100 and first == second
    assert len(bounded_sample(spark.range(30), 100)) == 30
