"""Training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last return the `documents` schema and drop any extra columns. See each
operator's docstring for how it handles null and duplicate ids, null texts and empty tables. Long
texts are never truncated: each stage loads the full text, using memory linear in its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, sha2, size

from tiecast.llm import byte_bpe
from tiecast.llm.decontamination import find_contamination
from tiecast.llm.documents import DOCUMENT_COLUMNS, join_by_row, with_row_key
from tiecast.llm.line_dedup import remove_similar_lines
from tiecast.llm.merge_rules import resolve_tokenizer_path
from tiecast.llm.near_duplicates import near_duplicate_groups
from tiecast.llm.quality import MIN_WORDS, judge_quality
from tiecast.llm.queries import ENCODING_VOCABULARY, read_table
from tiecast.session import eager_shuffle_cleanup
from tiecast.sources.scratch import new_scratch_path, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts."""
    return _exclude_rejected(docs, judge_quality(docs).filter("NOT kept")).drop(
        "row_key"
    )


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become too short as a result.

    Documents with no lines removed are always kept. This includes null texts, which become empty.
    """
    n_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return (
        remove_similar_lines(docs, carry=("lang", "source"))
        .filter((col("n_removed") == 0) | (n_words >= MIN_WORDS))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group and deduplicate repeated rows.

    Documents with empty text are kept.
    """
    duplicates_df = near_duplicate_groups(docs).filter("NOT kept")
    return (
        _exclude_rejected(docs, duplicates_df)
        .dropDuplicates(["row_key", "doc_id"])
        .drop("row_key")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with `benchmark` passages."""
    overlaps_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, overlaps_df.filter("contaminated")).drop("row_key")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as `token_ids`, with a token count and a decoded-text hash for auditing."""
    vocabulary = byte_bpe.RankedVocabulary.from_file(
        resolve_tokenizer_path(ENCODING_VOCABULARY)
    )
    return byte_bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(byte_bpe.decode("token_ids", vocabulary), 256),
        }
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    keyed_df = with_row_key(docs.select(*DOCUMENT_COLUMNS))
    return join_by_row(keyed_df, rejected_df.select("doc_id", "row_key"), "left_anti")
