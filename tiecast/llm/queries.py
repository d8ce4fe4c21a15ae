"""Queries that run each corpus operator on a full table, reducing large outputs to digests."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, length, sha2, size

from tiecast.llm import byte_bpe
from tiecast.llm.decontamination import find_contamination
from tiecast.llm.importance import resample_towards
from tiecast.llm.lexical_search import search_documents
from tiecast.llm.line_dedup import remove_similar_lines
from tiecast.llm.main_text import extract_main_text, fit_token_weights
from tiecast.llm.merge_rules import resolve_tokenizer_path
from tiecast.llm.near_duplicates import near_duplicate_groups
from tiecast.llm.pii import fit_span_model, redact_personal_data
from tiecast.llm.pii_candidates import STRICT_KINDS
from tiecast.llm.pii_examples import generate_synthetic_examples
from tiecast.llm.quality import judge_quality
from tiecast.llm.sharding import IndexedCorpus, read_shards
from tiecast.llm.substring_dedup import remove_repeated_substrings
from tiecast.llm.token_counts import MergeList, count_tokens
from tiecast.llm.warc import read_warc, write_warc
from tiecast.sources.scratch import new_scratch_path, scratch_scope
from tiecast.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
TRAINING_SHARDS = 16

# DuckDB reference implementation of `best_matches`, written for clarity rather than scale.
BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM texts),
bags AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM bags),
norms AS (
    SELECT doc_id, 10 + 90 * sum(tf) * n_docs // n_terms AS norm
    FROM bags, corpus GROUP BY doc_id, n_docs, n_terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM bags, corpus GROUP BY term, n_docs),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN bags USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule and outlier checks."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_token_weights(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans to redact, with counts and a digest of strict matches."""
    docs = read_table(spark, data_dir, "documents")
    redacted = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(docs))
    )

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return redacted.withColumn(
        "strict", expr("filter(spans, s -> s.strict)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(strict, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in STRICT_KINDS
        ),
        f"sha2({format_spans_sql('strict')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents, returning counts and a digest."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have a similarity of at least 0.8 to an earlier line."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's words in benchmark 13-grams and the items that they match."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, min_percent=85).drop("row_key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's record metadata."""
    warc_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), warc_path)
    return read_warc(spark, warc_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those that exceed a 512-token context."""
    tokenizer = MergeList.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.RankedVocabulary.from_file(
        resolve_tokenizer_path(ENCODING_VOCABULARY)
    )

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        packed = (np.asarray(ids.values).astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by lexical search score for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards and return each document's location, stored text size and checksum.

    Shards are balanced by row count (`law` is `rows`). Adding a shard would move most rows, so
    `grown_shard` is left null.
    """
    shards_path = new_scratch_path(spark, "shards")
    with scratch_scope(spark):
        corpus = IndexedCorpus(read_table(spark, data_dir, "documents"))
        corpus.write_shards(shards_path, TRAINING_SHARDS)
    return read_shards(spark, shards_path).selectExpr(
        "doc_id",
        "ifnull(octet_length(text), 0) + 1L AS size",
        "crc32(binary(ifnull(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample_towards(docs, target)
