"""Test BM25 search against brute-force scoring of every document for every query item."""

import math
import re
from collections import Counter

import duckdb

from tests.helpers import create_df, parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    with_clashing_columns,
)
from tiecast.llm import queries
from tiecast.llm.lexical_search import _BlockSearcher, search_documents
from tiecast.sources.tables import table_path

ITEMS_SCHEMA = "item_id string, text string"


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(docs, items, k=10, saturation=8, b=90):
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := Counter(extract_terms(text)))
    ]
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(term_freqs, query_terms):
        length_norm = 100 - b + b * term_freqs.total() * len(doc_term_freqs) // n_terms
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + saturation * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    results = []
    for item_id, text in set(items):
        query_terms = set(extract_terms(text))
        top_k = sorted(
            (-bm25_score(term_freqs, query_terms), i)
            for i, term_freqs in doc_term_freqs
            if i is not None
        )[:k]
        results += [
            (item_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
            if neg_score < 0
        ]
    return sort_rows(results)


def make_corpus():
    generator = TextGenerator(3, vocabulary_size=300)
    duplicate_text = generator.prose(2)
    texts = (
        [generator.prose(1 + n % 4) for n in range(150)]
        + [duplicate_text] * 90
        + EDGE_CASE_TEXTS
    )
    # Two equivalence classes score the same for "tie", so their members must be interleaved.
    texts += [f"Tie {side} own{n}" for n in range(15) for side in ("left", "right")]
    texts += [generator.prose(3_000), "ÉCLAIR under_score", "éclair UNDER-score"]
    docs = assign_random_ids(texts)
    query_texts = [generator.words(8) for _ in range(30)] + EDGE_CASE_TEXTS
    query_texts += [
        duplicate_text,
        generator.prose(300),
        "tie TIE",
        "left right",
        "Éclair score",
        "nowhere",
    ]
    items = [(f"item {n}", text) for n, text in enumerate(query_texts)]
    return [*docs, docs[3], (None, duplicate_text)], [
        *items,
        items[0],
        (None, "tie"),
        ("item 1", "one"),
    ]


def search(spark, docs, items, **options):
    items_df = with_clashing_columns(create_df(spark, ITEMS_SCHEMA, items))
    return search_documents(create_documents_df(spark, docs), items_df, **options)


def searched(spark):
    return search(spark, *make_corpus())


def searched_in_blocks(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return search(
        spark,
        *make_corpus(),
        k=3,
        saturation_tenths=12,
        length_percent=75,
        block_bytes=2_000,
    )


def searched_for_a_word_of_all(spark):
    return search(
        spark, [(n, f"the {n}") for n in range(600)], [("a", "the"), ("b", "the 7")]
    )


def searched_no_documents(spark):
    return search(spark, [], make_corpus()[1])


def searched_for_nothing(spark):
    return search(spark, make_corpus()[0], [])


@parametrize_computation(searched)
def test_matches_brute_force(result):
    assert rows(result) == brute_force(*make_corpus())


@parametrize_computation(searched_in_blocks)
def test_matches_brute_force_with_small_blocks_and_batches(result):
    assert rows(result) == brute_force(*make_corpus(), k=3, saturation=12, b=75)


@parametrize_computation(searched_for_a_word_of_all)
def test_excludes_zero_scores(result):
    assert rows(result, "item_id", "rank", "doc_id") == [("b", 1, 7)]


@parametrize_analyses(searched_no_documents, searched_for_nothing, on=[None])
def test_empty_tables(result):
    assert result.num_rows == 0 and result.column_names == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_hash_collisions_do_not_merge_equivalence_classes(spark):
    bags = [(n, 100, b"same", 1) for n in range(40)] + [
        (50, 100, b"else", 1),
        (60, 99, b"same", 1),
    ]
    bags_df = create_df(
        spark, "doc_id long, norm long, bag binary, bag_hash long", bags
    ).repartition(5)
    classes_df = _BlockSearcher(bags_df, 3, 8, 90)._classes(bags_df)
    assert rows(classes_df, "members") == [([0, 1, 2],), ([50],), ([60],)]


@parametrize_analyses(queries.best_matches, on=["medium"])
def test_sample_data_matches_reference_sql(result, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dir, name)).create(name)
        expected = conn.sql(queries.BEST_MATCHES_SQL).to_arrow_table()
    assert result.schema.types == expected.schema.types
    assert rows(result) == rows(expected)
