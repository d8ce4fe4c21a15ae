"""Test winnowing-based contamination detection against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

from tests.helpers import create_df, parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    read_table_rows,
    with_clashing_columns,
)
from tiecast.llm import decontamination, queries
from tiecast.llm.decontamination import find_contamination

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
ITEMS_SCHEMA = "item_id long, text string"


def extract_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, text in docs:
        words = extract_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return sort_rows(results)


def make_corpus():
    generator = TextGenerator(6)
    two_word_generator = TextGenerator(7, vocabulary_size=2)
    passages = [generator.words(n) for n in (1, 2, 5, 12, 13, 14, 30, 60)]
    passages += [two_word_generator.words(150), "la " * 40, None, "", "?!"]
    items = [
        *enumerate(passages),
        (4, passages[4]),
        (100, passages[6]),
        (None, generator.words(15)),
    ]
    long_passage = passages[7].split()
    texts = [f"{generator.words(20)} {text} {generator.words(20)}" for _, text in items]
    texts += [
        " ".join(long_passage[start : start + n])
        for start in range(0, 45, 4)
        for n in (12, 13, 19)
    ]
    texts += [f"{passages[4]} {'x ' * n}" for n in (247, 248)]
    texts += [
        two_word_generator.words(400),
        "la " * 12,
        "la " * 20_000,
        "-\n".join(long_passage).title(),
    ]
    docs = assign_random_ids([*texts, *EDGE_CASE_TEXTS])
    return [*docs, docs[5], (None, passages[6]), (docs[6][0], "clean")], items


def searched(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs, items = make_corpus()
    benchmark_df = with_clashing_columns(create_df(spark, ITEMS_SCHEMA, items))
    return find_contamination(create_documents_df(spark, docs), benchmark_df)


def without_items(spark):
    return find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA, [])
    )


def without_documents(spark):
    return find_contamination(
        create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a b")])
    )


@parametrize_computation(searched)
def test_matches_brute_force(result):
    assert rows(result, *COLUMNS) == brute_force(*make_corpus())


def test_prefix_shared_by_many_items_does_not_cause_join_explosion(
    scattered, monkeypatch
):
    generator = TextGenerator(15)
    hit_counts = []
    original_confirmed_hits = decontamination._confirmed_hits

    def spy_confirmed_hits(*args):
        hits_df = original_confirmed_hits(*args)
        hit_counts.extend(
            [hits_df.count()] if hits_df.sparkSession is scattered else []
        )
        return hits_df

    monkeypatch.setattr(decontamination, "_confirmed_hits", spy_confirmed_hits)
    prefix = generator.words(20)
    docs = [(n, f"{prefix} document {generator.words(30)}") for n in range(100)]
    for n_items in (1, 300):
        items = [(n, f"{prefix} item{n} {generator.words(10)}") for n in range(n_items)]
        result_df = find_contamination(
            create_documents_df(scattered, docs),
            create_df(scattered, ITEMS_SCHEMA, items),
        )
        assert rows(result_df, *COLUMNS) == brute_force(docs, items)
    assert hit_counts[0] <= hit_counts[1] < 2 * hit_counts[0]


@parametrize_computation(without_items)
def test_empty_benchmark(result):
    assert rows(result, *COLUMNS) == [(1, 2, 0, [], False)]


@parametrize_computation(without_documents)
def test_empty_table(result):
    assert result.num_rows == 0


@parametrize_analyses(queries.benchmark_overlap, on=["medium"])
def test_sample_data(result, data_dir):
    def hash_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force(
        docs, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert rows(result) == [
        (*fields, len(ids), hash_ids(ids), contaminated)
        for *fields, ids, contaminated in expected
    ]
