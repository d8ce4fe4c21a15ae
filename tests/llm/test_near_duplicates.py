"""Test near-duplicate grouping against an all-pairs reference, and check sketch accuracy."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    read_table_rows,
)
from tiecast.llm import queries
from tiecast.llm.arrays import lengths_to_offsets
from tiecast.llm.near_duplicates import _CandidateVerifier, near_duplicate_groups
from tiecast.llm.sketches import Banding, fast_sketches

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(id_text_pairs, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in id_text_pairs:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        n_shared = len(set_a & set_b)
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(set_a) + len(set_b) - n_shared
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )


def make_corpus():
    """Build a corpus with near-threshold variants, an edit chain, exact duplicates and a shared passage."""
    generator = TextGenerator(4)
    base_text = generator.words(120)
    passage = generator.words(90)
    long_text = generator.words(60_000)
    texts = [base_text] * 40 + [
        generator.edited(base_text, 1 + i % 6) for i in range(150)
    ]
    texts += [generator.edited(text, 1) for text in texts[-40:]]
    texts += [f"{passage} {generator.words(4 + i)}" for i in range(40)]
    texts.append(generator.words(150))
    for _ in range(40):
        texts.append(generator.edited(texts[-1], 3))
    texts += [
        long_text,
        generator.edited(long_text, 200),
        "TWO\twords ",
        "É b c",
        "é b c",
    ]
    return assign_random_ids([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])


def grouped_in_small_blocks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return near_duplicate_groups(
        create_documents_df(spark, make_corpus()), 3, 85, block_size=16
    )


def grouped(spark):
    return near_duplicate_groups(create_documents_df(spark, make_corpus()))


def make_templated_pages(n_pages):
    """Return a 150-word template and pages that each add 25 words, so no pair meets the threshold."""
    generator = TextGenerator(16)
    template = generator.words(150)
    return template, [f"{template} {generator.words(25)}" for _ in range(n_pages)]


def make_templated_near_duplicates():
    """Build templated pages, some with page-specific text short or similar enough to be near-duplicates."""
    (template, texts), generator, small_vocab_generator = (
        make_templated_pages(150),
        TextGenerator(17),
        TextGenerator(18, vocabulary_size=3),
    )
    texts += [f"{template} {generator.words(10 + n % 9)}" for n in range(27)]
    texts += [
        f"{small_vocab_generator.words(60)} {template} {generator.words(9)}"
        for _ in range(60)
    ]
    return assign_random_ids(texts + [generator.edited(text, 4) for text in texts[:30]])


def grouped_templates(spark):
    return near_duplicate_groups(
        create_documents_df(spark, make_templated_near_duplicates()),
        3,
        85,
        block_size=4,
    )


def with_odd_ids(spark):
    input_rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "a b"),
        (None, "c"),
        (2, "d"),
        (1, "d"),
        (None, None),
    ]
    return near_duplicate_groups(create_documents_df(spark, input_rows))


def without_rows(spark):
    return near_duplicate_groups(create_documents_df(spark, []))


@parametrize_computation(grouped_in_small_blocks)
def test_finds_matches_across_blocks(result):
    assert rows(result, *COLUMNS) == brute_force(make_corpus(), 3, 85)


@parametrize_computation(grouped)
def test_defaults_match_brute_force(result):
    assert rows(result, *COLUMNS) == brute_force(make_corpus(), 5, 80)


@parametrize_computation(grouped_templates)
def test_prefix_filter_keeps_all_matches_among_templated_pages(result):
    assert rows(result, *COLUMNS) == brute_force(
        make_templated_near_duplicates(), 3, 85
    )


def test_shuffled_set_count_scales_linearly_for_templated_pages(spark, monkeypatch):
    session = spark.newSession()
    original_connect = _CandidateVerifier._connect
    shuffled_counts = []

    def count_and_connect(verifier, tiles, sets):
        if tiles.sparkSession is session:
            shuffled_counts[-1] += tiles.count()
        return original_connect(verifier, tiles, sets)

    monkeypatch.setattr(_CandidateVerifier, "_connect", count_and_connect)
    for n_pages in (1_000, 4_000):
        shuffled_counts.append(0)
        groups_df = near_duplicate_groups(
            create_documents_df(
                session, assign_random_ids(make_templated_pages(n_pages)[1])
            ),
            3,
            85,
        )
        assert groups_df.filter("kept").count() == n_pages
    assert shuffled_counts[1] <= 5 * shuffled_counts[0]


@parametrize_computation(with_odd_ids)
def test_null_and_duplicate_ids(result):
    expected = [(2, 2, True), (None, None, True)] * 2
    expected += [(None, 2, False), (2, 1, False), (1, 1, True)]
    assert rows(result, "doc_id", "component_id", "kept") == sort_rows(expected)


@parametrize_computation(without_rows)
def test_empty_table(result):
    assert result.num_rows == 0


@parametrize_analyses(queries.near_duplicates, on=["small"])
def test_sample_data(result, data_dir):
    assert rows(result) == brute_force(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 3, 85
    )


def make_set_pairs(n_pairs, n_union, n_shared):
    union = (
        np.random.default_rng(0)
        .integers(0, 2**63, (n_pairs, n_union))
        .astype(np.uint64)
    )
    elements = np.hstack([union, union[:, :n_shared]]).ravel()
    return elements, lengths_to_offsets(np.tile([n_union, n_shared], n_pairs))


@pytest.mark.parametrize(("n_union", "n_shared"), [(2, 1), (20, 17), (2_000, 1_200)])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(n_union, n_shared):
    sketches = fast_sketches(*make_set_pairs(300, n_union, n_shared), n_bins=128)
    assert sketches.max() < np.iinfo(np.uint64).max
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    similarity = n_shared / n_union
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 1.1 * np.sqrt(similarity * (1 - similarity) / 128)


def test_lsh_banding_finds_pairs_at_threshold():
    buckets = Banding.for_similarity(0.85).buckets(*make_set_pairs(5_000, 40, 34))
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
