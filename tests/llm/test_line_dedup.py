"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import re
from collections import Counter, defaultdict

import pytest

from tests.helpers import create_df, parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    read_table_rows,
)
from tiecast.llm import queries
from tiecast.llm.line_dedup import _LineSimilarityJoin, remove_similar_lines


def brute_force(id_text_pairs, min_percent=80):
    sizes, inverted_index, results = [], defaultdict(list), []
    for doc_id, text in sorted(id_text_pairs):
        kept_lines = []
        n_prior_lines = len(sizes)
        lines = (text or "").split("\n")
        for line in lines:
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            overlaps = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            if not any(
                100 * n >= min_percent * (len(words) + sizes[i] - n)
                for i, n in overlaps.items()
            ):
                kept_lines.append(line)
            for word in words:
                inverted_index[word].append(len(sizes))
            sizes += [len(words)] if words else []
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(sizes) - n_prior_lines,
                len(lines) - len(kept_lines),
            )
        )
    return results


def make_corpus():
    """Build clusters of lines above and below the similarity threshold, one of them very large."""
    generator = TextGenerator(2)
    small_vocab_generator = TextGenerator(3, vocabulary_size=14)
    lines = [
        small_vocab_generator.words(small_vocab_generator.random.randint(1, 12))
        for _ in range(400)
    ]
    for length in (4, 5, 9, 20, 45, 130, 300, 2_000):
        for original in (generator.words(length) for _ in range(3)):
            lines += [
                generator.edited(original, 1 + length * edit_level // 50)
                for edit_level in range(12)
            ]
    frequent_line = generator.words(18)
    lines += [generator.edited(frequent_line, 1 + i % 3) for i in range(1_600)] + [
        frequent_line
    ] * 300
    generator.random.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    return assign_random_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "p q r s\n\np  q\tr s t\r\nP Q R S\n",
            generator.prose(300),
        ]
    )


def deduplicated(spark):
    return remove_similar_lines(create_documents_df(spark, make_corpus()))


def deduplicated_loosely(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return remove_similar_lines(
        create_documents_df(spark, make_corpus()[-150:]), min_percent=60, passes=1
    )


def make_frequent_word_lines():
    """Build lines from a vocabulary so small that every word is frequent."""
    generator = TextGenerator(20, vocabulary_size=22)
    return assign_random_ids(
        [generator.words(generator.random.randint(1, 40)) for _ in range(1_800)]
    )


def deduplicated_common_words(spark):
    docs_df = create_documents_df(spark, make_frequent_word_lines())
    return remove_similar_lines(docs_df, passes=1, carry=("lines", "blank"))


def with_odd_ids(spark):
    docs = [
        (1, "a b\nc d"),
        (1, "a b\nc d"),
        (1, "e f\nb a"),
        (None, "a b"),
        (2, "c d\n \ng"),
    ]
    return remove_similar_lines(create_documents_df(spark, docs), passes=1)


def without_rows(spark):
    return remove_similar_lines(create_documents_df(spark, []), passes=1)


@parametrize_computation(deduplicated)
def test_matches_brute_force(result):
    assert rows(result) == brute_force(make_corpus())


@parametrize_computation(deduplicated_loosely)
def test_custom_threshold_without_broadcast_joins(result):
    assert rows(result) == brute_force(make_corpus()[-150:], 60)


@parametrize_computation(deduplicated_common_words)
def test_size_bands_preserve_matches_and_passthrough_columns(result):
    assert rows(result) == [
        (*row, "extra", "extra") for row in brute_force(make_frequent_word_lines())
    ]


def test_rejects_passthrough_column_that_collides_with_output(spark):
    with pytest.raises(ValueError, match="n_lines"):
        remove_similar_lines(create_documents_df(spark, []), carry=("n_lines",))


@parametrize_computation(with_odd_ids)
def test_null_and_duplicate_ids(result):
    expected = [(1, "a b\nc d", 2, 0)] * 2
    expected += [(1, "e f", 2, 1), (None, "a b", 1, 0), (2, " \ng", 2, 1)]
    assert rows(result) == sort_rows(expected)


@parametrize_computation(without_rows)
def test_empty_table(result):
    assert result.num_rows == 0


@parametrize_analyses(queries.deduplicated_lines, on=["small"])
def test_sample_data(result, data_dir):
    assert rows(result) == brute_force(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )


def test_only_long_lines_use_full_width_bitmap(scattered):
    data = [(n, 0, 0, " ".join(map(str, range(n)))) for n in (1, 96, 97)]
    lines_df = create_df(
        scattered, "doc_id long, line_no int, row_key long, line string", data
    )
    signatures_df = _LineSimilarityJoin(lines_df, 80)._signatures()
    assert rows(signatures_df.dropna(subset="odd_bits"), "size") == [(97,)]


def make_short_and_long_lines():
    """Build pairs of a line and its prefix, in either order, near the similarity threshold."""
    sizes = [(100, 80), (100, 79), (96, 120), (96, 121), (97, 96)]
    lines = [
        " ".join(f"{a}-{b}-{i}" for i in range(n)) for a, b in sizes for n in (a, b)
    ]
    return assign_random_ids(lines)


def deduplicated_across_bitmap_widths(spark):
    return remove_similar_lines(
        create_documents_df(spark, make_short_and_long_lines()), passes=1
    )


@parametrize_computation(deduplicated_across_bitmap_widths)
def test_matches_lines_across_bitmap_widths(result):
    assert rows(result) == brute_force(make_short_and_long_lines())
    assert sum(result["n_removed"].to_pylist()) == 3


def measure_join_output(spark, monkeypatch, lines):
    """Return the number of joined rows passed to the exact filters and of lines removed."""
    session = spark.newSession()
    row_counts = []
    original_candidates = _LineSimilarityJoin._candidates

    def spy_candidates(similarity_join, joined_df):
        if joined_df.sparkSession is session:
            row_counts.append(joined_df.count())
        return original_candidates(similarity_join, joined_df)

    monkeypatch.setattr(_LineSimilarityJoin, "_candidates", spy_candidates)
    result_df = remove_similar_lines(
        create_documents_df(session, assign_random_ids(lines)), passes=1
    )
    return sum(row_counts), sum(n for (n,) in rows(result_df, "n_removed"))


def test_already_matched_near_duplicates_are_not_joined_pairwise(spark, monkeypatch):
    original = TextGenerator(4).words(40)
    n_joined, n_removed = measure_join_output(
        spark, monkeypatch, [f"{original} {i}" for i in range(800)]
    )
    assert n_removed == 799 and n_joined < 20 * 800


def test_lines_with_too_many_unique_words_are_not_joined_to_cluster(spark, monkeypatch):
    original = " ".join(f"w{i}" for i in range(30))
    similar_lines = [f"{original} a{i} b{i}" for i in range(1_200)]
    dissimilar_lines = [
        " ".join([original, *(f"{i}-{j}" for j in range(7))]) for i in range(300)
    ]
    n_joined, n_removed = measure_join_output(
        spark, monkeypatch, similar_lines + dissimilar_lines
    )
    assert n_removed == 1_199 and n_joined < 20 * 1_500


def make_large_clusters():
    """Build large clusters near the threshold, plus short lines made of their frequent words."""
    generator, lines = TextGenerator(5), []
    for length, n_copies, max_edits in ((21, 2_000, 4), (140, 1_400, 22)):
        original = generator.words(length)
        lines += [
            generator.edited(original, max_edits - i % 4) for i in range(n_copies)
        ]
        frequent_words = original.split()[:8]
        lines += [
            " ".join(generator.random.sample(frequent_words, 1 + i % 6))
            for i in range(90)
        ]
        lines += [f"{word} {word}" for word in frequent_words]
    return assign_random_ids(lines)


def deduplicated_large_families(spark):
    return remove_similar_lines(
        create_documents_df(spark, make_large_clusters()), passes=1
    )


@parametrize_computation(deduplicated_large_families)
def test_skewed_join_keys_preserve_matches(result):
    assert rows(result) == brute_force(make_large_clusters())
