"""Test substring deduplication against a sliding-window reference, and suffix sorting against a naive sort."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tiecast.llm.substring_dedup import remove_repeated_substrings
from tiecast.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter

RUNS = st.tuples(st.sampled_from([b"a", b"ab", b"\xff", b"abb"]), st.integers(1, 90))


def brute_force(id_text_pairs, min_bytes=50):
    first_id_by_window, results = {}, []
    for doc_id, text in sorted(
        id_text_pairs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                first_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
                != doc_id
            ):
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                kept_bytes,
                [m.span() for m in re.finditer(b"x+", removal_mask)],
            )
        )
    return sort_rows(results)


def collect_spans(result):
    return sort_rows(
        (
            row["doc_id"],
            row["n_bytes"],
            row["kept"],
            [(s["start"], s["end"]) for s in row["spans"]],
        )
        for row in result.to_pylist()
    )


def make_corpus():
    generator = TextGenerator(5)
    passage = generator.words(30)
    long_text = generator.prose(900)
    digits = "0123456789" * 3 + "x" * 20
    texts = [
        f"{generator.words(i % 9)} {passage} {generator.words(i % 13)}"
        for i in range(80)
    ]
    texts += [
        long_text,
        generator.edited(long_text, 900),
        "a" * 70_000,
        "a" * 51,
        "ab" * 400,
        "ba" * 30,
    ]
    texts += [digits, f"<{digits}>", f"({digits[:-1]})", digits[:25], digits[25:]]
    texts += [passage] * 20 + [
        generator.words(40) * 3,
        "\0" * 60,
        "\0" * 55,
        "é" * 26,
        "é" * 25,
    ]
    id_text_pairs = assign_random_ids([*texts, *EDGE_CASE_TEXTS])
    duplicate_row = (7, generator.words(40))
    return [
        *id_text_pairs,
        duplicate_row,
        duplicate_row,
        (None, passage),
        (None, "z" * 60),
        (None, "z" * 60),
    ]


def cut(spark):
    return remove_repeated_substrings(create_documents_df(spark, make_corpus()))


def cut_in_crowded_small_packs(spark):
    return remove_repeated_substrings(
        create_documents_df(spark, make_corpus()), pack_bytes=50_000, crowd=3
    )


def cut_finely(spark):
    return remove_repeated_substrings(
        create_documents_df(spark, make_corpus()[:80]), min_bytes=13, crowd=20
    )


def without_rows(spark):
    return remove_repeated_substrings(create_documents_df(spark, []))


@parametrize_analyses(cut, cut_in_crowded_small_packs, on=[None])
def test_matches_brute_force(result):
    assert collect_spans(result) == brute_force(make_corpus())


@parametrize_computation(cut_finely)
def test_custom_min_bytes(result):
    assert collect_spans(result) == brute_force(make_corpus()[:80], 13)


@parametrize_computation(without_rows)
def test_empty_table(result):
    assert result.num_rows == 0


def test_rejects_min_bytes_below_limit(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(create_documents_df(spark, []), min_bytes=7)


@parametrize_analyses(queries.repeated_substrings, on=["small"])
def test_sample_data(result, data_dir):
    texts = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert rows(result) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, kept_bytes, spans in brute_force(texts)
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(st.lists(RUNS, min_size=1))
def test_sorted_buckets_concatenate_to_full_suffix_array(runs):
    text = b"".join(unit * count for unit, count in runs)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth=len(text))
    suffix_array = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(text)), bucket_size=64))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
