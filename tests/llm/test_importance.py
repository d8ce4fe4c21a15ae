"""Test importance resampling against a pure-Python reference, and its sort against `sorted`."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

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
from tiecast.llm.importance import HashedFeatures, resample_towards
from tiecast.llm.regular_sampling import (
    _range_partition_and_merge,
    exact_ranks,
    merge_runs,
    compute_range_bounds,
)


def brute_force(
    docs, target_docs, percent=10, min_words=20, max_words=1, n_buckets=10_000
):
    def extract_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = extract_words(text)
        lengths = range(1, max_words + 1)
        ngrams = (
            words[start : start + n]
            for n in lengths
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for _, text in target_docs for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    scored = []
    for doc_id, text in docs:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            [
                doc_id,
                len(ratios),
                log_weight,
                log_weight + gumbel_noise,
                None,
                len(extract_words(text)),
            ]
        )
    eligible = [row for row in scored if row[5] >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sort_rows(map(tuple, scored))


def make_corpus():
    source_generator = TextGenerator(5)
    target_generator = TextGenerator(6, vocabulary_size=200)
    duplicate_text = target_generator.prose(3)
    texts = [source_generator.prose(2) for _ in range(300)] + [
        target_generator.prose(2) for _ in range(20)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        target_generator.words(19),
        target_generator.words(20),
        source_generator.prose(3_000),
        "ÉA éa B_b",
    ]
    docs = assign_random_ids(texts + [duplicate_text] * 10)
    docs += [*[docs[-1]] * 5, (None, duplicate_text), (None, None)]
    return docs, assign_random_ids([target_generator.prose(80), None])


def resampled(spark):
    return resample_towards(
        *(create_documents_df(spark, docs) for docs in make_corpus())
    )


def resampled_by_runs(spark):
    dfs = (create_documents_df(spark, docs) for docs in make_corpus())
    return resample_towards(
        *dfs, percent=100, min_words=0, features=HashedFeatures(3, 97)
    )


def resampled_towards_nothing(spark):
    return resample_towards(
        create_documents_df(spark, make_corpus()[0]), create_documents_df(spark, [])
    )


def resampled_nothing(spark):
    return resample_towards(
        create_documents_df(spark, []), create_documents_df(spark, make_corpus()[1])
    )


@parametrize_computation(resampled)
def test_matches_brute_force(result):
    assert rows(result) == brute_force(*make_corpus())


@parametrize_computation(resampled_by_runs)
def test_ngram_features_with_full_sample(result):
    assert rows(result) == brute_force(
        *make_corpus(), 100, min_words=0, max_words=3, n_buckets=97
    )


@parametrize_computation(resampled_towards_nothing)
def test_empty_target_uses_uniform_distribution(result):
    assert rows(result) == brute_force(make_corpus()[0], [])


@parametrize_computation(resampled_nothing)
def test_empty_table(result):
    assert result.num_rows == 0


@parametrize_analyses(queries.importance_sample, on=["medium"])
def test_sample_data(result, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert rows(result) == brute_force(
        docs, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )


@given(st.lists(st.lists(st.integers(-9, 9)), min_size=1))
def test_merged_runs_are_sorted(runs):
    merged = merge_runs([np.array(sorted(run), np.int64) for run in runs])
    assert merged.tolist() == sorted(value for run in runs for value in run)


def test_exact_ranks_handles_extreme_values_and_ties(scattered):
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    values = [-(2**63), -256, -1, 0, 1, 32, 255, 256, 2**63 - 1]
    choose = random.Random(0).choice
    pairs = [(choose(values), choose(values)) for _ in range(2_000)] + [(0, 0)] * 1_000
    ranked_df = exact_ranks(
        create_df(scattered, "a long, b long", pairs).repartition(5), run_rows=200
    )
    assert rows(ranked_df) == [
        (*pair, rank) for rank, pair in enumerate(sorted(pairs), 1)
    ]


def test_range_partitions_are_balanced_with_skewed_values(spark):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0L, xxhash64(id)) value", "id"
    )
    range_bounds = compute_range_bounds(
        skewed_df, run_rows=10_000, step=500, n_segments=20
    )
    sizes = rows(
        _range_partition_and_merge(skewed_df, 10_000, range_bounds)
        .groupBy("_segment")
        .count(),
        "count",
    )
    assert len(sizes) == 20 and max(sizes)[0] < 2 * 3_000
