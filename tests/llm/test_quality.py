"""Test quality filtering: exact text statistics, and outlier detection per language and source."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import create_df, parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    sort_rows,
    read_table_rows,
    with_clashing_columns,
)
from tiecast.llm import queries
from tiecast.llm.quality import (
    _FEATURE_RESOLUTIONS,
    COUNT_COLUMNS,
    judge_quality,
    text_statistics,
)
from tiecast.llm.robust_covariance import (
    CovarianceEstimator,
    chi_square_cdf,
    chi_square_quantile,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def make_corpus():
    """Return document rows with their expected `kept` flag. The low-quality texts are synthetic."""
    generator = TextGenerator(1)

    def make_table_text():
        return generator.prose(5).replace(" ", " | ")

    duplicate_text = make_table_text()
    cases = [(generator.prose(5), "en", "web", True) for _ in range(120)]
    cases += [(duplicate_text, "en", "web", False)] * 60
    cases += [(make_table_text(), "en", "tables", True) for _ in range(55)]
    cases += [
        (generator.prose(5).upper(), "en", "web", False),
        (generator.words(80).replace(" ", "\n"), "en", "web", False),
        ("buy it now " * 30_000, "en", "web", False),
        (generator.prose(3_000), "en", "web", True),
        (generator.prose(5), "en", "rare", True),
        (make_table_text(), "en", "rare", False),
        (generator.prose(5), None, None, True),
        (make_table_text(), None, "web", False),
    ]
    cases += [(generator.prose(5), "en", f"site {i}", True) for i in range(60)]
    cases += [
        (text, "en", None, False) for text in [*EDGE_CASE_TEXTS, "a b\n\na b\n \na b a"]
    ]
    cases = [(i, *case) for i, case in enumerate(cases)]
    return [*cases, cases[0], (None, *cases[1][1:]), (2, *cases[150][1:])]


def judged(spark):
    return judge_quality(
        with_clashing_columns(create_df(spark, SCHEMA, (c[:4] for c in make_corpus())))
    )


def judged_few(spark):
    return judge_quality(
        create_df(spark, SCHEMA, [case[:4] for case in make_corpus()[118:122]])
    )


def judged_none(spark):
    return judge_quality(create_df(spark, SCHEMA, []))


def make_sentence_texts():
    """Return texts with correlated capital and period rates, then two that break the correlation."""
    generator = TextGenerator(19)

    def make_text(capital_interval, period_interval):
        words = enumerate(generator.words(generator.random.randint(300, 900)).split())
        return " ".join(
            (word if i % capital_interval else word.capitalize())
            + "." * (i % period_interval == 0)
            for i, word in words
        )

    return [make_text(n, n) for n in [*range(3, 13)] * 30] + [
        make_text(4, 11),
        make_text(11, 4),
    ]


def judged_sentences(spark):
    docs = [(i, text, "en", "web") for i, text in enumerate(make_sentence_texts())]
    return judge_quality(create_df(spark, SCHEMA, docs))


def judged_among_copies(spark):
    generator = TextGenerator(22)
    texts = [generator.prose(5) for _ in range(300)]
    texts += [texts[0]] * 500 + [generator.edited(texts[1], 2) for _ in range(1_000)]
    sources = (
        [f"site {i % 3}" for i in range(300)] + ["site 0"] * 500 + ["site 1"] * 1_000
    )
    return judge_quality(
        create_df(spark, SCHEMA, zip(range(1_800), texts, ["en"] * 1_800, sources))
    )


def compute_reference_distances(x):
    """Compute Mahalanobis distances using reweighted minimum covariance determinant (50 random starts)."""
    n_features = x.shape[1]
    ridge = np.diag(np.square(list(_FEATURE_RESOLUTIONS.values())))

    def fit(support, support_fraction):
        scale = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, n_features), n_features + 2
        )
        covariance = scale * np.cov(x[support].T, bias=True) + ridge
        centered = x - x[support].mean(axis=0)
        return np.linalg.det(covariance), (
            centered @ np.linalg.inv(covariance) * centered
        ).sum(1)

    def run_c_steps(seed):
        fitted = fit(np.random.default_rng(seed).choice(len(x), n_features + 1), 0.5)
        for _ in range(20):
            fitted = fit(np.argsort(fitted[1])[: len(x) // 2 + 1], 0.5)
        return fitted

    _, raw_sq_distances = min(map(run_c_steps, range(50)), key=lambda fitted: fitted[0])
    return np.sqrt(
        fit(raw_sq_distances <= chi_square_quantile(0.975, n_features), 0.975)[1]
    )


def compute_feature_vector(text):
    n_words, n_chars, n_symbols, _, n_repeat_words, _ = compute_expected_counts(text)
    uppercase_ratio = sum(map(str.isupper, text)) / n_chars
    period_ratio = text.count(".") / n_chars
    ratio_features = np.arcsin(
        np.sqrt(
            [uppercase_ratio, period_ratio, 0, n_symbols, 0, n_repeat_words / n_words]
        )
    )
    return [np.log(n_chars / n_words), np.sqrt(1 / n_words), *ratio_features]


def make_points_with_outliers():
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, -2], [[4, 3], [3, 4]], 3_000)
    return np.vstack([inliers, rng.normal([14, -14], 1, (1_500, 2))])


def estimates(spark):
    points = [
        (c, (c * x).tolist()) for x in make_points_with_outliers() for c in (1, 2)
    ]
    points_df = create_df(spark, "cohort int, x array<double>", points)
    return CovarianceEstimator([0.01, 0.01]).fit(points_df)


@parametrize_computation(judged)
def test_counts_match_brute_force(result):
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text, *_ in make_corpus()
    ]
    assert rows(result, "doc_id", *COUNT_COLUMNS, "base_failed") == sort_rows(expected)


@parametrize_computation(judged)
def test_rejects_outliers_within_each_cohort(result):
    assert rows(result, "doc_id", "kept") == sort_rows(
        (case[0], case[-1]) for case in make_corpus()
    )


@parametrize_computation(judged_few)
def test_tiny_corpus_falls_back_to_base_rules(result):
    assert rows(result, "kept", "trust") == [(True, 0.006)] * 4


@parametrize_computation(judged)
def test_trust_increases_smoothly_with_cohort_size(result):
    trust_by_id = dict(rows(result, "doc_id", "trust"))
    trust_by_source = {
        case[3]: trust_by_id[case[0]]
        for case in make_corpus()
        if case[2] == "en" and case[4]
    }
    assert [
        trust_by_source[source] for source in ("site 0", "rare", "tables", "web")
    ] == [round(1 - np.exp(-((n / 40) ** 2)), 3) for n in (1, 2, 55, 124)]


@parametrize_computation(judged_sentences)
def test_rejects_multivariate_outliers_with_in_range_features(result):
    x = np.array([compute_feature_vector(text) for text in make_sentence_texts()])
    assert (x[:-2].min(axis=0) <= x[-2:]).all() and (x[-2:] <= x[:-2].max(axis=0)).all()
    assert [kept for _, kept in rows(result, "doc_id", "kept")] == [True] * 300 + [
        False
    ] * 2


@parametrize_computation(judged_sentences)
def test_distances_match_reference_implementation(result):
    expected = compute_reference_distances(
        np.array([compute_feature_vector(text) for text in make_sentence_texts()])
    )
    assert [d for _, d in rows(result, "doc_id", "distance")] == pytest.approx(
        expected, rel=0.05
    )


@parametrize_computation(judged_among_copies)
def test_duplicate_heavy_corpus_produces_no_false_outliers(result):
    assert set(rows(result, "kept")) == {(True,)}


@parametrize_computation(judged_none)
def test_empty_table(result):
    assert result.num_rows == 0


@parametrize_computation(estimates)
def test_estimates_are_robust_to_one_third_outliers(result):
    assert result.num_rows == 2
    for cohort, center, precision in rows(result, "cohort", "center", "precision"):
        covariance = np.linalg.inv(np.reshape(precision, (2, 2)))
        assert np.array(center) / cohort == pytest.approx([1, -2], abs=0.15)
        assert covariance.ravel() / cohort**2 == pytest.approx([4, 3, 3, 4], rel=0.2)


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.346, abs=1e-3)


@parametrize_analyses(queries.quality_verdicts, on=["medium"])
def test_predictions_match_held_out_labels(result, data_dir):
    texts = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert rows(result, "doc_id", *COUNT_COLUMNS, "base_failed") == [
        (i, *compute_expected_counts(t)) for i, t in texts
    ]
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    predictions = rows(result, "doc_id", "base_failed", "kept")
    is_correct = [
        kept == labels[i]
        for i, base_failed, kept in predictions
        if i in labels and not base_failed
    ]
    assert np.mean(is_correct) >= 0.99


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    hashes_df = spark.range(n_words - 2).selectExpr(
        "hash(string(id), string(id + 1), string(id + 2))"
    )
    assert hashes_df.distinct().count() < n_words - 2
    text = " ".join(map(str, range(n_words))) + " 7 8 9"
    docs = spark.createDataFrame(
        [(1, text, "en", "web")], ["doc_id", "text", "lang", "source"]
    )
    assert rows(text_statistics(docs), "n_repeat_words") == [(6,)]
