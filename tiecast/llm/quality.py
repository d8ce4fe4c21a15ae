"""Quality filtering: fixed thresholds, then robust outlier detection per language and source.

Uses only DataFrame operations. Texts are read once, and the model is fitted on their statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from tiecast.llm.documents import select_id_and_text, with_row_key
from tiecast.llm.robust_covariance import CovarianceEstimator
from tiecast.session import collect_aggregates, eager_shuffle_cleanup
from tiecast.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each variance-stabilized feature to a standard deviation that regularizes the fitted one.
# Length is excluded because long documents are not low quality. The first four features vary in all
# prose, so their regularization only keeps the covariance invertible. The rest are exactly zero in
# the most typical half of a cohort, so the fit alone cannot tell how much of them is acceptable.
_FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.002,
    "sqrt(n_lines / n_words)": 0.002,
    "asin(sqrt(least(n_capitals / word_chars, 1)))": 0.002,
    "asin(sqrt(least(n_punctuation / word_chars, 1)))": 0.002,
    "asin(sqrt(least(n_digits / word_chars, 1)))": 0.05,
    "sqrt(n_symbols / n_words)": 0.03,
    "asin(sqrt(n_dup_lines / n_lines))": 0.1,
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
}

# Cohort hierarchy: language and source, language, whole corpus. Null counts as a distinct value.
_COHORTS_SQL = "array(to_json(array(lang, source)), to_json(array(lang)), '[]')"

_FAMILY_WORDS = 6
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the quality rules. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by trigrams that occur more than once in the text. `family` is a MinHash-style
    fingerprint of the words at the lowest-hash window, shared by exact and most near duplicates.
    """
    key_columns = ("doc_id", "row_key", "lang", "source")
    texts = with_row_key(
        select_id_and_text(docs, "string(lang) AS lang", "string(source) AS source")
    )
    tokenized = texts.selectExpr(
        *key_columns,
        "text",
        f"regexp_extract_all(text, r'{_WORD_CHAR_PATTERN}+', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHAR_PATTERN}') AS lines",
    )
    neighbors = "get(windows, n - 1).gram, get(windows, n + 1).gram"
    repeated_windows = f"filter(windows, (w, n) -> w.gram IN ({neighbors}))"
    covered_positions = f"array_distinct(flatten(transform({repeated_windows}, w -> array(w.i, w.i + 1, w.i + 2))))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size({covered_positions})",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_punctuation": r"regexp_count(text, r'[^\p{L}\s\p{M}0-9]')",
        "n_digits": "regexp_count(text, '[0-9]')",
    }
    fingerprint = f"xxhash64(slice(words, int(get(codes, 0) & {2**31 - 1}) + 1, {_FAMILY_WORDS})) family"
    return _with_candidate_repeat_windows(tokenized).selectExpr(
        *key_columns,
        fingerprint,
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
    )


def _with_candidate_repeat_windows(tokenized: DataFrame) -> DataFrame:
    """Add `windows`, the trigrams whose hash occurs more than once, sorted by their words.

    Sorting hashes with the position packed into the low 32 bits is much cheaper than sorting strings.
    """
    code = "shiftleft(bigint(hash(word, get(words, i + 1), get(words, i + 2))), 32) | i"
    neighbors = "shiftright(get(codes, n - 1), 32), shiftright(get(codes, n + 1), 32)"
    candidates = f"filter(codes, (code, n) -> shiftright(code, 32) IN ({neighbors}))"
    positions = f"transform({candidates}, code -> int(code & {2**31 - 1}))"
    window = "struct(concat_ws(' ', words[i], get(words, i + 1), get(words, i + 2)) gram, i AS i)"
    hashed = tokenized.withColumn(
        "codes", F.expr(f"sort_array(transform(words, (word, i) -> {code}))")
    )
    return hashed.withColumn(
        "windows", F.expr(f"sort_array(transform({positions}, i -> {window}))")
    )


def judge_quality(
    docs: DataFrame, max_distance: float = 12, trusted_size: int = 40
) -> DataFrame:
    """Apply the quality rules and outlier detection to each row of `docs`.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, `distance`, `trust` and `row_key`.

    A document fails the base rules if it has fewer than 50 words or over half of them are repeated.
    The rest are kept unless their Mahalanobis `distance` from the minimum covariance determinant
    estimate for their language and source exceeds `max_distance`. The default is far above the
    quantiles for normally distributed data, because short texts make the features heavy-tailed.

    Each group of near duplicates (`family`) is fitted as a single point so that the fit does not
    collapse onto it. Small samples give poor estimates, so an estimate from n points gets the weight
    `trust` = 1 - exp(-(n / `trusted_size`)^2), and the language-level estimate gets the remainder.
    Languages are likewise shrunk toward the whole corpus, and a tiny corpus toward a prior wide
    enough to reject nothing.

    Null or empty texts have no words and fail. A null language or source is a distinct value. Rows
    with null or duplicate ids are each counted and evaluated, and identical rows get the same
    result. Other columns are ignored, and empty input gives empty output. Each text is tokenized
    whole, using memory linear in its length; only its counts are passed downstream.
    """
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    estimator = CovarianceEstimator(list(_FEATURE_RESOLUTIONS.values()))
    with eager_shuffle_cleanup(docs.sparkSession):
        statistics = materialize(text_statistics(docs)).selectExpr(
            "*",
            f"{fails_base_rules} AS base_failed",
            f"if({fails_base_rules}, NULL, array({', '.join(_FEATURE_RESOLUTIONS)})) AS x",
            f"transform({_COHORTS_SQL}, name -> xxhash64(name)) AS cohorts",
        )
        eligible = statistics.filter("NOT base_failed")
        centroids = materialize(_compute_family_centroids(eligible))
        fits = materialize(estimator.fit(centroids.select("cohort", "x")))
        cohort_weights = materialize(
            _compute_cohort_weights(eligible, centroids, trusted_size)
        )
        n_groups = collect_aggregates(cohort_weights, n="count_if(breadth = 0)").n
        blended_fits = materialize(estimator.blend(cohort_weights.join(fits, "cohort")))
    with_cohort = statistics.withColumn("cohort", col("cohorts")[0])
    return estimator.with_distances(with_cohort, blended_fits, n_groups).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"NOT base_failed AND squared_distance <= {max_distance**2}D AS kept",
        "round(sqrt(squared_distance), 3) AS distance",
        "if(base_failed, NULL, round(trust, 3)) AS trust",
        "row_key",
    )


def _compute_family_centroids(statistics: DataFrame) -> DataFrame:
    """Compute the mean feature vector `x` and the count `n_members` per `cohort` and `family`."""
    means = (avg(col("x")[axis]) for axis in range(len(_FEATURE_RESOLUTIONS)))
    return (
        statistics.selectExpr("explode(cohorts) AS cohort", "family", "x")
        .groupBy("cohort", "family")
        .agg(array(*means).alias("x"), count("*").alias("n_members"))
    )


def _compute_cohort_weights(
    statistics: DataFrame, centroids: DataFrame, trusted_size: int
) -> DataFrame:
    """Compute `trust` weights for each language and source cohort (`own`) and its ancestors.

    Some near duplicates get a different fingerprint and still shrink the fitted covariance. Where a
    parent cohort exists, the covariance weight is therefore scaled by the ratio of distinct
    fingerprints to documents.
    """
    weights = centroids.groupBy("cohort").agg(
        F.expr(f"1 - exp(-pow(count(*) / {trusted_size}, 2)) AS trust"),
        F.expr("count(*) / sum(n_members) AS variety"),
    )
    return (
        statistics.select("cohorts")
        .distinct()
        .selectExpr("cohorts[0] AS own", "posexplode(cohorts) AS (breadth, cohort)")
        .join(materialize(weights), "cohort")
        .withColumn("covariance_trust", F.expr("trust * if(breadth < 2, variety, 1)"))
    )
