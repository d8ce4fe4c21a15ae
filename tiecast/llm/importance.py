"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modeled by their hashed word n-gram counts. The per-bucket log ratios ("gains")
form a small lookup array, which tasks use to sum the log importance weight of each document. Adding
Gumbel noise and taking the top scores samples without replacement in proportion to the ratios.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tiecast.llm.arrays import split_batches, lengths_to_offsets, concat_ranges
from tiecast.llm.documents import select_id_and_text
from tiecast.llm.lookup import count_by_slot
from tiecast.llm.regular_sampling import exact_ranks
from tiecast.llm.words import ALPHANUMERIC, Words, hash_strings
from tiecast.session import eager_shuffle_cleanup
from tiecast.sources.scratch import materialize

# Log ratios and noise are fixed-point integers (thousandths), so sums are order-independent.
_SCALE = 1000
_METRIC_COLUMNS = ("n_features", "weight", "n_words")


@dataclass(frozen=True)
class HashedFeatures:
    """Space-joined n-grams of 1 to `max_words` words, hashed into `n_buckets` with CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def buckets(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the bucket ids of all texts in order and the count per text."""
        for ngram_size in range(1, self.max_words + 1):
            counts = np.maximum(words.counts - ngram_size + 1, 0)
            starts = concat_ranges(words.offsets[:-1], counts)
            parts = (
                words.strings.take(starts + offset) for offset in range(ngram_size)
            )
            ngrams = (
                pc.binary_join_element_wise(*parts, b" ")
                if ngram_size > 1
                else words.strings
            )
            yield hash_strings(ngrams, zlib.crc32).astype(
                np.int64
            ) % self.n_buckets, counts

    def histogram(self, corpus: DataFrame) -> np.ndarray:
        """Count the features in each bucket across the `text` column."""

        def compute_bucket_ids(texts: pa.Array) -> np.ndarray:
            return np.concatenate(
                [
                    bucket_ids
                    for bucket_ids, _ in self.buckets(Words(texts, ALPHANUMERIC))
                ]
            )

        texts = corpus.selectExpr("string(text) AS text")
        return count_by_slot(texts, "text", compute_bucket_ids, self.n_buckets)

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's log frequency ratio of `target` to `docs`, with add-one smoothing."""
        source_counts = self.histogram(docs) + 1
        target_counts = self.histogram(target) + 1
        ratios = (
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
        return np.floor(_SCALE * np.log(ratios)).astype(np.int64)


def importance_weights(
    docs: DataFrame, features: HashedFeatures, log_ratios: np.ndarray
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight` (summed feature log ratios) and `n_words` per row."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"], ALPHANUMERIC)
            n_features, weights = np.zeros((2, chunk.num_rows), np.int64)
            for bucket_ids, counts in features.buckets(words):
                n_features += counts
                weights += np.diff(
                    lengths_to_offsets(log_ratios[bucket_ids])[
                        lengths_to_offsets(counts)
                    ]
                )
            columns = [chunk["doc_id"], n_features, weights, words.counts]
            yield pa.record_batch(columns, ["doc_id", *_METRIC_COLUMNS])

    schema = "doc_id long, n_features long, weight long, n_words long"
    return select_id_and_text(docs).mapInArrow(compute_weights, schema)


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedFeatures = HashedFeatures(),
) -> DataFrame:
    """Score `docs` by importance weight relative to `target` and rank the sampled rows.

    Returns `doc_id`, `n_features`, `weight`, `score`, `rank` and `n_words` for every input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The score
    is the weight plus deterministic noise derived from `seed` and the id. Among documents with at
    least `min_words` words, `percent` percent (rounded down) are sampled and ranked from 1 by
    descending score, then ascending id. All other rows have a null rank.

    Texts are read twice and never shuffled; each uses memory linear in its length. Null and empty
    texts have no features and a weight of 0. Duplicate rows are counted separately and receive
    consecutive ranks. A null id gets the same noise as an empty string and sorts last in ties.
    Other columns are ignored. An empty `target` is treated as a uniform distribution, and empty
    `docs` yields an empty result.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        weighted = importance_weights(docs, features, features.gains(docs, target))
        scored = materialize(
            weighted.withColumn("score", col("weight") + _gumbel_noise(seed))
        )
        eligible = scored.filter(col("n_words") >= min_words)
        sort_keys = (
            "-score AS deficit",
            "bigint(doc_id IS NULL) AS nameless",
            "ifnull(doc_id, 0) id",
        )
        ranked = exact_ranks(eligible.selectExpr(*sort_keys, *_METRIC_COLUMNS))
    sample_size = percent * eligible.count() // 100
    return ranked.selectExpr(
        "if(nameless = 0, id, NULL) AS doc_id",
        "n_features",
        "weight",
        "-deficit AS score",
        f"if(rank <= {sample_size}, rank, NULL) AS rank",
        "n_words",
    ).unionByName(scored.filter(col("n_words") < min_words), allowMissingColumns=True)


def _gumbel_noise(seed: int) -> Column:
    digest = f"sha2(concat('{seed}:', ifnull(string(doc_id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    return expr(f"floor(-{_SCALE}D * ln(-ln({uniform})))")
