"""Prune each node's candidates to those in its top k by any of several scores."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ifnull, lit, nullif

from tiecast.functions.parcels import PARCEL, pack, unpack
from tiecast.operators.suggestions import SUGGESTION_KEY
from tiecast.schemas import PAIR, long_fields, schema

# A task prunes its buffer whenever it reaches this many entries.
MAX_BUFFERED_ENTRIES = 2_000_000

_PARTS_PER_TASK = 2
_NULL_SCORE = -(2**63) + 1


def prune_to_top_k(
    pairs: DataFrame,
    scores: Sequence[Column],
    k: int,
    buffer_size: int = MAX_BUFFERED_ENTRIES,
) -> DataFrame:
    """Return `node`, `candidate` and `scores` for a superset of each node's top `k` by every score.

    Each pair counts for both endpoints. Scores must be integers; nulls sort last and ties go to
    the smaller id. Entries are pruned before and after a single shuffle by node, and are packed
    for that shuffle.
    """
    score_names = [f"score_{i}" for i in range(len(scores))]
    n_partitions = _PARTS_PER_TASK * int(
        pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def symmetrize(batch: pa.RecordBatch) -> np.ndarray:
        node_a, node_b, *score_arrays = (column.to_numpy() for column in batch.columns)
        return np.hstack(
            [[node_a, node_b, *score_arrays], [node_b, node_a, *score_arrays]]
        )

    def prune_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _streaming_top_k(map(symmetrize, batches), k, buffer_size):
            yield from pack(
                pd.util.hash_array(entries[0]) % n_partitions, "", entries
            ).to_batches()

    def unpack_and_prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in unpack(batch, 2 + len(score_names))
        )
        for entries in _streaming_top_k(chunks, k, buffer_size):
            yield pa.record_batch(list(entries), [*SUGGESTION_KEY, *score_names])

    filled_scores = (
        ifnull(score, lit(_NULL_SCORE)).alias(name)
        for name, score in zip(score_names, scores)
    )
    nullable_scores = array(*(nullif(name, lit(_NULL_SCORE)) for name in score_names))
    return (
        pairs.select(*PAIR, *filled_scores)
        .mapInArrow(prune_and_pack, PARCEL)
        .hint("rebalance", "part")
        .mapInArrow(
            unpack_and_prune, schema(**long_fields(*SUGGESTION_KEY, *score_names))
        )
        .select(*SUGGESTION_KEY, nullable_scores.alias("scores"))
    )


def _streaming_top_k(
    chunks: Iterable[np.ndarray], k: int, buffer_size: int
) -> Iterator[np.ndarray]:
    """Apply `_top_k_entries` to a stream, flushing once the retained entries fill half the buffer."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= buffer_size:
            top_entries = _top_k_entries(np.hstack(buffer), k)
            buffer = [top_entries]
            n_buffered = top_entries.shape[1]
            if 2 * n_buffered >= buffer_size:
                yield top_entries
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _top_k_entries(np.hstack(buffer), k)


def _top_k_entries(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the (node, candidate, *scores) entries in their node's top `k` by any score."""
    node_codes = pd.factorize(entries[0])[0]
    keep_mask = np.bincount(node_codes)[node_codes] <= k
    indices_to_rank = np.flatnonzero(~keep_mask)
    indices_to_rank = indices_to_rank[np.argsort(entries[1, indices_to_rank])]
    for scores in entries[2:]:
        order = indices_to_rank[
            np.lexsort((-scores[indices_to_rank], node_codes[indices_to_rank]))
        ]
        keep_mask[order[:k]] = True
        keep_mask[
            order[k:][node_codes[order[k:]] != node_codes[order[: len(order) - k]]]
        ] = True
    return entries.compress(keep_mask, axis=1)
