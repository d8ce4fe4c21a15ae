"""Greedy one-to-one matching of scored pairs, in descending score order."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode

from tiecast.algorithms.components import component_labels
from tiecast.algorithms.messaging import IterationState
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.ordering import add_row_numbers, top_k
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize

PAIRS_PER_WALK = 1_000_000

# A pass that leaves more than this fraction of the pairs indicates chains or tied scores.
_SLOW_PASS_RATIO = 0.75


def locally_best_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that rank first for both endpoints, by descending `score` and then ids."""
    endpoints = pairs.select(*PAIR, "score", explode(array(*PAIR)).alias("node"))
    best_per_node = top_k(endpoints, ["node"], [desc("score"), *PAIR], 1)
    return (
        best_per_node.groupBy(*PAIR, "score").count().filter("count = 2").drop("count")
    )


def match_introductions(
    scores: DataFrame, pairs_per_walk: int = PAIRS_PER_WALK
) -> DataFrame:
    """Return the pairs that a greedy scan by descending score selects, skipping matched nodes.

    A pair that ranks first for both endpoints is always selected, so each pass selects all such
    pairs and drops those that conflict with them. With randomly ordered scores this takes O(log n)
    passes. After a pass that makes little progress, the remaining connected components are scanned
    in parallel, each limited to its top `pairs_per_walk` pairs.
    """
    grouped_scores = scores.filter("node <> candidate").groupBy(
        ordered_pair("node", "candidate")
    )
    pending = IterationState(
        materialize(grouped_scores.agg(F.max("score").alias("score")))
    )
    matches = []
    n_pending = pending.rows.count()
    is_slow = False
    while n_pending or not matches:
        if is_slow:
            matches.append(
                materialize(
                    _match_components_greedily(pending.rows, n_pending, pairs_per_walk)
                )
            )
        else:
            matches.append(materialize(locally_best_pairs(pending.rows)))
        n_remaining = pending.advance(
            lambda pairs: _drop_matched_nodes(pairs, matches[-1])
        ).count()
        n_pending, is_slow = n_remaining, n_remaining > _SLOW_PASS_RATIO * n_pending
    return reduce(DataFrame.union, matches)


def _match_components_greedily(
    pairs: DataFrame, n_pairs: int, pairs_per_walk: int
) -> DataFrame:
    """Hash whole components into buckets and greedily match the top pairs of each bucket.

    Lower-ranked pairs cannot affect these matches.
    """

    def match_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("rank")
        matched_nodes = set()
        selected_indices = []
        for index, endpoints in enumerate(
            zip(bucket["node_a"].to_pylist(), bucket["node_b"].to_pylist())
        ):
            if matched_nodes.isdisjoint(endpoints):
                matched_nodes.update(endpoints)
                selected_indices.append(index)
        return bucket.take(selected_indices).select(["node_a", "node_b", "score"])

    n_buckets = math.ceil(4 * n_pairs / pairs_per_walk)
    buckets = component_labels(pairs.select(PAIR)).selectExpr(
        "node AS node_a", f"pmod(xxhash64(label), {n_buckets}) AS bundle"
    )
    return (
        add_row_numbers(
            pairs.join(buckets, "node_a"), ["bundle"], [desc("score"), *PAIR]
        )
        .filter(col("rank") <= pairs_per_walk)
        .groupBy("bundle")
        .applyInArrow(match_bucket, "node_a long, node_b long, score double")
    )


def _drop_matched_nodes(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    matched_nodes = matches.select(explode(array(*PAIR)))
    remaining = pairs
    for endpoint in PAIR:
        remaining = remaining.join(matched_nodes.toDF(endpoint), endpoint, "left_anti")
    return remaining.select(pairs.columns)
