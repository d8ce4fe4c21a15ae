"""Evaluate graph scores against held-out links and links that formed later."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, posexplode

from tiecast.functions.numeric import to_millionths, sum_aggregates
from tiecast.operators.big_hubs import PairCensus
from tiecast.operators.closeness import common_neighbor_scores, with_common_neighbors
from tiecast.operators.contenders import prune_to_top_k
from tiecast.operators.graph import BLOCK_SIZE, Graph
from tiecast.operators.ordering import add_running_totals, top_k
from tiecast.operators.suggestions import (
    SUGGESTION_KEY,
    suggestion_sort_order,
    symmetrize_scores,
)
from tiecast.operators.top_candidates import compute_adamic_adar_suggestions
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize


def heldout_link_recall(
    links: DataFrame,
    k: int = 10,
    holdout_modulus: int = 10,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count each node's held-out links, those that are candidates, and those in its top `k`.

    A link is held out if its ids sum to a multiple of `holdout_modulus`. Degrees and scores are
    computed from the remaining links only.
    """
    is_heldout = expr(
        f"(pmod(node_a, {holdout_modulus}) + pmod(node_b, {holdout_modulus})) % {holdout_modulus} = 0"
    )
    train_graph = Graph.from_links(links.filter(~is_heldout), block_size=block_size)
    heldout_links = with_common_neighbors(train_graph, links.filter(is_heldout))
    return (
        symmetrize_scores(heldout_links, "common_neighbors")
        .join(
            compute_adamic_adar_suggestions(train_graph, k).select(
                *SUGGESTION_KEY, "rank"
            ),
            SUGGESTION_KEY,
            "left",
        )
        .groupBy("node")
        .agg(
            count("*").alias("n_hidden"),
            expr("count_if(common_neighbors > 0) AS n_reachable"),
            count("rank").alias("n_hits"),
        )
    )


def suggestion_exposure(graph: Graph, suggestions: DataFrame) -> DataFrame:
    """Count how often each node is suggested.

    `top_share` is the share of all suggestions that go to nodes suggested at least as often.
    """
    suggestion_counts = suggestions.groupBy(col("candidate").alias("node")).agg(
        count("*").alias("times_listed"), expr("count_if(rank = 1) AS times_first")
    )
    exposure = materialize(
        graph.nodes.drop("strength").join(suggestion_counts, "node", "left").fillna(0)
    )
    histogram = exposure.groupBy("times_listed").count()
    cumulative_counts = add_running_totals(
        histogram, [], [desc("times_listed")], entries=expr("times_listed * count")
    )
    return exposure.join(cumulative_counts, "times_listed").selectExpr(
        *exposure.columns, "try_divide(entries, entries_total) AS top_share"
    )


def closure_by_common_neighbors(graph: Graph, later_links: DataFrame) -> DataFrame:
    """Count the already linked and newly linked pairs by number of common neighbours."""
    pair_census = PairCensus.take(graph)
    pair_counts = pair_census.entries.selectExpr(
        "common_neighbors", "n_pairs", "int(linked) AS n_linked", "0 AS n_new"
    )
    if pair_census.presumed:
        big_hub_counts = pair_census.presumed.counts().selectExpr(
            "common_neighbors", "n_pairs", "0", "0"
        )
        pair_counts = pair_counts.union(big_hub_counts)
    new_link_scores = common_neighbor_scores(
        graph, later_links.join(graph.links, PAIR, "left_anti")
    )
    return (
        pair_counts.union(new_link_scores.selectExpr("common_neighbors", "0", "0", "1"))
        .groupBy("common_neighbors")
        .agg(*sum_aggregates(["n_pairs", "n_linked", "n_new"]))
        .filter("n_pairs > 0")
        .selectExpr(
            "*",
            "n_linked / n_pairs AS linked_share",
            "try_divide(n_new, n_pairs - n_linked) AS new_share",
        )
    )


def compare_rankings(
    pairs: DataFrame, first_col: str, second_col: str, k: int = 10
) -> DataFrame:
    """Compare each node's top `k` candidates under two score columns.

    Scores are compared to six decimal places. Candidates are pruned before being materialized
    and ranked.
    """
    pruned = materialize(
        prune_to_top_k(
            pairs, [to_millionths(col(name)) for name in (first_col, second_col)], k
        )
    )
    model_scores = pruned.select(
        *SUGGESTION_KEY, posexplode("scores").alias("model", "score")
    )
    return (
        top_k(model_scores, ["node", "model"], suggestion_sort_order(), k)
        .groupBy("node")
        .agg(
            expr("count_if(model = 0) AS n_listed"),
            expr("count(*) - size(collect_set(candidate)) AS n_shared"),
            *(
                expr(
                    f"max(if(model = {model} AND rank = 1, candidate, NULL)) AS first_{name}"
                )
                for model, name in enumerate((first_col, second_col))
            ),
        )
    )
