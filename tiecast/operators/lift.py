"""Estimate the lift of suggestions by nearest-neighbour matching against unsuggested pairs.

Suggested pairs score higher than most, and high-scoring pairs are more likely to link anyway. To
control for this, each is compared with the controls nearest to it in Adamic-Adar score. Only pairs
that were suggested or later linked are enumerated; all others are just counted per score, and the
counts around high-degree hubs are computed analytically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from tiecast.functions.numeric import to_millionths, sum_aggregates
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.big_hubs import PairCensus
from tiecast.operators.closeness import common_neighbor_scores
from tiecast.operators.graph import Graph
from tiecast.operators.ordering import add_running_maxima
from tiecast.schemas import PAIR
from tiecast.session import collect_aggregates, run_concurrently, broadcast_if_small
from tiecast.sources.scratch import materialize


def compute_suggestion_lift(
    graph: Graph, suggestions: DataFrame, later_links: DataFrame
) -> DataFrame:
    """Return one row per unlinked candidate pair that appears in `suggestions` in either direction.

    `closeness` is the pair's score in millionths and `met` is whether it appears in `later_links`.
    `n_matches` counts its matched controls: all never-suggested candidates with the smallest
    absolute difference in closeness. `expected` is the fraction of those controls that later
    linked. `lift`, the same in all rows, is the ratio of observed to expected links, or null if
    none were expected.
    """
    candidates, candidate_counts = run_concurrently(
        graph.spark,
        lambda: materialize(
            _get_suggested_or_met_candidates(graph, suggestions, later_links)
        ),
        lambda: materialize(_count_candidates_by_closeness(graph)),
    )
    matches = materialize(
        _match_nearest_controls(
            materialize(_aggregate_strata(candidate_counts, candidates))
        )
    )
    n_strata, lift = collect_aggregates(
        matches,
        n="count(*)",
        lift="try_divide(sum(n_successes), sum(n_suggested * expected))",
    )
    return (
        candidates.filter("suggested")
        .join(broadcast_if_small(matches, n_strata), "closeness")
        .select(*PAIR, "closeness", "met", "n_matches", "expected")
        .withColumn("lift", lit(lift).cast("double"))
    )


def _get_suggested_or_met_candidates(
    graph: Graph, suggestions: DataFrame, later_links: DataFrame
) -> DataFrame:
    """Return unlinked candidates that were `suggested` or later `met`, with their `closeness`."""
    suggested = suggestions.select(ordered_pair("node", "candidate")).filter(
        "node_a < node_b"
    )
    pairs = materialize(
        suggested.selectExpr(*PAIR, "true AS suggested")
        .union(later_links.selectExpr(*PAIR, "false"))
        .groupBy(PAIR)
        .agg(
            expr("bool_or(suggested) AS suggested"),
            expr("bool_or(NOT suggested) AS met"),
        )
        .join(graph.links, PAIR, "left_anti")
    )
    scored = pairs.join(common_neighbor_scores(graph, pairs.select(PAIR)), PAIR)
    return scored.select(
        *pairs.columns, to_millionths(col("adamic_adar")).alias("closeness")
    )


def _count_candidates_by_closeness(graph: Graph) -> DataFrame:
    census = PairCensus.take(graph)
    pair_counts = census.entries.filter("NOT linked")
    if census.presumed:
        pair_counts = pair_counts.unionByName(
            census.presumed.counts(), allowMissingColumns=True
        )
    by_closeness = pair_counts.groupBy(
        to_millionths(col("adamic_adar")).alias("closeness")
    )
    return by_closeness.agg(*sum_aggregates(["n_pairs"]))


def _aggregate_strata(candidate_counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count suggested pairs and controls per closeness value, and how many of each later linked."""
    return (
        candidate_counts.unionByName(candidates, allowMissingColumns=True)
        .groupBy("closeness")
        .agg(
            expr("count_if(suggested) AS n_suggested"),
            expr("count_if(suggested AND met) AS n_successes"),
            expr("sum(n_pairs) - count_if(suggested) AS n_controls"),
            expr("count_if(NOT suggested) AS n_met"),
        )
    )


def _match_nearest_controls(strata: DataFrame) -> DataFrame:
    """Match strata with suggested pairs to the nearest controls, scanning in both directions."""

    def build_control_struct(position: str) -> Column:
        return expr(
            f"if(n_controls > 0, struct({position} position, n_controls, n_met), NULL)"
        )

    def sum_nearest(count_field: str) -> str:
        count_above = f"if(gap = gap_above AND gap > 0, above.{count_field}, 0)"
        return f"if(gap = gap_below, below.{count_field}, 0) + {count_above}"

    with_below = materialize(
        add_running_maxima(
            strata, [], ["closeness"], below=build_control_struct("closeness")
        )
    )
    return (
        add_running_maxima(
            with_below,
            [],
            [desc("closeness")],
            above=build_control_struct("-closeness"),
        )
        .filter("n_suggested > 0")
        .selectExpr(
            "*",
            "closeness - below.position AS gap_below",
            "-above.position - closeness AS gap_above",
            "least(gap_below, gap_above) AS gap",
            f"{sum_nearest('n_controls')} AS n_matches",
            f"try_divide({sum_nearest('n_met')}, n_matches) AS expected",
        )
        .select("closeness", "n_suggested", "n_successes", "n_matches", "expected")
    )
