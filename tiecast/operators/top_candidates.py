"""Exact top-k Adamic-Adar candidates per node, without enumerating all pairs of a big hub.

Paths through small hubs are aggregated in full. A candidate reachable only through big hubs scores
no higher than any other node linked to the same hubs, and ties go to the smaller ID, so only the
first few members of each set of big hubs can reach the top k. Big-hub terms are then looked up
for those members and for any candidates that the terms could still move into the top k.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, nth_value

from tiecast.functions.indices import adamic_adar_term
from tiecast.functions.numeric import round_to_six_decimals, sum_aggregates
from tiecast.operators.big_hubs import arcs_to_big_hubs, big_hub_terms, small_hub_fans
from tiecast.operators.fans import (
    repartition_by_first_node,
    aggregate_pairs,
    split_skewed_nodes,
)
from tiecast.operators.graph import Graph
from tiecast.operators.ordering import explode_range, add_row_numbers, top_k
from tiecast.schemas import PAIR
from tiecast.session import fits_broadcast, broadcast_if_small
from tiecast.sources.scratch import materialize

_SCORE_COLUMNS = ("adamic_adar", "common_neighbors")

# Scores that differ by more than this cannot tie after rounding to six decimals.
_TIE_MARGIN = 2e-6


def compute_adamic_adar_suggestions(
    graph: Graph, k: int = 10, nodes: DataFrame | None = None
) -> DataFrame:
    """Return each node's top `k` unlinked candidates, ranked by six-decimal score and then by ID.

    If `nodes` is given, suggestions are computed only for those nodes. The graph then only needs
    to contain their links and their neighbors' links.
    """

    def filter_requested_nodes(pairs: DataFrame) -> DataFrame:
        return (
            pairs
            if nodes is None
            else pairs.join(nodes.toDF("node_a"), "node_a", "left_semi")
        )

    fanouts = (
        small_hub_fans(graph, both_ways=True)
        if nodes is None
        else _get_fanouts_from_nodes(graph, nodes)
    )
    if not graph.n_big:
        return _select_top_candidates(
            _aggregate_unlinked_pairs(
                repartition_by_first_node(fanouts, graph.n_small_walks)
            ),
            k,
        )

    hub_arcs = arcs_to_big_hubs(graph)
    affected_nodes = materialize(_compute_big_hub_score_bounds(graph, hub_arcs))
    n_affected = affected_nodes.count()
    affected_nodes = broadcast_if_small(affected_nodes, n_affected)
    unaffected_fanouts = fanouts.join(affected_nodes, "node_a", "left_anti")
    unaffected_scores = _aggregate_unlinked_pairs(
        repartition_by_first_node(unaffected_fanouts, graph.n_small_walks)
    )

    affected_fanouts = fanouts.join(affected_nodes, "node_a")
    estimated_paths = graph.n_small_walks * n_affected / graph.n_nodes
    candidates = materialize(
        _prune_candidates(
            repartition_by_first_node(
                affected_fanouts.filter("NOT big"), estimated_paths
            ),
            k,
        )
        # A big node has too many paths for one task, so shuffle these by pair to avoid skew.
        .unionByName(_aggregate_unlinked_pairs(affected_fanouts.filter("big")))
        .unionByName(
            filter_requested_nodes(_generate_big_hub_candidates(graph, hub_arcs, k)),
            allowMissingColumns=True,
        )
        .groupBy(PAIR)
        .agg(*sum_aggregates(_SCORE_COLUMNS))
    )
    hub_terms = big_hub_terms(graph, candidates, hub_arcs)
    affected_scores = (
        candidates.unionByName(hub_terms)
        .groupBy(PAIR)
        .agg(*sum_aggregates(_SCORE_COLUMNS))
    )
    return _select_top_candidates(unaffected_scores, k).unionByName(
        _select_top_candidates(affected_scores, k)
    )


def compute_approx_suggestions(graph: Graph, k: int = 10) -> DataFrame:
    """Approximate `compute_adamic_adar_suggestions` at lower cost.

    Scores may omit the small terms contributed by big hubs. Every node still gets `k` candidates,
    or all of them if it has fewer: when small hubs yield too few, the list is padded with the first
    neighbors of the node's big hubs.
    """
    fanouts = split_skewed_nodes(
        small_hub_fans(graph, both_ways=True), graph.big_nodes, graph.n_big
    )
    suggestions = _select_top_candidates(
        _aggregate_unlinked_pairs(
            repartition_by_first_node(fanouts, graph.n_small_walks)
        ),
        k,
    )
    if graph.n_big:
        suggestions = materialize(suggestions)
        underfilled_nodes = graph.nodes.join(
            suggestions.filter(col("rank") == k), "node", "left_anti"
        )
        small_hub_scores = suggestions.drop("rank").toDF(*PAIR, *_SCORE_COLUMNS)
        padded_scores = small_hub_scores.unionByName(
            _get_big_hub_paths(graph, underfilled_nodes, k)
        )
        suggestions = _select_top_candidates(
            padded_scores.groupBy(PAIR).agg(*sum_aggregates(_SCORE_COLUMNS)), k
        )
    return suggestions.drop("common_neighbors")


def _get_fanouts_from_nodes(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Return the small-hub fan-outs starting at `nodes`, plus at least those nodes' link markers.

    If `nodes` is too large to broadcast, its nodes are flagged in the adjacency lists instead,
    because a join would shuffle and sort all fan-outs.
    """
    if fits_broadcast(graph.spark, nodes.count()):
        source_nodes = broadcast(nodes.toDF("node_a"))
        return small_hub_fans(graph, both_ways=True).join(
            source_nodes, "node_a", "left_semi"
        )
    flagged_graph = graph.with_traits(
        nodes.toDF("node").distinct().withColumn("mark", lit(1))
    )
    fanouts = small_hub_fans(flagged_graph, both_ways=True)
    return fanouts.filter("hub IS NULL OR mark_a = 1").drop("mark_a", "partner_marks")


def _get_big_hub_paths(graph: Graph, nodes: DataFrame, k: int) -> DataFrame:
    """Return two-hop paths from `nodes` through big hubs to unlinked candidates.

    Only a hub's first k + degree neighbors are needed, as they include `k` unlinked candidates.
    """
    big_hubs = broadcast_if_small(graph.big_nodes.select("node", "degree"), graph.n_big)
    ranked_neighbors = add_row_numbers(
        graph.arcs.join(big_hubs, "node"), ["node"], ["neighbor"], "seat"
    )
    source_nodes = (
        ranked_neighbors.selectExpr(
            "node AS hub", "degree AS hub_degree", "neighbor AS node_a"
        )
        .join(nodes.selectExpr("node AS node_a", "degree"), "node_a")
        .selectExpr("*", f"least({k} + degree, hub_degree) AS n_seats")
    )
    return (
        explode_range(source_nodes, col("n_seats"), "seat")
        .join(
            ranked_neighbors.selectExpr("node AS hub", "seat", "neighbor AS node_b"),
            ["hub", "seat"],
        )
        .filter("node_a <> node_b")
        .join(graph.arcs_as(*PAIR), PAIR, "left_anti")
        .select(*PAIR, adamic_adar_term("hub_degree"), lit(1))
        .toDF(*PAIR, *_SCORE_COLUMNS)
    )


def _aggregate_unlinked_pairs(fanouts: DataFrame, *extra_cols: str) -> DataFrame:
    extra_aggregates = {name: F.max(name) for name in extra_cols}
    totals = aggregate_pairs(
        fanouts,
        adamic_adar=F.sum("term"),
        common_neighbors=count("hub"),
        **extra_aggregates,
    )
    return totals.filter("NOT linked").drop("linked")


def _select_top_candidates(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn("score", round_to_six_decimals(col("adamic_adar")))
    return top_k(scored, ["node_a"], [desc("score"), "node_b"], k).selectExpr(
        "node_a AS node", "node_b AS candidate", "rank", "score", "common_neighbors"
    )


def _compute_big_hub_score_bounds(graph: Graph, hub_arcs: DataFrame) -> DataFrame:
    """Return big nodes and their neighbors with `headroom`, the most big hubs can add to a score."""
    terms = hub_arcs.select(
        "node", "degree", adamic_adar_term("hub_degree").alias("term")
    )
    return (
        terms.unionByName(
            graph.big_nodes.select("node", "degree"), allowMissingColumns=True
        )
        .groupBy(
            col("node").alias("node_a"), (col("degree") > graph.block_size).alias("big")
        )
        .agg(F.sum("term").alias("headroom"))
    )


def _prune_candidates(fanouts: DataFrame, k: int) -> DataFrame:
    """Keep the small-hub candidates whose upper bound can reach their node's k-th highest score."""
    score_window = Window.partitionBy("node_a").orderBy(desc("adamic_adar"))
    kth_score = nth_value("adamic_adar", k).over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _aggregate_unlinked_pairs(fanouts, "headroom")
        .withColumn("kth", kth_score)
        .filter(f"kth IS NULL OR adamic_adar + headroom + {_TIE_MARGIN} >= kth")
        .select(*PAIR, *_SCORE_COLUMNS)
    )


def _generate_big_hub_candidates(
    graph: Graph, hub_arcs: DataFrame, k: int
) -> DataFrame:
    """Generate unlinked pairs covering every top-k entry whose common neighbors are all big hubs.

    The `circle` column holds a set of big hubs, whose members are the nodes linked to all of them.
    The first k + degree members contain a node's top k for that set, even if all of its existing
    neighbors sort first. Each iteration extends the set with one more of the node's hubs. If those
    extensions could cost more than the set itself, the node is instead paired with all members in
    both directions and is not expanded further.
    """
    state_cols = ("node", "degree", "place", "place_total")
    hub_sets = hub_arcs.selectExpr("array(neighbor) AS circle", *state_cols)
    candidate_batches = []
    while True:
        members = materialize(
            add_row_numbers(hub_sets, ["circle"], ["node"], "seat").selectExpr(
                "*",
                f"seat_total <= ({k} + degree) * pow(2, place_total - place) AS meets_all",
            )
        )
        candidate_batches.append(_pair_hub_set_members(members, k))
        hub_sets = materialize(
            members.filter("NOT meets_all AND place < place_total")
            .selectExpr(
                "circle", "node", "explode(sequence(place + 1, place_total)) AS place"
            )
            .join(hub_arcs, ["node", "place"])
            .selectExpr("array_append(circle, neighbor) AS circle", *state_cols)
        )
        if hub_sets.isEmpty():
            candidates = reduce(DataFrame.unionByName, candidate_batches).filter(
                "node_a <> node_b"
            )
            return candidates.join(graph.arcs_as(*PAIR), PAIR, "left_anti")


def _pair_hub_set_members(members: DataFrame, k: int) -> DataFrame:
    source_nodes = members.selectExpr(
        "circle",
        "node AS node_a",
        "meets_all AND place < place_total AS mutual",
        f"if(meets_all, seat_total, {k} + degree) AS n_seats",
    )
    target_nodes = members.selectExpr("circle", "seat", "node AS node_b")
    pairs = explode_range(source_nodes, col("n_seats"), "seat").join(
        target_nodes, ["circle", "seat"]
    )
    reversed_pairs = pairs.filter("mutual").selectExpr(
        "node_b AS node_a", "node_a AS node_b"
    )
    return pairs.select(PAIR).unionByName(reversed_pairs)
