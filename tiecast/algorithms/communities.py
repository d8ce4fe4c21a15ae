"""Community detection by label propagation and modularity optimization."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from tiecast.algorithms.components import component_labels, relabel_by_min_id, relabel
from tiecast.algorithms.messaging import (
    IterationState,
    own_state_aggregates,
    send_to_neighbors,
)
from tiecast.functions.numeric import sum_aggregates
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.graph import Graph
from tiecast.operators.ordering import add_running_totals, top_k
from tiecast.operators.profiles import compute_node_degrees, symmetrize_edges
from tiecast.schemas import PAIR
from tiecast.session import collect_aggregates, run_concurrently
from tiecast.sources.scratch import materialize

_STEPS_PER_PASS = 5


def propagate_labels(graph: Graph, steps: int = 10) -> DataFrame:
    """Return each node's `label` after `steps` iterations of synchronous label propagation.

    Labels are initialized to node ids. In each iteration, a node adopts the most frequent label
    among itself and its neighbors, breaking ties by the smallest label.
    """

    def update_labels(state_df: DataFrame) -> DataFrame:
        return (
            send_to_neighbors(graph, state_df)
            .groupBy("node", "label")
            .agg(count("*").alias("votes"), *own_state_aggregates("degree"))
            .groupBy("node")
            .agg(
                F.max("degree").alias("degree"),
                expr("min(struct(-votes, label)).label label"),
            )
        )

    label_state = IterationState(
        graph.nodes.selectExpr("node", "degree", "node AS label")
    )
    for completed_steps in range(0, steps, _STEPS_PER_PASS):
        label_state.advance(
            update_labels, min(_STEPS_PER_PASS, steps - completed_steps)
        )
    return label_state.rows.select("node", "label")


def label_communities(graph: Graph, steps: int = 10) -> DataFrame:
    """Return each node's propagated `community`, its size, and the node's degree within it."""
    labels = propagate_labels(graph, steps)
    sizes_df = materialize(labels.groupBy("label").count())
    return (
        labels.join(sizes_df, "label")
        .join(
            compute_node_degrees(_get_intra_community_links(graph, labels)),
            "node",
            "left",
        )
        .selectExpr(
            "node",
            "label AS community",
            "count AS community_size",
            "coalesce(degree, 0) AS inside_links",
        )
    )


def modularity_communities(graph: Graph, tolerance: float = 0.001) -> DataFrame:
    """Find connected communities where no pairwise merge improves modularity by over `tolerance`.

    Runs greedy merging from two initializations and keeps the result with the higher modularity.
    The first uses the connected components of the label propagation communities, so the result is
    never worse than label propagation. The second uses singleton communities, for graphs in which
    label propagation collapses to a single label.
    """
    singletons_df = graph.nodes.selectExpr("node", "node AS label")

    def merge_from_propagated_labels() -> tuple[float, DataFrame]:
        intra_links_df = _get_intra_community_links(graph, propagate_labels(graph))
        components_df = materialize(
            relabel(singletons_df, component_labels(intra_links_df))
        )
        return _merge_until_converged(graph, components_df, tolerance)

    merge_from_singletons = partial(
        _merge_until_converged, graph, singletons_df, tolerance
    )
    results = run_concurrently(
        graph.spark, merge_from_propagated_labels, merge_from_singletons
    )
    modularity, labels = max(results, key=lambda result: round(result[0], 9))
    return relabel_by_min_id(labels, "community").withColumn(
        "modularity", lit(modularity)
    )


def _with_endpoint_labels(pairs_df: DataFrame, labels: DataFrame) -> DataFrame:
    for side in "ab":
        endpoint_df = labels.selectExpr(
            f"node AS node_{side}", f"label AS label_{side}"
        )
        pairs_df = pairs_df.join(endpoint_df, f"node_{side}", "left")
    return pairs_df.withColumns(
        {f"label_{s}": coalesce(f"label_{s}", f"node_{s}") for s in "ab"}
    )


def _get_intra_community_links(graph: Graph, labels: DataFrame) -> DataFrame:
    return (
        _with_endpoint_labels(graph.links, labels)
        .filter("label_a = label_b")
        .select(PAIR)
    )


def _aggregate_community_links(ties: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum `links` for each pair of communities; intra-community links become self-loops."""
    grouped = _with_endpoint_labels(ties, labels).groupBy(
        ordered_pair("label_a", "label_b")
    )
    return grouped.agg(*sum_aggregates(["links"]))


def _merge_until_converged(
    graph: Graph, start: DataFrame, tolerance: float
) -> tuple[float, DataFrame]:
    """Merge communities until a pass gains at most `tolerance`; return modularity and labels."""
    n_links = max(graph.n_arcs / 2, 1.0)
    label_state = IterationState(start)
    link_state = IterationState(graph.links.withColumn("links", lit(1)))
    link_state.advance(lambda df: _aggregate_community_links(df, start))
    while True:
        arcs_df = symmetrize_edges(link_state.rows, "links")
        communities_df = materialize(
            arcs_df.groupBy("node").agg(
                expr("sum(links) AS volume"),
                expr("sum(if(node = neighbor, links, 0)) inside"),
            )
        )
        merges_df = _select_merges(
            arcs_df, communities_df.select("node", "volume"), n_links
        )
        if (collect_aggregates(merges_df, gain="sum(gain)").gain or 0.0) <= tolerance:
            modularity_expr = (
                f"sum(inside / {2 * n_links}D - pow(volume / {2 * n_links}D, 2))"
            )
            return (
                collect_aggregates(communities_df, total=modularity_expr).total or 0.0,
                label_state.rows,
            )
        label_mapping_df = merges_df.selectExpr("node", "neighbor AS label")
        run_concurrently(
            graph.spark,
            partial(label_state.advance, partial(relabel, renames=label_mapping_df)),
            partial(
                link_state.advance,
                partial(_aggregate_community_links, labels=label_mapping_df),
            ),
        )


def _select_merges(
    arcs_df: DataFrame, volumes_df: DataFrame, n_links: float
) -> DataFrame:
    """Select communities to merge into their best neighbor, if it is larger and not itself merging.

    Merges into the same target are ordered, and each `gain` accounts for the preceding ones.
    Modularity therefore increases by at least the sum of the gains, and the globally best merge is
    always included.
    """

    def modularity_gain(target_volume_expr: str) -> Column:
        return expr(
            f"(links - volume / {2 * n_links}D * ({target_volume_expr})) / {n_links}D"
        )

    candidates_df = (
        arcs_df.filter("node <> neighbor")
        .join(volumes_df, "node")
        .join(volumes_df.toDF("neighbor", "their_volume"), "neighbor")
        .withColumn("gain", modularity_gain("their_volume"))
    )
    best_df = top_k(
        candidates_df.filter("gain > 0"), ["node"], [desc("gain"), "neighbor"], 1
    )
    proposed_df = materialize(
        best_df.filter("array(volume, node) < array(their_volume, neighbor)")
    )
    accepted_df = proposed_df.join(
        proposed_df.selectExpr("node AS neighbor"), "neighbor", "left_anti"
    )
    return (
        add_running_totals(
            accepted_df, ["neighbor"], [desc("gain"), "node"], joined=col("volume")
        )
        .withColumn("gain", modularity_gain("their_volume + joined - volume"))
        .filter("gain > 0")
    )
