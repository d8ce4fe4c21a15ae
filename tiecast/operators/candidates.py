"""Generate and score candidate pairs: all pairs of nodes with a common neighbour."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, log1p, when

from tiecast.defaults import NUM_SHARDS
from tiecast.functions import indices
from tiecast.functions.numeric import sum_columns, alias_columns
from tiecast.functions.pairs import shard_of_pair
from tiecast.operators import fans
from tiecast.operators.graph import BLOCK_SIZE, Graph, attribute_columns
from tiecast.schemas import EDGE_COUNTERS, PAIR, PAIR_SCORES


def filter_shards(
    pairs: DataFrame, shards: Collection[int] | None, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return the rows whose `node_a` is in one of `shards`, or all rows if `shards` is None."""
    return (
        pairs
        if shards is None
        else pairs.filter(shard_of_pair(num_shards).isin(list(shards)))
    )


def pair_scores(
    graph: Graph,
    shards: Collection[int] | None = None,
    num_shards: int = NUM_SHARDS,
    flagged: DataFrame | None = None,
) -> DataFrame:
    """Compute `common_neighbors`, `adamic_adar`, `linked` and `shard` for pairs of distinct nodes.

    Arc weights count parallel edges: a path counts once per combination of its two edges, and a
    hub's degree includes parallel edges. Each node attribute is added as `<name>_a` and
    `<name>_b`. If `flagged` is given, a column of the same name indicates whether the pair is in
    that DataFrame. Neither the attributes nor the flag require shuffling the pairs.
    """
    pair_fans = _fans_with_link_markers(graph)
    pair_fans = (
        pair_fans if flagged is None else fans.with_flag_markers(pair_fans, flagged)
    )
    shard_fans, n_paths = _select_shard_fans(graph, pair_fans, shards, num_shards)
    attribute_names = [
        f"{name}_{side}" for side in "ab" for name in attribute_columns(graph.arcs)
    ]
    attribute_aggs = {name: F.max(name).cast("long") for name in attribute_names}
    return _aggregate_scores(
        fans.repartition_by_first_node(shard_fans, n_paths),
        num_shards,
        **attribute_aggs,
    )


def generate_candidates(
    graph: Graph, shards: Collection[int] | None = None, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Score pairs as in `pair_scores`, including the self-pairs produced by parallel edges.

    Each partition holds only a few shards, so the result can be written without another shuffle.
    """
    pair_fans = fans.ascending_fans(graph).unionByName(fans.round_trip_fans(graph))
    shard_fans, n_paths = _select_shard_fans(graph, pair_fans, shards, num_shards)
    n_selected_shards = num_shards if shards is None else len(shards)
    partitioned_fans = fans.repartition_by_shard(
        shard_fans, n_paths, n_selected_shards, num_shards
    )
    return _aggregate_scores(partitioned_fans, num_shards, round_trips=True).select(
        PAIR_SCORES.names
    )


def _fans_with_link_markers(graph: Graph) -> DataFrame:
    return fans.with_link_markers(fans.ascending_fans(graph), graph.links)


def _add_terms_and_split_skew(
    graph: Graph, pair_fans: DataFrame, hub_term: Column
) -> DataFrame:
    with_terms = pair_fans.withColumn("term", when(isnotnull("hub"), hub_term))
    return fans.split_skewed_nodes(with_terms, graph.big_nodes, graph.n_big)


def _select_shard_fans(
    graph: Graph, pair_fans: DataFrame, shards: Collection[int] | None, num_shards: int
) -> tuple[DataFrame, float]:
    """Return the fans whose `node_a` is in `shards`, and their estimated path count."""
    all_fans = _add_terms_and_split_skew(
        graph, pair_fans, indices.adamic_adar_term("hub_strength")
    )
    shard_fraction = 1 if shards is None else len(shards) / num_shards
    return (
        filter_shards(all_fans, shards, num_shards),
        shard_fraction * graph.n_walks / 2,
    )


def _aggregate_scores(
    partitioned_fans: DataFrame,
    num_shards: int,
    round_trips: bool = False,
    **attribute_aggs: Column,
) -> DataFrame:
    return fans.aggregate_pairs(
        partitioned_fans,
        round_trips,
        common_neighbors=expr("sum(weight_a * weight_b)"),
        adamic_adar=expr("sum(weight_a * weight_b * term)"),
        **attribute_aggs,
    ).withColumn("shard", shard_of_pair(num_shards))


def similarity_indices(graph: Graph) -> DataFrame:
    """Compute the standard neighbourhood similarity indices for all candidates in a simple graph."""
    totals = _aggregate_over_all_hubs(
        graph,
        indices.adamic_adar_term("hub_degree"),
        common_neighbors=count("hub"),
        adamic_adar=F.sum("term"),
        resource_allocation=expr("sum(1 / hub_degree)"),
    )
    common_neighbors = col("common_neighbors")
    degrees = (col("degree_a"), col("degree_b"))
    derived_indices = {
        "jaccard": indices.jaccard(common_neighbors, *degrees),
        "cosine": indices.cosine(common_neighbors, *degrees),
        "degree_weighted_adamic_adar": indices.degree_weighted_adamic_adar(
            col("adamic_adar"), *degrees, integer_division=False
        ),
    }
    return graph.with_pair_degrees(totals).select(
        *PAIR,
        common_neighbors,
        indices.preferential_attachment(*degrees).alias("preferential_attachment"),
        "adamic_adar",
        "resource_allocation",
        *alias_columns(derived_indices),
        "linked",
    )


def traffic_graph(simple_edges: DataFrame, block_size: int = BLOCK_SIZE) -> Graph:
    """Build a graph from the merged edges that have traffic, weighted by their counter totals."""
    traffic = sum_columns(col(name) for name in EDGE_COUNTERS)
    return Graph.from_links(simple_edges.filter(traffic > 0), traffic, block_size)


def weighted_candidates(graph: Graph) -> DataFrame:
    """Score unlinked candidates using the weights of the links to their common neighbours."""
    totals = _aggregate_over_all_hubs(
        graph,
        1 / log1p("hub_strength"),
        common_neighbors=count("hub"),
        weighted_common=expr("sum(weight_a + weight_b)"),
        weighted_adamic_adar=expr("sum((weight_a + weight_b) * term)"),
        weighted_allocation=expr("sum((weight_a + weight_b) / hub_strength)"),
    )
    return totals.filter("NOT linked").drop("linked")


def _aggregate_over_all_hubs(
    graph: Graph, hub_term: Column, **aggregations: Column
) -> DataFrame:
    all_fans = _add_terms_and_split_skew(
        graph, _fans_with_link_markers(graph), hub_term
    )
    return fans.aggregate_pairs(
        fans.repartition_by_first_node(all_fans, graph.n_walks / 2), **aggregations
    )
