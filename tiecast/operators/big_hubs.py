"""Count candidate pairs that share a high-degree hub without enumerating them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when

from tiecast.functions.indices import adamic_adar_term
from tiecast.functions.numeric import count_pairs, sum_aggregates
from tiecast.operators import fans
from tiecast.operators.closeness import join_common_neighbors, group_by_neighbor_set
from tiecast.operators.graph import Graph
from tiecast.operators.ordering import add_row_numbers
from tiecast.schemas import PAIR
from tiecast.session import broadcast_if_small
from tiecast.sources.scratch import materialize

_SCORE_COLUMNS = ("common_neighbors", "adamic_adar")


def small_hub_fans(graph: Graph, both_ways: bool = False) -> DataFrame:
    """Return the fans of low-degree hubs with their Adamic-Adar `term`, plus all link markers."""
    hub_fans = fans.fans_within_blocks(graph.whole_lists, both_ways)
    links = graph.arcs_as(*PAIR) if both_ways else graph.links
    return fans.with_link_markers(
        hub_fans.withColumn("term", adamic_adar_term("hub_degree")), links
    )


def arcs_to_big_hubs(graph: Graph) -> DataFrame:
    """Return the arcs whose `neighbor` is a big (high-degree) hub, with both endpoint degrees.

    `place` ranks a node's big-hub neighbours by ascending degree, and `place_total` counts them.
    """
    hubs = graph.big_nodes.selectExpr("node AS neighbor", "degree AS hub_degree")
    arcs = graph.arcs.drop("weight").join(
        broadcast_if_small(hubs, graph.n_big), "neighbor"
    )
    with_degree = graph.with_degree(arcs, "node", "degree")
    return materialize(
        add_row_numbers(with_degree, ["node"], ["hub_degree", "neighbor"], "place")
    )


def big_hub_terms(graph: Graph, pairs: DataFrame, hub_arcs: DataFrame) -> DataFrame:
    """Return one row per pair and shared big hub, with the hub's contribution to both scores."""
    hubs = graph.big_nodes.select(
        col("node").alias("hub"),
        adamic_adar_term("degree").alias("adamic_adar"),
        lit(1).alias("common_neighbors"),
    )
    shared_hubs = join_common_neighbors(graph, pairs.select(PAIR), hub_arcs)
    return shared_hubs.join(broadcast_if_small(hubs, graph.n_big), "hub").drop("hub")


@dataclass(frozen=True)
class PresumedPairs:
    """Pairs that share a big hub, assumed to be unlinked and to share no low-degree hub.

    Attributes:
        members: `circle`, `node` and `degree`. `circle` identifies a node group: either the
            neighbours of one big hub, or the nodes with an identical set of two or more big hubs.
        blocks: rows that represent all pairs between `circle_a` and `circle_b`, in both orders,
            with their two scores and a `sign`. Each hub has a block that assumes its pairs share
            no other hub. Where groups share several hubs, blocks with sign -1 cancel those pairs.
    """

    members: DataFrame
    blocks: DataFrame

    @classmethod
    def around(cls, graph: Graph, hub_arcs: DataFrame) -> "PresumedPairs":
        """Build the node groups and blocks from the output of `arcs_to_big_hubs`."""
        classes = group_by_neighbor_set(hub_arcs.filter("place_total > 1"))
        representatives = classes.filter("node = twin")
        class_pairs = _multi_hub_candidate_pairs(
            graph, hub_arcs.join(representatives, "node", "left_semi")
        )
        class_pairs = class_pairs.distinct().union(
            representatives.select("node", "twin")
        )
        terms = materialize(big_hub_terms(graph, class_pairs, hub_arcs))
        multi_hub_scores = materialize(
            terms.groupBy(PAIR)
            .agg(*sum_aggregates(_SCORE_COLUMNS))
            .filter("common_neighbors > 1")
        )
        corrections = multi_hub_scores.withColumn("sign", lit(1)).unionByName(
            terms.join(multi_hub_scores, PAIR, "left_semi").withColumn("sign", lit(-1))
        )
        both_orders_expr = "explode(array_distinct(array(array(node_a, node_b), array(node_b, node_a)))) ends"
        class_blocks = corrections.selectExpr("*", both_orders_expr).select(
            _group_key("class", "ends[0]"),
            _group_key("class", "ends[1]"),
            *_SCORE_COLUMNS,
            "sign",
        )
        hub_key = _group_key("hub", "node")
        hub_blocks = graph.big_nodes.select(
            hub_key, hub_key, lit(1), adamic_adar_term("degree"), lit(1)
        )
        members = hub_arcs.select(
            _group_key("hub", "neighbor"), "node", "degree"
        ).union(
            graph.with_degree(classes, "node", "degree").select(
                _group_key("class", "twin"), "node", "degree"
            )
        )
        blocks = hub_blocks.union(class_blocks).toDF(
            "circle_a", "circle_b", *_SCORE_COLUMNS, "sign"
        )
        return cls(
            materialize(members.toDF("circle", "node", "degree")), materialize(blocks)
        )

    def side(self, side: str) -> DataFrame:
        """Return `members` with every column name suffixed by `_a` or `_b`."""
        return self.members.toDF(*(f"{name}_{side}" for name in self.members.columns))

    def counts(self, by_degree: bool = False) -> DataFrame:
        """Return the blocks with their signed `n_pairs`, optionally split by both degrees.

        Only one of a block's two orderings is counted. A graph with m links has at most 2 sqrt(m)
        distinct degrees.
        """
        blocks, group_keys = self.blocks, []
        for side in "ab":
            group_cols = (
                [f"circle_{side}", f"degree_{side}"]
                if by_degree
                else [f"circle_{side}"]
            )
            group_sizes = (
                self.side(side).groupBy(group_cols).agg(count("*").alias(f"n_{side}"))
            )
            blocks = blocks.join(group_sizes, f"circle_{side}")
            group_keys.append(struct(group_cols))
        n_pairs = (
            when(group_keys[0] == group_keys[1], count_pairs(col("n_a")))
            .when(group_keys[0] < group_keys[1], expr("n_a * n_b"))
            .otherwise(0)
        )
        return blocks.withColumn("n_pairs", col("sign") * n_pairs)


@dataclass(frozen=True)
class PairCensus:
    """Exact counts of all candidate pairs in a simple graph, for reports that only need counts.

    `presumed` counts the pairs that share a big hub combinatorially; it is None without big hubs.

    `entries` holds every other candidate with its `common_neighbors`, `adamic_adar`, `linked` and
    `n_pairs` = 1, plus a correction row with `n_pairs` = -1 for each pair `presumed` gets wrong.
    """

    entries: DataFrame
    presumed: PresumedPairs | None

    @classmethod
    def take(cls, graph: Graph) -> "PairCensus":
        """Build the pair counts for a graph. `entries` is recomputed on every action."""
        small_fans = small_hub_fans(graph)
        n_paths = graph.n_small_walks / 2
        if not graph.n_big:
            return cls(
                _with_pair_count(
                    _totals(fans.repartition_by_first_node(small_fans, n_paths)), 1
                ),
                None,
            )

        hub_arcs = arcs_to_big_hubs(graph)
        affected_nodes = materialize(
            hub_arcs.selectExpr("explode(array(node, neighbor)) node_a").distinct()
        )
        unaffected_pairs = _totals(
            fans.repartition_by_first_node(
                small_fans.join(affected_nodes, "node_a", "left_anti"), n_paths
            )
        )
        affected_pairs = materialize(
            _merge_scores(
                _totals(small_fans.join(affected_nodes, "node_a", "left_semi")),
                graph.links.join(affected_nodes, "node_a", "left_semi").withColumn(
                    "linked", lit(True)
                ),
            )
        )
        terms = big_hub_terms(graph, affected_pairs, hub_arcs)
        big_hub_scores = materialize(
            terms.groupBy(PAIR).agg(*sum_aggregates(_SCORE_COLUMNS))
        )
        corrected_pairs = _merge_scores(affected_pairs, big_hub_scores).filter(
            "common_neighbors > 0"
        )
        entries = _with_pair_count(
            unaffected_pairs.unionByName(corrected_pairs), 1
        ).unionByName(_with_pair_count(big_hub_scores, -1), allowMissingColumns=True)
        return cls(
            entries.fillna(False, "linked"), PresumedPairs.around(graph, hub_arcs)
        )


def _group_key(prefix: str, node_expr: str) -> Column:
    return expr(f"concat('{prefix} ', {node_expr})")


def _totals(pair_fans: DataFrame) -> DataFrame:
    return fans.aggregate_pairs(
        pair_fans, common_neighbors=count("hub"), adamic_adar=F.sum("term")
    )


def _with_pair_count(pairs: DataFrame, n_pairs: int) -> DataFrame:
    return pairs.withColumn("n_pairs", lit(n_pairs))


def _merge_scores(scores: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        scores = scores.unionByName(other, allowMissingColumns=True)
    return scores.groupBy(PAIR).agg(
        *sum_aggregates(_SCORE_COLUMNS), bool_or("linked").alias("linked")
    )


def _multi_hub_candidate_pairs(graph: Graph, hub_arcs: DataFrame) -> DataFrame:
    """Return a superset of the pairs that share two or more big hubs.

    Each node's largest hub can be skipped: the smaller of two shared hubs is not the largest hub
    of either endpoint, so it still generates the pair.
    """
    smaller_hub_arcs = hub_arcs.filter("place < place_total")
    hub_graph = Graph.from_arcs(
        smaller_hub_arcs.selectExpr(
            "neighbor AS node", "node AS neighbor", "1 AS weight"
        ),
        graph.block_size,
    )
    partitioned_fans = fans.repartition_by_first_node(
        fans.ascending_fans(hub_graph), hub_graph.n_walks / 2
    )
    return fans.explode_paths(partitioned_fans).select(PAIR)
