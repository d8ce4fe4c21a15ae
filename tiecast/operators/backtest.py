"""Backtest four link prediction heuristics against links formed after the graph snapshot.

All unlinked candidate pairs are evaluated. When a pair's only common neighbors are big hubs, its
scores depend only on those hubs and the two node degrees, so such pairs are counted by degree
instead of being enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    lit,
    posexplode_outer,
)

from tiecast.functions import indices
from tiecast.functions.numeric import round_to_six_decimals, sum_aggregates
from tiecast.operators.big_hubs import PairCensus
from tiecast.operators.closeness import common_neighbor_scores
from tiecast.operators.graph import Graph
from tiecast.operators.metrics import add_cumulative_counts, count_concordant_pairs
from tiecast.operators.ordering import add_running_totals
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize

HEURISTICS = ("common_neighbors", "jaccard", "preferential_attachment", "adamic_adar")


def backtest_heuristics(graph: Graph, later_links: DataFrame) -> DataFrame:
    """Compute each heuristic's ROC AUC and top-k hit count for predicting `later_links`.

    k is the number of positives. Ties are broken by the two node IDs.
    """
    candidates = _Candidates(graph)
    new_link_scores = common_neighbor_scores(
        graph, later_links.join(graph.links, PAIR, "left_anti")
    )
    positives = _unpivot_scores(materialize(graph.with_pair_degrees(new_link_scores)))
    counts = (
        candidates.by_score()
        .selectExpr("heuristic", "score", "0 AS positives", "n_pairs AS negatives")
        .union(positives.selectExpr("heuristic", "score", "1", "-1"))
        .groupBy("heuristic", "score")
        .agg(*sum_aggregates(["positives", "negatives"]))
    )
    roc_points = add_cumulative_counts(counts, ["heuristic"]).withColumn(
        "wins", count_concordant_pairs()
    )
    hits = (
        positives.join(_find_cutoff_pair(candidates, roc_points), "heuristic")
        .filter("struct(-score, node_a, node_b) <= struct(-last_score, last_a, last_b)")
        .selectExpr("heuristic", "1 AS hits")
    )
    return (
        graph.spark.range(len(HEURISTICS))
        .toDF("heuristic")
        .unionByName(roc_points, allowMissingColumns=True)
        .unionByName(hits, allowMissingColumns=True)
        .groupBy("heuristic")
        .agg(*sum_aggregates(["positives", "negatives", "wins", "hits"]))
        .fillna(0)
        .withColumn("heuristic", lit(list(HEURISTICS))[col("heuristic")])
        .selectExpr(
            "heuristic",
            "positives + negatives AS n_pairs",
            "positives",
            "try_divide(wins, double(positives) * negatives) AS auc",
            "hits",
        )
    )


def _unpivot_scores(pairs: DataFrame) -> DataFrame:
    """Explode each row into one row per heuristic, with that heuristic's index and `score`."""
    common_neighbors = col("common_neighbors")
    degrees = col("degree_a").cast("double"), col("degree_b").cast("double")
    scores = array(
        common_neighbors.cast("double"),
        indices.jaccard(common_neighbors, *degrees),
        indices.preferential_attachment(*degrees),
        round_to_six_decimals(col("adamic_adar")),
    )
    return pairs.select("*", posexplode_outer(scores).alias("heuristic", "score"))


def _find_cutoff_pair(candidates: "_Candidates", roc_points: DataFrame) -> DataFrame:
    """Find each heuristic's pair at rank k by resolving its score, then `node_a`, then `node_b`."""
    cutoff = _materialize_for_join(
        roc_points.selectExpr(
            "*", "tp_total - (tp + fp - positives - negatives) AS places"
        )
        .filter("places BETWEEN 1 AND positives + negatives")
        .select("heuristic", "score", "places")
    )
    cutoff = _refine_cutoff(cutoff, candidates.tied_by_first_node(cutoff), "node_a")
    cutoff = _refine_cutoff(cutoff, candidates.tied_with_first_node(cutoff), "node_b")
    return cutoff.selectExpr(
        "heuristic", "score AS last_score", "node_a last_a", "node_b last_b"
    )


def _refine_cutoff(
    cutoff: DataFrame, tied_pairs: DataFrame, node_col: str
) -> DataFrame:
    """Add the `node_col` value at which the running count of tied pairs reaches `places`."""
    counts = tied_pairs.groupBy(*cutoff.columns, node_col).agg(
        *sum_aggregates(["n_pairs"])
    )
    return _materialize_for_join(
        add_running_totals(counts, ["heuristic"], [node_col], taken=col("n_pairs"))
        .withColumn("places", expr("places - (taken - n_pairs)"))
        .filter("places BETWEEN 1 AND n_pairs")
        .select(*cutoff.columns, node_col)
    )


def _materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a table with at most one row per heuristic and mark it for a broadcast join."""
    return broadcast(materialize(df))


class _Candidates:
    """Unlinked candidate pairs, as rows with a `score` and a pair count in `n_pairs`."""

    def __init__(self, graph: Graph):
        census = PairCensus.take(graph)
        self._listed = _unpivot_scores(
            graph.with_pair_degrees(census.entries.filter("NOT linked"))
        )
        self._presumed = census.presumed

    def by_score(self) -> DataFrame:
        """Return all candidates with their scores."""
        if not self._presumed:
            return self._listed
        return self._listed.unionByName(
            self._degree_classes(), allowMissingColumns=True
        )

    def tied_by_first_node(self, cutoff: DataFrame) -> DataFrame:
        """Return the candidates tied at the cutoff score, at `node_a` granularity or finer."""
        tied_pairs = self._listed.join(cutoff, ["heuristic", "score"])
        if not self._presumed:
            return tied_pairs
        tied_classes = (
            self._degree_classes().drop("n_pairs").join(cutoff, ["heuristic", "score"])
        )
        query_nodes = tied_classes.join(
            self._presumed.side("a"), ["circle_a", "degree_a"]
        )
        partners = self._presumed.side("b").withColumnRenamed("node_b", "node_a")
        # In descending ID order, a query node's running total counts exactly its higher-ID partners.
        running_totals = add_running_totals(
            query_nodes.unionByName(partners, allowMissingColumns=True),
            ["circle_b", "degree_b"],
            [desc("node_a"), asc_nulls_last("heuristic")],
            n_passed=col("heuristic").isNull().cast("int"),
        )
        pair_counts = running_totals.dropna(subset="heuristic").withColumn(
            "n_pairs", expr("sign * n_passed")
        )
        return tied_pairs.unionByName(pair_counts, allowMissingColumns=True)

    def tied_with_first_node(self, cutoff: DataFrame) -> DataFrame:
        """Return the individual candidate pairs that match the cutoff's score and `node_a`."""
        is_cutoff_node = col("node_a").isin([row.node_a for row in cutoff.collect()])
        pairs = self._listed
        if self._presumed:
            hub_pairs = (
                self._presumed.side("a")
                .join(self._presumed.blocks, "circle_a")
                .join(self._presumed.side("b"), "circle_b")
                .filter("node_a < node_b")
                .withColumnRenamed("sign", "n_pairs")
            )
            pairs = pairs.unionByName(
                _unpivot_scores(hub_pairs), allowMissingColumns=True
            )
        return pairs.filter(is_cutoff_node).join(
            cutoff, ["heuristic", "score", "node_a"]
        )

    def _degree_classes(self) -> DataFrame:
        return _unpivot_scores(self._presumed.counts(by_degree=True))
