"""Transformations from scored pairs to user-facing recommendation lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, size, struct

from tiecast.defaults import SERVED_IDS
from tiecast.functions.pairs import explode_endpoints, ordered_pair
from tiecast.functions.text import format_line
from tiecast.functions.validity import is_valid_score
from tiecast.operators import ordering
from tiecast.operators.closeness import join_common_neighbors
from tiecast.operators.graph import Graph
from tiecast.operators.groups import attach_group
from tiecast.operators.sorted_lists import sorted_lists
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize

SUGGESTION_KEY = ["node", "candidate"]


def suggestion_sort_order() -> list[Column]:
    """Return the sort order for suggestions: score descending, then candidate ascending."""
    return [desc("score"), asc("candidate")]


def symmetrize_scores(pairs: DataFrame, *score_cols: str) -> DataFrame:
    """Return each pair in both directions as `node`, `candidate` and `score_cols`."""
    return pairs.select(
        explode_endpoints("node_{0} AS node, node_{1} AS candidate"), *score_cols
    )


def nest_scores(scores: DataFrame) -> DataFrame:
    """Convert to the storage schema: `node` and a `suggestion` struct of candidate and score."""
    return scores.select("node", struct("candidate", "score").alias("suggestion"))


def flatten_scores(nested_scores: DataFrame) -> DataFrame:
    """Flatten the `suggestion` struct created by `nest_scores`."""
    return nested_scores.select("node", "suggestion.candidate", "suggestion.score")


def get_valid_scores(nested_scores: DataFrame) -> DataFrame:
    """Flatten scores and drop rows with nulls or NaN, keeping duplicates and self-suggestions."""
    return flatten_scores(nested_scores).filter(is_valid_score())


def deduplicate_suggestions(scores: DataFrame) -> DataFrame:
    """Keep the highest score per node and candidate, and drop self-suggestions."""
    non_self_scores = scores.filter("node <> candidate")
    return non_self_scores.groupBy(SUGGESTION_KEY).agg(F.max("score").alias("score"))


def filter_node_range(
    scores: DataFrame, served_ids: tuple[int, int] = SERVED_IDS
) -> DataFrame:
    """Keep rows whose `node` is in the inclusive ID range. Candidate IDs are not restricted."""
    return scores.filter(col("node").between(*served_ids))


def get_top_suggestions(suggestions: DataFrame, k: int) -> DataFrame:
    """Return each node's top `k` candidates with their `rank`."""
    top_suggestions = ordering.top_k(suggestions, ["node"], suggestion_sort_order(), k)
    return top_suggestions.select(*SUGGESTION_KEY, "rank", "score")


def rank_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return all candidates of each node with their `rank`."""
    ranked = ordering.add_row_numbers(suggestions, ["node"], suggestion_sort_order())
    return ranked.select(*SUGGESTION_KEY, "rank", "score")


def build_recommendation_lists(
    scores: DataFrame, part_size: int = ordering.PART_SIZE
) -> DataFrame:
    """Build each node's full `candidates` array in rank order.

    Long lists are sorted in parts across tasks; only their IDs are collected into the final row.
    """
    return ordering.concat_parts(
        build_list_parts(scores, part_size), "node", "candidates"
    )


def build_list_parts(
    scores: DataFrame, part_size: int = ordering.PART_SIZE
) -> DataFrame:
    """Build each node's ranked `candidates` and `scores` arrays, split into parts.

    `first_rank` is the rank of the first entry in each part.
    """
    entries = ordering.split_into_parts(
        scores, "node", suggestion_sort_order(), part_size
    )
    single_part_rows = entries.filter("n_parts = 1")
    multipart_rows = entries.filter("n_parts > 1")
    n_multipart_rows = multipart_rows.count()
    # A literal `n_parts` lets Spark prune this branch, and its sort, when filtering for multipart lists.
    lists = sorted_lists(
        single_part_rows, scores.count() - n_multipart_rows
    ).withColumn("n_parts", expr("1L"))
    lists = (
        lists.unionByName(sorted_lists(multipart_rows, n_multipart_rows))
        if n_multipart_rows
        else lists
    )
    return lists.selectExpr(
        "node",
        "part",
        "n_parts",
        f"part * {part_size} + 1 AS first_rank",
        "candidates",
        "scores",
    )


def explode_list_parts(parts: DataFrame) -> DataFrame:
    """Explode `build_list_parts` output into `rank_suggestions` rows without sorting again."""
    entries = parts.selectExpr("*", "posexplode(candidates) AS (place, candidate)")
    return entries.selectExpr(
        *SUGGESTION_KEY, "first_rank + place AS rank", "scores[place] AS score"
    )


def format_recommendation_lines(lists: DataFrame) -> DataFrame:
    """Format each list as a comma-separated line: the node followed by its candidates."""
    return lists.select(
        "node",
        size("candidates").cast("long").alias("n_candidates"),
        format_line(col("node"), col("candidates")).alias("line"),
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Rank all rows globally by descending score, adding `rank` and a `top_percent` bucket."""
    top_percent_sql = "int((100 * rank + rank_total - 1) div rank_total) AS top_percent"
    ranked = ordering.add_global_row_numbers(scores, [desc("score"), *SUGGESTION_KEY])
    return ranked.selectExpr("rank", *SUGGESTION_KEY, "score", top_percent_sql)


def get_fresh_suggestions(
    suggestions: DataFrame,
    linked_pairs: DataFrame,
    departed_nodes: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return each node's top `k` suggestions, excluding `linked_pairs` and `departed_nodes`."""
    active_suggestions = suggestions.join(departed_nodes, "node", "left_anti").join(
        departed_nodes.withColumnRenamed("node", "candidate"), "candidate", "left_anti"
    )
    unlinked_suggestions = active_suggestions.select(
        "*", *ordered_pair(*SUGGESTION_KEY)
    ).join(linked_pairs, PAIR, "left_anti")
    return get_top_suggestions(unlinked_suggestions, k)


def find_mutual_suggestions(suggestions: DataFrame, k: int = 3) -> DataFrame:
    """Find pairs whose nodes are in each other's top `k`, with both ranks and scores."""
    endpoint_aggregates = [
        expr(f"max(if(node {comparison} candidate, {name}, NULL)) AS {name}_{side}")
        for name in ("rank", "score")
        for side, comparison in (("a", "<"), ("b", ">"))
    ]
    pairs = (
        get_top_suggestions(suggestions, k)
        .groupBy(ordered_pair(*SUGGESTION_KEY))
        .agg(*endpoint_aggregates)
    )
    return pairs.filter("rank_a IS NOT NULL AND rank_b IS NOT NULL")


def explain_suggestions(
    suggestions: DataFrame, graph: Graph, k: int = 3, n_reasons: int = 3
) -> DataFrame:
    """Return each node's top `k` suggestions with their common neighbor counts.

    `via` lists up to `n_reasons` common neighbors, lowest degree first.
    """
    top_suggestions = materialize(
        get_top_suggestions(suggestions, k).selectExpr(
            "node AS node_a", "candidate AS node_b", "rank"
        )
    )
    common_neighbors = materialize(
        graph.with_degree(
            join_common_neighbors(graph, top_suggestions.select(PAIR)),
            "hub",
            "hub_degree",
        )
    )
    counts = common_neighbors.groupBy(PAIR).count()
    reasons = (
        ordering.top_k(common_neighbors, PAIR, ["hub_degree", "hub"], n_reasons)
        .groupBy(PAIR)
        .agg(expr("sort_array(collect_list(struct(rank, hub))).hub AS via"))
    )
    explained = top_suggestions.join(counts, PAIR, "left").join(reasons, PAIR, "left")
    return explained.selectExpr(
        "node_a AS node",
        "node_b AS candidate",
        "rank",
        "coalesce(count, 0) AS common_neighbors",
        "coalesce(via, array()) AS via",
    )


def get_cross_group_suggestions(
    suggestions: DataFrame, node_groups: DataFrame
) -> DataFrame:
    """Return each node's top candidate and candidate count in every group other than its own."""
    for endpoint in SUGGESTION_KEY:
        suggestions = attach_group(
            suggestions, node_groups, endpoint, f"{endpoint}_group", "inner"
        )
    return (
        suggestions.filter("node_group <> candidate_group")
        .groupBy("node", "candidate_group", "node_group")
        .agg(
            expr("min(struct(-score, candidate)).candidate AS candidate"),
            F.max("score").alias("score"),
            count("*").alias("n_candidates"),
        )
    )
