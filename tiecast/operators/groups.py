"""Resolve conflicting reports to one group per node, and compute link statistics between groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    posexplode,
    try_divide,
    when,
)

from tiecast.defaults import NUM_GROUPS
from tiecast.functions.indices import group_link_odds
from tiecast.functions.numeric import count_pairs, sum_aggregates
from tiecast.functions.pairs import explode_endpoints, group_pair_key
from tiecast.functions.validity import is_valid_row
from tiecast.schemas import CHANNELS

GROUP_PAIR_COLUMNS = ["group_lo", "group_hi"]

# Sentinel for nodes without a group, used in reports that must not drop such nodes.
NO_GROUP = -1


def endpoint_groups(interactions: DataFrame) -> DataFrame:
    """Explode each row into one row per endpoint: `node`, `side` ('a' or 'b') and `group_id`."""
    return interactions.select(
        explode_endpoints("{0} AS node, '{0}' AS side, x_{0} AS group_id")
    )


def group_votes(interactions: DataFrame, num_groups: int = NUM_GROUPS) -> DataFrame:
    """Count how often each group is reported per node and side, as the arrays `as_a` and `as_b`.

    This is a single fixed-width aggregation, so it also works on a streaming DataFrame, and hot
    nodes are partially aggregated before the shuffle.
    """
    return _count_votes(endpoint_groups(interactions), num_groups)


def _count_votes(endpoints: DataFrame, num_groups: int) -> DataFrame:
    def count_by_group(side: str) -> Column:
        count_exprs = (
            f"sum(if(side = '{side}' AND group_id = {g}, 1, 0))"
            for g in range(num_groups)
        )
        return expr(f"array({', '.join(count_exprs)}) AS as_{side}")

    total_counts = ", ".join(f"as_a[{g}] + as_b[{g}]" for g in range(num_groups))
    return (
        endpoints.groupBy("node")
        .agg(count_by_group("a"), count_by_group("b"), F.count("*").alias("n_reports"))
        .selectExpr("*", f"array({total_counts}) AS reports")
        .selectExpr("*", "bigint(size(array_remove(reports, 0))) AS n_groups")
    )


def argmax_group(counts_col: str) -> Column:
    """Return the index of the highest count in an array indexed by group, the lowest on ties."""
    return expr(f"array_position({counts_col}, array_max({counts_col})) - 1")


def resolve_votes(votes: DataFrame, num_groups: int = NUM_GROUPS) -> DataFrame:
    """Add `group_id`, chosen by the 'extremes' strategy, and `majority_group_id` to `group_votes`.

    With 'extremes', the least and the most frequent group on each side score their row counts. So
    a side's only group scores twice, and a group between the extremes scores nothing.
    """
    extremes = {}
    for side in ("as_a", "as_b"):
        extremes[f"most_{side}"] = (side, f"array_max({side})")
        extremes[f"least_{side}"] = (side, f"array_min(array_remove({side}, 0))")
    winner_exprs = (
        f"struct(array_position({side}, {count}) - 1 AS winner, {count} AS gain) AS {extreme}"
        for extreme, (side, count) in extremes.items()
    )
    score_exprs = (
        " + ".join(
            f"if({extreme}.winner = {group}, {extreme}.gain, 0)" for extreme in extremes
        )
        for group in range(num_groups)
    )
    return (
        votes.selectExpr("*", *winner_exprs)
        .selectExpr("*", f"array({', '.join(score_exprs)}) AS gains")
        .select(
            *votes.columns,
            argmax_group("gains").alias("group_id"),
            argmax_group("reports").alias("majority_group_id"),
        )
    )


def resolve_groups(
    interactions: DataFrame, vote: str = "extremes", num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Resolve one `group_id` per node from valid interactions, by 'extremes' or 'majority' vote."""
    column_by_vote = {"extremes": "group_id", "majority": "majority_group_id"}
    if vote not in column_by_vote:
        raise ValueError(f"vote must be one of {sorted(column_by_vote)}, not {vote!r}")
    resolved = resolve_votes(group_votes(interactions, num_groups), num_groups)
    return resolved.select("node", col(column_by_vote[vote]).alias("group_id"))


def observed_memberships(
    interactions: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Return each reported node and group, with row counts per side and the node's `n_groups`."""
    return (
        group_votes(interactions, num_groups)
        .select("*", posexplode("reports").alias("place", "n_rows"))
        .filter("n_rows > 0")
        .selectExpr(
            "node",
            "bigint(place) AS group_id",
            "as_a[place] AS rows_as_a",
            "as_b[place] AS rows_as_b",
            "n_groups",
        )
    )


def conflicted_nodes(
    interactions: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Return the memberships of nodes that are reported in more than one group."""
    return observed_memberships(interactions, num_groups).filter("n_groups > 1")


def graph_summary(interactions: DataFrame, num_groups: int = NUM_GROUPS) -> DataFrame:
    """Count rows, nodes, memberships and conflicted nodes in a single scan, returning one row."""
    # Invalid rows get a null node and group, so they contribute only to the row count.
    endpoints = interactions.withColumn("valid", is_valid_row(num_groups)).select(
        explode_endpoints(
            "if(valid, {0}, NULL) AS node, '{0}' AS side, if(valid, x_{0}, NULL) AS group_id"
        )
    )
    summary = _count_votes(endpoints, num_groups).selectExpr(
        "sum(n_reports) div 2 AS n_rows",
        "sum(if(node IS NULL, 0, n_reports)) div 2 AS n_valid",
        "count(node) AS n_nodes",
        "sum(size(array_remove(as_a, 0))) AS memberships_a",
        "sum(size(array_remove(as_b, 0))) AS memberships_b",
        "sum(n_groups) AS memberships",
        "count_if(n_groups > 1) AS n_conflicted",
    )
    return summary.fillna(0)


def attach_group(
    df: DataFrame,
    node_groups: DataFrame,
    node_col: str,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Add the group of the node in `node_col` as `output_col`."""
    return df.join(
        node_groups.selectExpr(f"node AS {node_col}", f"group_id AS {output_col}"),
        node_col,
        how,
    )


def with_endpoint_groups(pairs: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Set `group_a` and `group_b` to the endpoints' resolved groups, or `NO_GROUP` if missing."""
    pairs = pairs.drop("group_a", "group_b")
    for side in "ab":
        pairs = attach_group(pairs, node_groups, f"node_{side}", f"group_{side}")
    return pairs.fillna(NO_GROUP, ["group_a", "group_b"])


def repair_edge_groups(edges: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Overwrite each edge's reported groups with its endpoints' resolved groups, where known."""
    repaired = edges
    for side in "ab":
        repaired = (
            attach_group(repaired, node_groups, f"node_{side}", "settled")
            .withColumn(f"group_{side}", coalesce("settled", f"group_{side}"))
            .drop("settled")
        )
    return repaired.select(edges.columns)


def group_sizes(node_groups: DataFrame) -> DataFrame:
    """Count the nodes in each non-empty group."""
    return node_groups.groupBy("group_id").agg(F.count("*").alias("size"))


def group_pair_potential(
    node_groups: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Return the sizes and maximum link count of every group pair, including empty groups."""
    size_exprs = ", ".join(
        f"count_if(group_id = {group})" for group in range(num_groups)
    )
    size_lo = col("size_lo")
    size_hi = col("size_hi")
    potential = when(expr("group_lo = group_hi"), count_pairs(size_lo))
    return (
        node_groups.selectExpr(f"array({size_exprs}) AS sizes")
        .selectExpr("*", f"explode(sequence(0L, {num_groups - 1}L)) AS group_lo")
        .selectExpr("*", f"explode(sequence(group_lo, {num_groups - 1}L)) AS group_hi")
        .selectExpr(
            *GROUP_PAIR_COLUMNS,
            "sizes[group_lo] AS size_lo",
            "sizes[group_hi] AS size_hi",
        )
        .withColumn("potential", potential.otherwise(size_lo * size_hi))
    )


def group_link_counts(edges: DataFrame) -> DataFrame:
    """Count the edges per group pair, omitting pairs without edges."""
    return edges.groupBy(group_pair_key()).agg(F.count("*").alias("links"))


def group_links(
    edges: DataFrame, node_groups: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Count actual and possible links per group pair. `edges` must have resolved groups."""
    return (
        group_pair_potential(node_groups, num_groups)
        .join(group_link_counts(edges), GROUP_PAIR_COLUMNS, "left")
        .selectExpr(
            *GROUP_PAIR_COLUMNS,
            "size_lo",
            "size_hi",
            "coalesce(links, 0) AS links",
            "potential",
        )
    )


def group_odds_zscore(link_counts: DataFrame) -> DataFrame:
    """Compute the link odds and their population z-score for each row of `group_links`."""
    odds = link_counts.select(
        *GROUP_PAIR_COLUMNS,
        "links",
        "potential",
        group_link_odds(col("links"), col("potential")).alias("odds"),
    )
    # The table has only one row per group pair, so it is safe to collect into a single array.
    return (
        odds.selectExpr(
            "collect_list(struct(*)) AS group_pairs",
            "avg(odds) AS mean",
            "if(min(odds) < max(odds), stddev_pop(odds), NULL) AS deviation",
        )
        .selectExpr("inline(group_pairs)", "mean", "deviation")
        .selectExpr(
            *odds.columns,
            "if(odds IS NULL, NULL, coalesce((odds - mean) / deviation, 0)) AS z",
        )
    )


def group_traffic_matrix(edges: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Aggregate traffic and sender counts by resolved source and destination group."""
    traffic_exprs = ", ".join(f"{channel}_{{0}} AS {channel}" for channel in CHANNELS)
    directed_traffic = with_endpoint_groups(edges, node_groups).select(
        explode_endpoints(
            "node_{0} AS sender, group_{0} AS from_group, group_{1} AS to_group, "
            + traffic_exprs
        )
    )
    group_messages = F.sum("messages").over(Window.partitionBy("from_group"))
    return (
        directed_traffic.groupBy("from_group", "to_group", "sender")
        .agg(*sum_aggregates(CHANNELS))
        .groupBy("from_group", "to_group")
        .agg(
            *sum_aggregates(CHANNELS),
            count_if(greatest(*CHANNELS) > 0).alias("n_senders"),
        )
        .withColumn("message_share", try_divide("messages", group_messages))
    )


def neighbor_group_mix(
    links: DataFrame, node_groups: DataFrame, num_groups: int = NUM_GROUPS
) -> DataFrame:
    """Count each node's neighbours by group, with its own group's share and the top group."""
    count_exprs = ", ".join(f"count_if(other = {group})" for group in range(num_groups))
    return (
        with_endpoint_groups(links, node_groups)
        .select(
            explode_endpoints(
                "node_{0} AS node, group_{0} AS group_id, group_{1} AS other"
            )
        )
        .groupBy("node", "group_id")
        .agg(expr(f"array({count_exprs}) AS contacts"), F.count("*").alias("degree"))
        .select(
            "node",
            "group_id",
            *(
                expr(f"contacts[{group}] AS contacts_{group}")
                for group in range(num_groups)
            ),
            expr("contacts[group_id] / degree AS own_share"),
            argmax_group("contacts").alias("top_group"),
        )
    )
