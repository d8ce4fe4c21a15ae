"""Generate two-hop paths and aggregate them by endpoint pair.

A *fan* is one row that represents the paths from `node_a` through a `hub` to an array of
`partners`. Fans are shuffled by `node_a` as arrays and exploded afterwards, so aggregating by pair
does not shuffle individual paths. A fan never exceeds the graph's block size, and a high-degree
hub's paths are distributed across the tasks of all its neighbours.

Each member's weight and attributes are carried over from the adjacency list: as `<name>_a` for
`node_a`, and as an array `partner_<name>s` that is exploded into `<name>_b`.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tiecast.functions.numeric import alias_columns
from tiecast.functions.pairs import shard_of_pair
from tiecast.operators.graph import Graph, attribute_columns
from tiecast.schemas import PAIR
from tiecast.session import broadcast_if_small, estimate_task_count

_HUB_COLUMNS = ("node AS hub", "degree AS hub_degree", "strength AS hub_strength")

# Optional partition keys for fans. Each is functionally dependent on the pair.
_PARTITION_COLUMNS = ("lane", "shard", "bucket")
_BUCKETS_PER_TASK = 8

# Fans are far larger than the adjacency lists they are sliced from. Each task generates about this
# many paths (tens of MB), so its shuffle write does not spill.
_PATHS_PER_SPLIT_TASK = 1_000_000


def ascending_fans(graph: Graph) -> DataFrame:
    """Return fans that contain every two-hop path once, starting from its smaller endpoint id."""
    blocks = graph.blocks
    n_paths = min(graph.n_walks, graph.n_arcs * graph.block_size) / 2
    if n_paths > _PATHS_PER_SPLIT_TASK:
        n_cores = graph.spark.sparkContext.defaultParallelism
        n_waves = math.ceil(n_paths / (n_cores * _PATHS_PER_SPLIT_TASK))
        blocks = blocks.repartition(n_waves * n_cores, "node", "block")
    fans = fans_within_blocks(blocks)
    return fans.unionByName(_fans_between_blocks(graph)) if graph.n_big else fans


def fans_within_blocks(blocks: DataFrame, both_ways: bool = False) -> DataFrame:
    """Return fans from each block member to the later members, or to all members if `both_ways`."""
    partners_template = "{}" if both_ways else "slice({}, place + 2, size(members))"
    value_cols = _member_value_columns(blocks)
    members = blocks.selectExpr("*", "posexplode(members) AS (place, node_a)")
    return members.filter(
        "degree > 1" if both_ways else "place + 1 < size(members)"
    ).selectExpr(
        *_HUB_COLUMNS,
        "node_a",
        *(f"{array_col}[place] AS {name}_a" for name, array_col in value_cols.items()),
        f"{partners_template.format('members')} AS partners",
        *(
            f"{partners_template.format(array_col)} AS partner_{name}s"
            for name, array_col in value_cols.items()
        ),
    )


def _fans_between_blocks(graph: Graph) -> DataFrame:
    """Return fans from each block of a big hub to each later block, partitioned by block pair."""
    last_block = f"(degree - 1) div {graph.block_size}"
    value_cols = _member_value_columns(graph.cut_lists)
    earlier_blocks = graph.cut_lists.filter(f"block < {last_block}").selectExpr(
        *_HUB_COLUMNS,
        "members",
        *value_cols.values(),
        "block AS earlier",
        f"explode(sequence(block + 1, {last_block})) AS later",
    )
    later_blocks = graph.cut_lists.filter("block > 0").selectExpr(
        "node AS hub",
        "explode(sequence(0, block - 1)) AS earlier",
        "block AS later",
        "members AS partners",
        *(f"{array_col} AS partner_{name}s" for name, array_col in value_cols.items()),
    )
    n_partitions = estimate_task_count(
        graph.spark, (graph.n_walks - graph.n_small_walks) / 2
    )
    return (
        earlier_blocks.repartition(n_partitions, "hub", "earlier", "later")
        .join(later_blocks, ["hub", "earlier", "later"])
        .selectExpr("*", "posexplode(members) AS (place, node_a)")
        .selectExpr(
            "*",
            *(
                f"{array_col}[place] AS {name}_a"
                for name, array_col in value_cols.items()
            ),
        )
        .drop("earlier", "later", "place", "members", *value_cols.values())
    )


def _member_value_columns(blocks: DataFrame) -> dict[str, str]:
    """Return the array columns parallel to `members`, keyed by element name."""
    return {"weight": "weights"} | attribute_columns(blocks)


def _partner_value_columns(fans: DataFrame) -> dict[str, str]:
    """Return the array columns parallel to `partners`, keyed by element name."""
    array_cols = (name for name in fans.columns if name.startswith("partner_"))
    return {
        array_col.removeprefix("partner_").removesuffix("s"): array_col
        for array_col in array_cols
    }


def round_trip_fans(graph: Graph) -> DataFrame:
    """Return fans from a node back to itself, weighted by the number of parallel-edge pairs."""
    hubs = graph.nodes.select("node", "degree", "strength")
    parallel_arcs = graph.arcs.filter("weight > 1").select("node", "neighbor", "weight")
    return parallel_arcs.join(hubs, "node").selectExpr(
        *_HUB_COLUMNS,
        "neighbor AS node_a",
        "1L AS weight_a",
        "array(neighbor) AS partners",
        "array(weight * (weight - 1) div 2) AS partner_weights",
    )


def with_link_markers(fans: DataFrame, links: DataFrame) -> DataFrame:
    """Add a null-hub marker row per link, so `aggregate_pairs` can set `linked` without a join."""
    link_markers = links.selectExpr("node_a", "array(node_b) AS partners")
    return fans.unionByName(link_markers, allowMissingColumns=True)


def with_flag_markers(fans: DataFrame, pairs: DataFrame) -> DataFrame:
    """Like `with_link_markers`, for other pairs that `aggregate_pairs` should mark as `flagged`."""
    flag_markers = pairs.selectExpr(
        "node_a", "array(node_b) AS partners", "true AS flag"
    )
    return fans.unionByName(flag_markers, allowMissingColumns=True)


def explode_paths(fans: DataFrame, round_trips: bool = False) -> DataFrame:
    """Explode fans into one row per path, with the partner as `node_b` and `weight_b`.

    Paths that start and end at the same node are dropped unless `round_trips` is set.
    """
    value_exprs = (
        f"{array_col}[place] AS {name}_b"
        for name, array_col in _partner_value_columns(fans).items()
    )
    # Fans are never empty. posexplode_outer just stops Spark from re-evaluating the slice to check.
    return (
        fans.selectExpr("*", "posexplode_outer(partners) AS (place, node_b)")
        .selectExpr("*", *value_exprs)
        .filter(lit(round_trips) | expr("node_a <> node_b"))
        .drop("place", "partners", *_partner_value_columns(fans).values())
    )


def split_skewed_nodes(
    fans: DataFrame, skewed_nodes: DataFrame, n_skewed: int
) -> DataFrame:
    """Split the fans of `skewed_nodes` into single paths, salted with the partner id as `lane`.

    These nodes start too many paths for one task, so their paths are partitioned by pair instead.
    """
    if not n_skewed:
        return fans
    skew_flags = broadcast_if_small(
        skewed_nodes.selectExpr("node AS node_a", "true AS is_busy"), n_skewed
    )
    explode_expr = "posexplode_outer(if(is_busy, partners, NULL)) AS (single, lane)"
    sliced_cols = {
        name: expr(f"if(is_busy, slice({name}, single + 1, 1), {name})")
        for name in ("partners", *_partner_value_columns(fans).values())
    }
    salted_fans = fans.join(skew_flags, "node_a", "left").selectExpr("*", explode_expr)
    return salted_fans.withColumns(sliced_cols).drop("is_busy", "single")


def repartition_by_first_node(fans: DataFrame, n_paths: float) -> DataFrame:
    """Repartition fans by `node_a` and any `lane` salt, into enough partitions for `n_paths` rows."""
    return fans.repartition(
        estimate_task_count(fans.sparkSession, n_paths),
        "node_a",
        *_get_partition_columns(fans),
    )


def repartition_by_shard(
    fans: DataFrame, n_paths: float, n_selected_shards: int, num_shards: int
) -> DataFrame:
    """Like `repartition_by_first_node`, but each task gets only a few of the selected shards.

    A task can then write its pairs directly to their shard directories, producing few files.
    """
    n_partitions = estimate_task_count(fans.sparkSession, n_paths)
    buckets_per_shard = lit(
        math.ceil(_BUCKETS_PER_TASK * n_partitions / max(n_selected_shards, 1))
    )
    bucket = pmod(xxhash64("node_a", *_get_partition_columns(fans)), buckets_per_shard)
    bucketed_fans = fans.withColumns(
        {"shard": shard_of_pair(num_shards), "bucket": bucket}
    )
    return bucketed_fans.repartition(n_partitions, "shard", "bucket")


def aggregate_pairs(
    fans: DataFrame, round_trips: bool = False, **aggregations: Column
) -> DataFrame:
    """Aggregate paths by pair and set `linked` from the markers. Pairs without paths are dropped.

    Link and flag marker rows have null value columns, so column aggregates ignore them.
    """
    row_type_bit = "if(hub IS NULL, 1, 2)"
    marker_exprs = ["(kinds & 1) > 0 AS linked"]
    if "flag" in fans.columns:
        row_type_bit = f"if(flag, 4, {row_type_bit})"
        marker_exprs = [*marker_exprs, "(kinds & 4) > 0 AS flagged"]
    return (
        explode_paths(fans, round_trips)
        .groupBy(*PAIR, *_get_partition_columns(fans))
        .agg(*alias_columns(aggregations), expr(f"bit_or({row_type_bit}) AS kinds"))
        .filter("(kinds & 2) > 0")
        .selectExpr(*PAIR, *aggregations, *marker_exprs)
    )


def _get_partition_columns(fans: DataFrame) -> list[str]:
    return [name for name in _PARTITION_COLUMNS if name in fans.columns]
