"""A materialized graph with precomputed statistics, for operators that read it repeatedly."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from tiecast.functions.numeric import integer_divide
from tiecast.operators.ordering import add_row_numbers
from tiecast.operators.profiles import symmetrize_edges
from tiecast.session import collect_aggregates, broadcast_if_small
from tiecast.sources.scratch import materialize

# A node with a higher degree is "big": its adjacency list is split into blocks of this size.
BLOCK_SIZE = 1024

_ATTRIBUTE_PREFIX = "member_"
_INT_TYPE_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}


@dataclass(frozen=True)
class Graph:
    """An undirected graph with an integer weight in each direction of a link.

    Attributes:
        arcs: `node`, `neighbor` and `weight`; one row per direction of each link.
        nodes: `node`, `degree` (number of outgoing arcs) and `strength` (sum of their weights).
        n_walks: the sum of squared degrees, which is the number of two-step walks.
        n_small_walks: the number of those walks whose middle node has degree <= `block_size`.
    """

    arcs: DataFrame
    nodes: DataFrame
    block_size: int
    n_nodes: int
    n_arcs: int
    n_big: int
    n_walks: float
    n_small_walks: float

    @classmethod
    def from_arcs(cls, arcs: DataFrame, block_size: int = BLOCK_SIZE) -> "Graph":
        """Build from distinct (`node`, `neighbor`) rows with a `weight`, in both directions.

        To enumerate only the paths through specific hubs, their outgoing arcs are sufficient.
        """
        arcs = materialize(
            arcs.selectExpr("node", "neighbor", "bigint(weight) AS weight")
        )
        nodes = materialize(arcs.groupBy("node").agg(*_degree_aggregates()))
        stats = collect_aggregates(
            nodes,
            n_nodes="count(*)",
            n_arcs="sum(degree)",
            n_big=f"count_if(degree > {block_size})",
            n_walks="sum(double(degree) * degree)",
            n_small_walks=f"sum(if(degree > {block_size}, 0, double(degree) * degree))",
        )
        return cls(arcs, nodes, block_size, *(stat or 0 for stat in stats))

    @classmethod
    def from_links(
        cls, links: DataFrame, weight: Column | int = 1, block_size: int = BLOCK_SIZE
    ) -> "Graph":
        """Build from distinct pairs with `node_a` < `node_b`."""
        weighted = links.withColumn("weight", lit(weight))
        return cls.from_arcs(symmetrize_edges(weighted, "weight"), block_size)

    @classmethod
    def from_repeated_arcs(
        cls, arcs: DataFrame, block_size: int = BLOCK_SIZE
    ) -> "Graph":
        """Build a multigraph, using each arc's number of occurrences as its weight."""
        arc_counts = arcs.groupBy("node", "neighbor").agg(count("*").alias("weight"))
        return cls.from_arcs(arc_counts, block_size)

    @property
    def spark(self) -> SparkSession:
        """The session that the graph belongs to."""
        return self.arcs.sparkSession

    @property
    def links(self) -> DataFrame:
        """One row per link, with `node_a` < `node_b`. Self-loops are excluded."""
        return self.arcs_as("node_a", "node_b").filter("node_a < node_b")

    @property
    def big_nodes(self) -> DataFrame:
        """The rows of `nodes` whose degree exceeds `block_size`."""
        return self.nodes.filter(col("degree") > self.block_size)

    def arcs_as(self, node_alias: str, neighbor_alias: str) -> DataFrame:
        """Select the two id columns of `arcs` under the given aliases, for use in joins."""
        return self.arcs.selectExpr(
            f"node AS {node_alias}", f"neighbor AS {neighbor_alias}"
        )

    def with_degree(
        self, df: DataFrame, node_col: str, output_col: str, how: str = "inner"
    ) -> DataFrame:
        """Add the degree of the node in `node_col` as `output_col`."""
        return df.join(
            self.nodes.selectExpr(f"node AS {node_col}", f"degree AS {output_col}"),
            node_col,
            how,
        )

    def with_pair_degrees(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add `degree_a` and `degree_b` to rows with `node_a` and `node_b`."""
        with_degree_a = self.with_degree(pairs, "node_a", "degree_a", how)
        return self.with_degree(with_degree_a, "node_b", "degree_b", how)

    def with_traits(self, attributes: DataFrame) -> "Graph":
        """Return a copy of the graph whose adjacency lists include integer neighbour attributes.

        `attributes` has one row per `node`. Each other column becomes an array `member_<name>` of
        `blocks`, in the narrowest type that holds its values, with nulls for missing nodes. An
        all-null array is stored as null, so it takes no space per neighbour.
        """
        names = attributes.drop("node").columns
        magnitudes = collect_aggregates(
            attributes, **{name: f"max(greatest({name}, ~{name}))" for name in names}
        )
        downcasts = (
            f"{_narrowest_int_type(magnitudes[name] or 0)}({name}) AS {_ATTRIBUTE_PREFIX}{name}"
            for name in names
        )
        enriched_arcs = self.arcs.join(
            attributes.selectExpr("node neighbor", *downcasts), "neighbor", "left"
        )
        return replace(self, arcs=materialize(enriched_arcs))

    @cached_property
    def whole_lists(self) -> DataFrame:
        """The rows of `blocks` for nodes whose adjacency list fits in a single block."""
        arcs = self.arcs
        if self.n_big:
            arcs = arcs.join(
                broadcast_if_small(self.big_nodes, self.n_big), "node", "left_anti"
            )
        adjacency = arcs.groupBy("node").agg(
            *_degree_aggregates(), _collect_sorted_entries(arcs)
        )
        return _materialize_blocks(adjacency.withColumn("block", lit(0).cast("long")))

    @cached_property
    def cut_lists(self) -> DataFrame:
        """The rows of `blocks` for nodes whose adjacency list is split into multiple blocks."""
        arcs = self.arcs.join(broadcast_if_small(self.big_nodes, self.n_big), "node")
        block = integer_divide(col("rank") - 1, self.block_size).alias("block")
        ranked_arcs = add_row_numbers(arcs, ["node"], ["neighbor"])
        adjacency = ranked_arcs.groupBy("node", "degree", "strength", block).agg(
            _collect_sorted_entries(arcs)
        )
        return _materialize_blocks(adjacency)

    @property
    def blocks(self) -> DataFrame:
        """Adjacency lists, sorted ascending, in consecutive blocks of at most `block_size` entries.

        Columns: those of `nodes`, zero-based `block`, and parallel arrays `members` and `weights`.
        """
        return (
            self.whole_lists.unionByName(self.cut_lists)
            if self.n_big
            else self.whole_lists
        )


def attribute_columns(df: DataFrame) -> dict[str, str]:
    """Map each attribute to its column in a graph's arcs or blocks; see `Graph.with_traits`."""
    return {
        name.removeprefix(_ATTRIBUTE_PREFIX): name
        for name in df.columns
        if name.startswith(_ATTRIBUTE_PREFIX)
    }


def _narrowest_int_type(max_value: int) -> str:
    return next(
        (name for name, limit in _INT_TYPE_LIMITS.items() if max_value < limit),
        "bigint",
    )


def _degree_aggregates() -> list[Column]:
    return [count("*").alias("degree"), F.sum("weight").alias("strength")]


def _collect_sorted_entries(arcs: DataFrame) -> Column:
    entry = struct("neighbor", "weight", *attribute_columns(arcs).values())
    return sort_array(collect_list(entry)).alias("entries")


def _materialize_blocks(adjacency: DataFrame) -> DataFrame:
    _, _, *attribute_names = adjacency.schema["entries"].dataType.elementType.names
    array_exprs = ["entries.neighbor AS members", "entries.weight AS weights"]
    array_exprs += [
        f"if(array_max(entries.{n}) IS NULL, NULL, entries.{n}) AS {n}"
        for n in attribute_names
    ]
    return materialize(
        adjacency.selectExpr("node", "degree", "strength", "block", *array_exprs)
    )
