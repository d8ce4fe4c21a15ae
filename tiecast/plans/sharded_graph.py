"""Sharded graph storage that co-locates neighbors so most traversals stay within one shard."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tiecast.algorithms.partitioning import balanced_shards
from tiecast.defaults import NUM_SHARDS
from tiecast.operators.graph import Graph
from tiecast.operators.profiles import build_adjacency_lists
from tiecast.schemas import ADJACENCY, ARC, INT, long_fields, schema
from tiecast.sources import folders
from tiecast.sources.parquet_files import read_parquet_table, write_parquet_table
from tiecast.sources.scratch import scratch_scope

NODES_SCHEMA = schema(
    **long_fields("node", "degree"),
    shard=INT,
    **long_fields("shard_size", "inside_links"),
)
SHARDED_ADJACENCY_SCHEMA = StructType([*ADJACENCY, *schema(shard=INT)])


@dataclass(frozen=True)
class ShardedGraph:
    """A directory with two tables: `nodes` (shard assignments) and shard-partitioned `adjacency`."""

    spark: SparkSession
    path: str

    def write(self, links: DataFrame, num_shards: int = NUM_SHARDS) -> None:
        """Shard the graph and publish the directory atomically. `links` must be distinct."""
        with folders.publishing(self.spark, self.path) as output_dir, scratch_scope(
            self.spark
        ):
            graph = Graph.from_links(links)
            nodes = balanced_shards(graph, num_shards)
            write_parquet_table(nodes, f"{output_dir}/nodes")
            adjacency = build_adjacency_lists(graph.arcs_as(*ARC)).join(
                nodes.select("node", "shard"), "node"
            )
            rebalanced = adjacency.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "node", "part"
            )
            rebalanced.write.partitionBy("shard").parquet(f"{output_dir}/adjacency")

    def nodes(self) -> DataFrame:
        """Read every linked node with the columns of `NODES_SCHEMA`."""
        return read_parquet_table(self.spark, f"{self.path}/nodes", NODES_SCHEMA)

    def adjacency(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the `profiles.build_adjacency_lists` output, pruned to `shards` if given."""
        adjacency = read_parquet_table(
            self.spark, f"{self.path}/adjacency", SHARDED_ADJACENCY_SCHEMA
        )
        return (
            adjacency
            if shards is None
            else adjacency.filter(col("shard").isin(list(shards)))
        )
