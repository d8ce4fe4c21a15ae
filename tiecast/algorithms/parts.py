"""Bounded-size graph partitions, for algorithms with many supersteps and small per-edge messages.

A superstep is one shuffle of packed messages, which are cogrouped with the arcs of their partition.
Supersteps chained in one query reuse a single shuffle of the arcs.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col

from tiecast.functions.parcels import PARCEL, pack, unpack
from tiecast.operators.graph import Graph
from tiecast.session import estimate_task_count
from tiecast.sources.scratch import materialize

# Target arcs per partition. A node with more arcs is split across replicas in several partitions.
ARCS_PER_PARTITION = 2_000_000

# Constants for a node id hash that Spark and numpy compute identically, without overflow.
_PRIME, _MIXER = 2**31 - 1, 1_327_217_885


@dataclass(frozen=True)
class _PartitionLayout:
    """The partition count, and the replica count (`n_lanes`) of each node with several replicas."""

    n_parts: int
    n_lanes: Mapping[int, int]

    def home(self, nodes: np.ndarray) -> np.ndarray:
        return nodes % _PRIME * _MIXER % _PRIME % self.n_parts

    def send(self, kind: str, nodes: np.ndarray, *values: np.ndarray) -> pa.Table:
        n_replicas = (
            pd.Series(self.n_lanes, dtype=np.int64)
            .reindex(nodes, fill_value=1)
            .to_numpy()
        )
        row_indices = np.repeat(np.arange(len(nodes)), n_replicas)
        replica_ids = (
            np.cumsum(n_replicas)[row_indices] - 1 - np.arange(len(row_indices))
        )
        partition_ids = (self.home(nodes)[row_indices] + replica_ids) % self.n_parts
        return pack(
            partition_ids, kind, [column[row_indices] for column in (nodes, *values)]
        )


class GraphPartition:
    """A task's view of one partition: its `nodes` in ascending order and its incoming messages.

    `degrees` and `strengths` cover all arcs of a node; `n_arcs` counts those in this partition.
    """

    def __init__(
        self, layout: _PartitionLayout, topology: pa.Table, messages: pa.Table
    ):
        self._layout = layout
        self._number = topology["part"][0].as_py()
        self._fixed, self._received = topology, messages
        self.nodes, self.degrees, self.strengths, self.n_arcs = _unpack_messages(
            topology, "nodes", 4
        )

    def neighbors(self) -> np.ndarray:
        """Return the destination of each arc, ordered by source node."""
        return _unpack_messages(self._fixed, "neighbor", 1)[0]

    def weights(self) -> np.ndarray:
        """Return the weight of each arc, ordered by source node."""
        return _unpack_messages(self._fixed, "weight", 1)[0]

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the given ids in `self.nodes`."""
        return np.searchsorted(self.nodes, nodes)

    def received(self, kind: str, n_columns: int) -> np.ndarray:
        """Return the unpacked columns of all incoming messages of the given kind."""
        return _unpack_messages(self._received, kind, n_columns)

    def keep(self, kind: str, *columns: np.ndarray) -> pa.Table:
        """Build a message that carries state to this partition's next superstep."""
        return pack(np.full(len(columns[0]), self._number), kind, columns)

    def send(self, kind: str, nodes: np.ndarray, *values: np.ndarray) -> pa.Table:
        """Build messages that route each id and its values to all replicas of that node."""
        return self._layout.send(kind, nodes, *values)

    def rows(self, **columns: np.ndarray) -> pa.Table:
        """Return the values as rows keyed by `node`. Only a node's primary replica emits a row."""
        is_primary = self._layout.home(self.nodes) == self._number
        return pa.table({"node": self.nodes, **columns}).filter(is_primary)


class PartitionedGraph:
    """The nodes and arcs of a graph, packed and materialized by partition."""

    def __init__(self, graph: Graph, part_arcs: int = ARCS_PER_PARTITION):
        n_cores = graph.spark.sparkContext.defaultParallelism
        parallelism = min(n_cores, estimate_task_count(graph.spark, graph.n_arcs))
        n_parts = parallelism * max(
            1, math.ceil(graph.n_arcs / (parallelism * part_arcs))
        )
        nodes = graph.nodes.selectExpr("*", f"ceil(degree / {part_arcs}) AS n_lanes")
        # Safe to collect: there are fewer replicated nodes than partitions.
        replicated_nodes = nodes.where("n_lanes > 1").select("node", "n_lanes")
        self._layout = _PartitionLayout(n_parts, dict(replicated_nodes.collect()))

        def assign_partitions(df: DataFrame, replica_expr: str) -> GroupedData:
            partition_expr = f"int((pmod(node, {_PRIME}L) * {_MIXER} % {_PRIME} + lane) % {n_parts}) AS part"
            assigned = df.selectExpr("*", f"{replica_expr} AS lane").selectExpr(
                "*", partition_expr
            )
            return self._by_part(assigned.drop("lane", "n_lanes"))

        arcs = graph.arcs.join(broadcast(replicated_nodes), "node", "left")
        self._fixed = materialize(
            assign_partitions(nodes, "explode(sequence(0, n_lanes - 1))")
            .cogroup(
                assign_partitions(arcs, "pmod(xxhash64(neighbor), ifnull(n_lanes, 1))")
            )
            .applyInArrow(_pack_partition, PARCEL)
        )

    def send(self, kind: str, df: DataFrame) -> DataFrame:
        """Like `GraphPartition.send`, for a DataFrame of `node` followed by 64-bit columns."""
        layout = self._layout

        def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = (column.to_numpy() for column in batch.columns)
                yield from layout.send(kind, *columns).to_batches()

        return df.withColumn("node", col("node").cast("long")).mapInArrow(
            pack_rows, PARCEL
        )

    def step(
        self,
        func: Callable[[GraphPartition], pa.Table],
        messages: DataFrame,
        schema: str = PARCEL,
    ) -> DataFrame:
        """Deliver the messages and return the result of applying `func` to each partition."""
        layout = self._layout
        cogrouped = self._by_part(self._fixed).cogroup(self._by_part(messages))
        return cogrouped.applyInArrow(
            lambda topology, incoming: func(GraphPartition(layout, topology, incoming)),
            schema,
        )

    def _by_part(self, df: DataFrame) -> GroupedData:
        # Re-alias the columns to disambiguate repeated uses of one table across chained supersteps.
        aliased = df.toDF(*df.columns)
        return aliased.repartitionById(self._layout.n_parts, "part").groupBy("part")


def _pack_partition(nodes: pa.Table, arcs: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("node")
    arcs = arcs.sort_by([("node", "ascending"), ("neighbor", "ascending")])

    def to_int64(table: pa.Table, name: str) -> np.ndarray:
        return table[name].to_numpy().astype(np.int64)

    def pack_columns(kind: str, *columns: np.ndarray) -> pa.Table:
        return pack(np.full(len(columns[0]), nodes["part"][0].as_py()), kind, columns)

    ids, degrees, strengths = (
        to_int64(nodes, name) for name in ("node", "degree", "strength")
    )
    n_arcs = np.bincount(
        np.searchsorted(ids, to_int64(arcs, "node")), minlength=len(ids)
    )
    adjacency = (
        pack_columns(name, to_int64(arcs, name)) for name in ("neighbor", "weight")
    )
    return pa.concat_tables(
        [pack_columns("nodes", ids, degrees, strengths, n_arcs), *adjacency]
    )


def _unpack_messages(messages: pa.Table, kind: str, n_columns: int) -> np.ndarray:
    filtered = messages.filter(pc.equal(messages["kind"], kind))
    return np.hstack([np.empty((n_columns, 0), np.int64), *unpack(filtered, n_columns)])
