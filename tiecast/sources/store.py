"""Versioned, merge-on-read tables stored as numbered Parquet directories.

Each batch writes only its changed rows, to `<root>/<version>/<table>.<kind>`, and a single rename
publishes all of its tables atomically. Readers never see a partial batch, and a job can use the
batch label to check whether it has already been applied. Files are never rewritten in place.

The cost of a batch should be proportional to its changes. Sums and latest values are therefore
written as deltas without reading the stored rows, and tables that need lookups are laid out so that
Parquet's page index skips nearly all unrelated data.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright
from pyspark.sql.types import StructField, StructType

from tiecast.schemas import BOOLEAN, INT
from tiecast.session import run_concurrently
from tiecast.sources import folders
from tiecast.sources.tables import create_small_dataframe

_DELETED = "_deleted"
_HASH = "_hash"
_PART = "key_part"
_WHOLE = "whole"
_CHANGES = "changes"
_GATHERED = "gathered"
_VERSION_GLOB = "[0-9]*"

# Number of hash partitions for the built-in tables that batches run key lookups against.
LOOKUP_PARTITIONS = 32

# Lookups of up to this many values use page pruning. Larger lookups fall back to a full scan.
MAX_PAGE_LOOKUPS = 1_024
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "64",
    "parquet.page.size.row.check.min": "64",
}


@dataclass(frozen=True)
class Table:
    """A table definition. Keyed tables keep the latest row per key; unkeyed tables are append-only.

    A keyed table with a `fold` accepts deltas instead. `fold` maps each non-key column to the SQL
    aggregate that merges a key's rows, which must be commutative and associative.

    Set `n_parts` above 1 for a table that is looked up by its first column. The table is then
    sorted by a hash of that column and written in small pages, and full snapshots have one
    directory per partition. Like the schema, `n_parts` cannot change once rows are stored.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    n_parts: int = 1
    fold: Mapping[str, str] | None = None

    @property
    def lookup_column(self) -> str:
        """The column that determines a row's partition."""
        return self.schema.names[0]

    def hash(self) -> Column:
        """Return the hash of the lookup column, used as the sort key."""
        return F.hash(col(self.lookup_column).cast(self.schema[0].dataType))

    def part(self) -> Column:
        """Return the row's partition ID. Each partition covers a contiguous hash range."""
        return shiftright((self.hash() + 2**31) * self.n_parts, 32).cast("int")

    def stored_schema(self) -> StructType:
        """Return the on-disk schema, including any tombstone, hash and partition columns."""
        tombstone_fields = [StructField(_DELETED, BOOLEAN)] if self.key else []
        layout_fields = (
            [StructField(_HASH, INT), StructField(_PART, INT)]
            if self.n_parts > 1
            else []
        )
        return StructType([*self.schema, *tombstone_fields, *layout_fields])


class Store:
    """Versioned tables under one root directory. Supports only one writer at a time.

    A keyed table has at most `max_layers` layers, which bounds its read cost. At that limit, its
    deltas are compacted into one layer, or into a new full snapshot if they have reached a quarter
    of the size of the previous snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, max_layers: int = 16):
        self.spark = spark
        self.root = root
        self.max_layers = max_layers
        self._own_versions: list[folders.OwnFolder] = []

    def last_version(self) -> int:
        """Return the latest published version number, or -1 for an empty store."""
        version_paths = folders.find(self.spark, f"{self.root}/{_VERSION_GLOB}")
        return int(version_paths[-1].rpartition("/")[2]) if version_paths else -1

    def is_empty(self) -> bool:
        """Return whether the store has no published versions."""
        return self.last_version() < 0

    def has_batch(self, label: str) -> bool:
        """Return whether a batch with the given label has been published."""
        return bool(folders.find(self.spark, f"{self.root}/{_VERSION_GLOB}/_{label}"))

    @contextmanager
    def commit(self, label: str | None = None) -> Iterator["Commit"]:
        """Collect one batch's changes, then write and atomically publish them as the next version."""
        version = self.last_version() + 1
        commit = Commit(self)
        yield commit
        if not commit.layers:
            return
        staging = folders.OwnFolder(self.spark, self.root, "_staging")
        try:
            layers = commit.layers.items()
            writes = [
                partial(_write, *layer, f"{staging.path}/{name}")
                for name, layer in layers
            ]
            run_concurrently(self.spark, *writes)
            if label:
                folders.create(self.spark, f"{staging.path}/_{label}")
            staging.publish(
                folders.qualified(self.spark, f"{self.root}/{version:012d}")
            )
        except Exception:
            staging.remove()
            raise
        self._own_versions.append(staging)

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows. Later commits do not affect the returned DataFrame.

        `matching` holds lookup values for some columns, which must include the table's first. It
        filters each layer before the merge, and is used for partition and page pruning.
        """
        layers = self.layers(table)
        if not layers:
            return create_small_dataframe(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.stored_schema())
        predicate = _build_pruning_filter(table, matching)
        if table.key or table.n_parts > 1:
            scans = [
                reader.parquet(path).filter(predicate).drop(_HASH, _PART)
                for path in layers
            ]
        else:
            scans = [reader.parquet(*layers)]
        if not table.key:
            return _filter_by_keys(reduce(DataFrame.union, scans), matching)
        layer_dfs = [_filter_by_keys(scan, matching) for scan in scans]
        if layers[0].endswith(_WHOLE) and len(layers) > 1:
            # Avoid shuffling the full snapshot while the changed keys are few enough to broadcast.
            changed_keys = reduce(DataFrame.union, scans[1:]).select(*table.key)
            unchanged_df = layer_dfs[0].join(changed_keys, list(table.key), "left_anti")
            base_dfs = (
                [layer_dfs[0].join(changed_keys, list(table.key), "left_semi")]
                if table.fold
                else []
            )
            merged_df = unchanged_df.unionByName(
                _merge_layers(base_dfs + layer_dfs[1:], table)
            )
        else:
            merged_df = _merge_layers(layer_dfs, table)
        return merged_df.filter(~col(_DELETED)).select(table.schema.names)

    def layers(self, table: Table) -> list[str]:
        """Return the table's active layer paths: the latest full snapshot and subsequent deltas."""
        layers: list[str] = []
        for path in self._history(table):
            if path.endswith(_WHOLE):
                layers = []
            elif path.endswith(_GATHERED):
                layers = [layer for layer in layers if layer.endswith(_WHOLE)]
            layers.append(path)
        return layers

    def superseded(self, table: Table) -> list[str]:
        """Return the layer paths that new readers no longer need and a retention policy can delete."""
        history = self._history(table)
        current = self.layers(table)
        return [path for path in history if path not in current]

    def remove_superseded(self, table: Table) -> list[str]:
        """Delete the superseded layers written by this instance and return the remaining ones."""
        owned_versions = {folder.path: folder for folder in self._own_versions}
        for version_path, _, name in (
            path.rpartition("/") for path in self.superseded(table)
        ):
            if version_path in owned_versions:
                owned_versions[version_path].remove(name)
        return self.superseded(table)

    def _history(self, table: Table) -> list[str]:
        return folders.find(self.spark, f"{self.root}/{_VERSION_GLOB}/{table.name}.*")


@dataclass(frozen=True)
class Commit:
    """The pending writes of one batch, at most one per table."""

    store: Store
    layers: dict[str, tuple[Table, DataFrame]] = field(default_factory=dict)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table's contents with `rows`."""
        self._add(table, _to_live_rows(table, rows), _WHOLE)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to an unkeyed table."""
        self._add(table, _to_live_rows(table, rows), _CHANGES)

    def upsert(
        self, table: Table, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `deleted`. Keys must be unique across both."""
        changes = _to_live_rows(table, rows)
        if deleted is not None:
            tombstones = deleted.select(*table.key, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._change(table, changes)

    def fold_in(self, table: Table, deltas: DataFrame) -> None:
        """Merge `deltas` into a table using its `fold` aggregates. Keys must be unique."""
        self._change(table, _to_live_rows(table, deltas))

    def _change(self, table: Table, changes: DataFrame) -> None:
        spark = self.store.spark
        layers = self.store.layers(table)
        if len(layers) < self.store.max_layers:
            self._add(table, changes, _CHANGES)
            return
        reader = spark.read.schema(table.stored_schema())
        layer_dfs = [
            *(reader.parquet(path).drop(_HASH, _PART) for path in layers),
            changes,
        ]
        base_size, *delta_sizes = (folders.size(spark, path) for path in layers)
        if layers[0].endswith(_WHOLE) and 4 * sum(delta_sizes) < base_size:
            self._add(table, _merge_layers(layer_dfs[1:], table), _GATHERED)
        else:
            self._add(
                table, _merge_layers(layer_dfs, table).filter(~col(_DELETED)), _WHOLE
            )

    def _add(self, table: Table, rows: DataFrame, kind: str) -> None:
        self.layers[f"{table.name}.{kind}"] = table, rows


def _write(table: Table, rows: DataFrame, path: str) -> None:
    if table.n_parts == 1:
        rows.write.parquet(path)
        return
    partitioned_df = rows.withColumns({_HASH: table.hash(), _PART: table.part()}).hint(
        "rebalance", _PART
    )
    writer = partitioned_df.sortWithinPartitions(
        _PART, _HASH, *table.key
    ).write.options(**_SMALL_PAGE_OPTIONS)
    writer.parquet(path, partitionBy=_PART if path.endswith(_WHOLE) else None)


def _build_pruning_filter(table: Table, matching: DataFrame | None) -> Column:
    """Build a pushdown predicate that prunes the partitions and pages that cannot match."""
    if matching is None or table.n_parts == 1:
        return lit(True)
    hashes_df = matching.select(table.hash().alias(_HASH), table.part()).distinct()
    hash_rows = hashes_df.orderBy(_HASH).take(MAX_PAGE_LOOKUPS + 1)
    if not 0 < len(hash_rows) <= MAX_PAGE_LOOKUPS:
        return lit(bool(hash_rows))
    hashes, partition_ids = zip(*hash_rows)
    return col(_PART).isin(*set(partition_ids)) & expr(
        _build_membership_predicate(hashes)
    )


def _build_membership_predicate(hashes: Sequence[int]) -> str:
    """Build a binary search predicate over ascending hashes; `IN` prunes pages only by min/max."""
    if len(hashes) <= 4:
        return " OR ".join(f"{_HASH} = {value}" for value in hashes)
    lower = hashes[: len(hashes) // 2]
    upper = hashes[len(hashes) // 2 :]
    return (
        f"{_HASH} < {upper[0]} AND ({_build_membership_predicate(lower)})"
        f" OR {_HASH} >= {upper[0]} AND ({_build_membership_predicate(upper)})"
    )


def _filter_by_keys(rows: DataFrame, matching: DataFrame | None) -> DataFrame:
    return (
        rows if matching is None else rows.join(matching, matching.columns, "left_semi")
    )


def _merge_layers(layers: list[DataFrame], table: Table) -> DataFrame:
    """Merge layers by key using the table's `fold` aggregates, defaulting to the latest value."""
    if len(layers) == 1:
        return layers[0]
    indexed_dfs = (
        df.withColumn("_layer", lit(index)) for index, df in enumerate(layers)
    )
    latest_sql = {
        name: f"max_by({name}, _layer)" for name in layers[0].drop(*table.key).columns
    }
    aggregates = (
        expr(f"{sql} AS {name}")
        for name, sql in {**latest_sql, **(table.fold or {})}.items()
    )
    return (
        reduce(DataFrame.unionByName, indexed_dfs).groupBy(*table.key).agg(*aggregates)
    )


def _to_live_rows(table: Table, rows: DataFrame) -> DataFrame:
    conformed_df = rows.to(table.schema)
    return conformed_df.withColumn(_DELETED, lit(False)) if table.key else conformed_df
