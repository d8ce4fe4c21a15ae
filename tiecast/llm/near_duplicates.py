"""Near-duplicate document clustering: fast similarity sketches, LSH banding, exact verification.

Documents with identical shingle sets are deduplicated into one node. The most central node in each
LSH bucket is its leader, and buckets that share a leader are merged into a candidate group, so
every candidate pair belongs to some group. Groups are split into blocks of bounded size. Each task
compares the full sets in one or two blocks (a tile) and emits only their connectivity. The first
pass compares each block together with its leader, so pairs are never enumerated and a large cluster
of near-duplicates takes linear work.

A second pass handles large groups that are not fully connected, such as pages that share a
template. Their nodes are re-bucketed by their rarest shingles, using exact prefix, positional and
length filters. The nodes that pass form new candidate groups, in which any node not connected to
the leader is compared against all other blocks.

Aggregates per bucket, group or component are materialized before they are joined back, because
adaptive query execution can only split a skewed join in that case.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tiecast.algorithms.components import component_labels
from tiecast.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    to_list_array,
    lengths_to_segment_ids,
)
from tiecast.llm.documents import select_id_and_text, join_by_row, with_row_key
from tiecast.llm.lookup import BloomFilter
from tiecast.llm.sketches import Banding, cluster_similar_sets, shingle_sets
from tiecast.session import eager_shuffle_cleanup
from tiecast.sources.scratch import Snapshot, materialize

_SHINGLES_PER_BLOCK_SLOT = 1_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_size: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row of `docs`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least `min_percent`; banding misses a pair at
    exactly that threshold about once in ten million. `component_id` is the smallest id in the
    connected component, and that document is marked `kept`. `block_size` limits the work per task
    and does not affect the result.

    Null texts and texts without words are never linked. Rows with null or duplicate ids are linked
    like any other, so identical rows get identical results. A component whose ids are all null has
    a null `component_id` and is kept. Other columns are ignored, and empty input gives empty
    output. Each text is shingled in full, using memory linear in its length, and long texts use
    more of a block's capacity.
    """
    texts = with_row_key(select_id_and_text(docs))
    with eager_shuffle_cleanup(docs.sparkSession):
        banding = Banding.for_similarity(min_percent / 100)
        sketches = materialize(_compute_sketches(texts, shingle_words, banding))
        nodes = materialize(_deduplicate_sets(sketches))
        groups = _build_candidate_groups(
            nodes.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
        )
        sets = Snapshot(_load_shingle_sets(texts, nodes, groups, shingle_words))
        labels = _CandidateVerifier(sets.rows, min_percent, block_size).labels(groups)
        sets.release()
        linked = materialize(nodes.select("node", "doc_id").join(labels, "node"))
        min_ids = materialize(
            linked.groupBy("label").agg(F.min("doc_id").alias("smallest"))
        )
        components = materialize(
            nodes.join(
                linked.join(min_ids, "label").select("node", "smallest"), "node", "left"
            )
            .filter("copies > 1 OR smallest IS NOT NULL")
            .selectExpr("content", "coalesce(smallest, doc_id) AS smallest")
        )
    return sketches.join(components, "content", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "doc_id <=> coalesce(smallest, doc_id) AS kept",
        "row_key",
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set hash (`content`) and LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            shingles, offsets = shingle_sets(chunk["text"], shingle_words)
            content_hashes = map(
                xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])
            )
            buckets = banding.buckets(shingles, offsets).ravel()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "n_shingles": np.diff(offsets),
                    "content": pa.array(content_hashes, pa.binary()),
                    "buckets": to_list_array(
                        buckets, banding.bands * np.arange(len(offsets))
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, row_key long, n_shingles long, content binary, buckets array<long>",
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Keep the lowest-id row per non-empty shingle set, adding a `copies` count and a `node` id."""
    representative = min_by(
        struct("doc_id", "row_key", "n_shingles", "buckets"),
        struct(isnull("doc_id"), "doc_id"),
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("content")
        .agg(representative.alias("first"), count("*").alias("copies"))
        .select(
            monotonically_increasing_id().alias("node"), "content", "copies", "first.*"
        )
    )


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Pair each `leader` with every `node` in its buckets, including itself.

    A node's centrality is the total size of its buckets. When a document has many edited copies,
    the original has the highest centrality and is the node that most copies are linked to.
    """
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    entries = entries.filter(BloomFilter(shared_buckets, "bucket").passes())
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        entries.join(shared_buckets, "bucket").withColumn("centrality", centrality)
    )
    leaders = members.groupBy("bucket").agg(
        expr("max(struct(centrality, node)).node AS leader")
    )
    with_leaders = members.join(materialize(leaders), "bucket")
    return materialize(with_leaders.select("leader", "node", "n_shingles").distinct())


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, groups: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `shingles` for each node in a candidate group.

    A Bloom filter drops nearly all other texts before the shuffle.
    """
    node_keys = nodes.select("node", "doc_id", "row_key")
    candidate_keys = materialize(node_keys.join(groups, "node", "left_semi"))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            sets = to_binary_array(*shingle_sets(chunk["text"], shingle_words))
            yield pa.record_batch({"node": chunk["node"], "shingles": sets})

    prefiltered = texts.filter(BloomFilter(candidate_keys, "row_key").passes())
    candidate_texts = join_by_row(prefiltered, candidate_keys).dropDuplicates(
        ["row_key", "node"]
    )
    return candidate_texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles binary"
    )


def _explode_shingles(sets: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "shingles"):
            data, offsets = flatten_bytes(chunk["shingles"])
            nodes = chunk["node"].take(lengths_to_segment_ids(np.diff(offsets) // 8))
            yield pa.record_batch({"node": nodes, "bucket": data.view(np.int64)})

    return sets.mapInArrow(explode_batches, "node long, bucket long")


def _links(connected: DataFrame) -> DataFrame:
    endpoints = ("least(node, root) AS node_a", "greatest(node, root) AS node_b")
    return connected.filter("node <> root").selectExpr(*endpoints).distinct()


def _find_unresolved_nodes(connected: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes of multi-block candidate groups that are not yet fully connected."""
    members = materialize(
        connected.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    is_unresolved = expr("min(block) < max(block) AND min(label) < max(label) AS open")
    unresolved_groups = materialize(
        members.groupBy("leader").agg(is_unresolved).filter("open")
    )
    return (
        members.join(unresolved_groups, "leader")
        .select("node", "n_shingles", "label")
        .distinct()
    )


class _CandidateVerifier:
    """Compares full shingle `sets` within candidate groups, in tiles of up to about two blocks."""

    def __init__(self, sets: DataFrame, min_percent: int, block_size: int):
        self._sets, self._min_percent = sets, min_percent
        slots_expr = f"ceil(n_shingles / {_SHINGLES_PER_BLOCK_SLOT})"
        self._share_of_block = f"least({slots_expr} / {block_size}, 0.5D)"

    def labels(self, groups: DataFrame) -> DataFrame:
        """Return a component `label` for each node linked by a similar pair within `groups`."""
        first_pass = materialize(self._connect(self._leader_tiles(groups), self._sets))
        labels = component_labels(_links(first_pass))
        unresolved = materialize(_find_unresolved_nodes(first_pass, labels))
        if (
            unresolved.isEmpty()
            or (entries := self._prefix_entries(unresolved)).isEmpty()
        ):
            return labels
        sets = self._sets_of(entries)
        second_pass = materialize(
            self._connect(self._leader_tiles(_build_candidate_groups(entries)), sets)
        )
        cross_block = self._connect(self._crossing_tiles(second_pass), sets)
        return component_labels(
            _links(first_pass.union(second_pass).union(cross_block))
        )

    def _sets_of(self, nodes: DataFrame) -> DataFrame:
        return self._sets.filter(BloomFilter(nodes, "xxhash64(node)").passes())

    def _prefix_entries(self, nodes: DataFrame) -> DataFrame:
        """Return as `bucket` each shingle that could be the rarest one shared by a similar pair.

        If a set has `rest` shingles that are no rarer than that one, the other set's size is at
        most `reach`. A shingle is retained if the sets containing it satisfy this bound in both
        directions and are not all connected already.
        """
        percent = self._min_percent
        shingles = _explode_shingles(self._sets_of(nodes))
        shared_shingles = Snapshot(
            shingles.groupBy("bucket").count().filter("count > 1")
        )
        prefixes = Snapshot(
            shingles.join(shared_shingles.rows, "bucket")
            .groupBy("node")
            .agg(
                expr("sort_array(collect_list(struct(count, bucket))).bucket AS shared")
            )
            .join(nodes, "node")
            .selectExpr(
                *nodes.columns,
                "size(shared) n",
                "posexplode(shared) AS (place, bucket)",
            )
            .selectExpr(*nodes.columns, "bucket", "bigint(n - place) AS rest")
            .filter(f"100 * rest >= {percent} * n_shingles")
            .withColumn(
                "reach", expr(f"{100 + percent} * rest div {percent} - n_shingles")
            )
        )
        size_bounds = prefixes.rows.groupBy("bucket").agg(
            F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")
        )
        within_bounds = materialize(
            prefixes.rows.join(materialize(size_bounds), "bucket")
            .filter("reach >= smallest AND n_shingles <= furthest")
            .select(*nodes.columns, "bucket")
        )
        shared_shingles.release()
        prefixes.release()
        bucket_flags = within_bounds.groupBy("bucket").agg(
            expr("min(label) < max(label) AS mixed")
        )
        return materialize(
            within_bounds.join(
                materialize(bucket_flags.filter("mixed")), "bucket", "left_semi"
            )
        )

    def _leader_tiles(self, groups: DataFrame) -> DataFrame:
        """Build one tile per block, replicating the group's leader into each."""
        block_counts = groups.groupBy("leader").agg(
            expr(f"ceil(sum({self._share_of_block})) AS n")
        )
        blocks_expr = (
            "if(node = leader, sequence(0, n - 1), array(pmod(xxhash64(node), n)))"
        )
        return (
            groups.join(materialize(block_counts), "leader")
            .selectExpr(*groups.columns, f"explode({blocks_expr}) AS block")
            .withColumn("other_block", col("block"))
        )

    def _crossing_tiles(self, connected: DataFrame) -> DataFrame:
        """Pair each block of `loose` nodes with every other block, in multi-block groups.

        A node is `loose` if it is not connected to its group's leader.
        """
        members = connected.filter("node <> leader").withColumn(
            "loose", expr("root <> leader")
        )
        block_counts = (
            members.groupBy("leader")
            .agg(
                expr(f"ceil(sum(if(loose, {self._share_of_block}, 0))) AS n_loose"),
                expr(f"ceil(sum(if(loose, 0, {self._share_of_block}))) AS n_attached"),
                expr("min(block) < max(block) AS divided"),
            )
            .filter("divided AND n_loose > 0")
            .withColumn("n_attached", expr("greatest(n_attached, 1)"))
        )
        own_block_expr = "if(loose, pmod(xxhash64(node), n_loose), n_loose + pmod(xxhash64(node), n_attached))"
        other_blocks_expr = "sequence(0, n_loose + if(loose, n_attached, 0) - 1)"
        member_cols = ("leader", "node", "n_shingles")
        return (
            members.join(materialize(block_counts), "leader")
            .selectExpr(
                *member_cols,
                f"{own_block_expr} AS own",
                f"explode({other_blocks_expr}) AS other",
            )
            .filter("own <> other")
            .selectExpr(
                *member_cols,
                "least(own, other) AS block",
                "greatest(own, other) other_block",
            )
        )

    def _connect(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """Cluster each tile and return every node with its cluster's `root`.

        The leader is always the root of the cluster that contains it.
        """
        min_percent = self._min_percent

        def cluster_tile(tile: pa.Table) -> pa.Table:
            tile = tile.take(
                np.argsort(tile["node"].to_numpy() != tile["leader"].to_numpy())
            )
            data, offsets = flatten_bytes(tile["shingles"].combine_chunks())
            root_indices = cluster_similar_sets(
                data.view(np.uint64), offsets // 8, min_percent
            )
            members = tile.select(["leader", "node", "n_shingles", "block"])
            return members.append_column("root", tile["node"].take(root_indices))

        return (
            tiles.join(sets, "node")
            .groupBy("leader", "block", "other_block")
            .applyInArrow(
                cluster_tile,
                "leader long, node long, n_shingles long, block long, root long",
            )
        )
