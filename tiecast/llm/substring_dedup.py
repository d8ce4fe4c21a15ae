"""Exact substring deduplication across documents, using suffix arrays over bounded-size shards.

Documents are hash-partitioned once into packs of a few megabytes. Identical windows from across the
corpus are routed to the same shard, whose suffix array `suffix_sort` builds block by block:

1. Packs send short keys for their anchors (minimizers); shards report which occur more than once.
2. Packs send the deduplicated substrings around those anchors. Shards sort the suffixes and report
   which windows also occur in a document with a smaller ID.
3. Packs remove those windows.

Packs and shards are assigned to tasks by ID. Their count grows with the corpus, and a task holds
one in memory at a time. All steps are deterministic, so Spark can recompute any of them after an
executor is lost.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from tiecast.llm.documents import ROW_KEY, select_id_and_text
from tiecast.llm.substring_packs import (
    WindowConfig,
    DocumentPack,
    classify_anchors,
    find_duplicate_windows,
)
from tiecast.session import collect_aggregates

_ROW_BYTES = 32
_MAX_TASKS = 100_000
_ROUTING_SCHEMA = "pack int, shard int"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    pack_bytes: int = 6 * 2**20,
    crowd: int = 4_096,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs`.

    A byte of UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also occurs
    in the input text of a smaller `doc_id`. `spans` are the maximal removed ranges, end exclusive.
    `kept` is binary because a span can end inside a character. `pack_bytes` (the target pack size)
    and `crowd` (the hot-key threshold for anchors) affect only partitioning, not the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Rows with the same
    ID are not deduplicated against each other, and null IDs sort last. Other columns are ignored,
    and empty input gives an empty result. A document is never split across packs, so a very long
    one increases its pack's size and the task's memory usage proportionally.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    n_bytes = (
        collect_aggregates(texts, n=f"sum(octet_length(text) + {_ROW_BYTES}L)").n or 0
    )
    n_packs = max(
        math.ceil(n_bytes / pack_bytes), spark.sparkContext.defaultParallelism
    )
    config = WindowConfig(min_bytes, n_packs, crowd)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(min(n_packs, _MAX_TASKS), key).groupBy(key)

    def deduplicate_pack(pack: pa.Table, responses: pa.Table) -> pa.Table:
        responses_by_step = (
            responses.filter(pc.field("step") == step) for step in (1, 2)
        )
        return DocumentPack(pack, config).without_repeats(*responses_by_step)

    packs = repartition_and_group(
        texts.withColumn("pack", expr(f"int(pmod({ROW_KEY}, {n_packs}))")), "pack"
    )
    anchors = packs.applyInArrow(
        lambda pack: DocumentPack(pack, config).anchor_envelopes(),
        f"{_ROUTING_SCHEMA}, keys binary, uses binary",
    )
    statuses = repartition_and_group(anchors, "shard").applyInArrow(
        lambda shard: classify_anchors(shard, config),
        f"{_ROUTING_SCHEMA}, answer binary",
    )
    candidates = packs.cogroup(repartition_and_group(statuses, "pack")).applyInArrow(
        lambda pack, responses: DocumentPack(pack, config).parcel_envelopes(responses),
        f"{_ROUTING_SCHEMA}, text binary, lengths binary, owners binary",
    )
    duplicate_flags = repartition_and_group(candidates, "shard").applyInArrow(
        lambda shard: find_duplicate_windows(shard, config),
        f"{_ROUTING_SCHEMA}, answer binary",
    )
    responses = statuses.withColumn("step", lit(1)).union(
        duplicate_flags.withColumn("step", lit(2))
    )
    return packs.cogroup(repartition_and_group(responses, "pack")).applyInArrow(
        deduplicate_pack,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )
