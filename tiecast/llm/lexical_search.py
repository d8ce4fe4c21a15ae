"""Ranked lexical search (integer BM25) that scores each distinct bag of words only once.

A document's score depends only on its length norm and its frequencies of the query items' terms.
Documents that match on both form an equivalence class: candidates are found by hash and verified by
comparing the bags. Each class is scored once, within its partition, against an inverted index of
the items. Tasks emit only the top classes per item, which are then expanded to their member
documents in ascending id order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    floor,
    octet_length,
    sort_array,
    xxhash64,
)

from tiecast.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    lengths_to_segment_ids,
    split_by_cost,
    concat_ranges,
)
from tiecast.llm.documents import select_id_and_text
from tiecast.llm.lookup import BloomFilter, count_by_slot
from tiecast.llm.shuffles import partial_top_k
from tiecast.llm.words import ALPHANUMERIC, Words
from tiecast.operators.ordering import add_running_totals, top_k
from tiecast.session import collect_aggregates, eager_shuffle_cleanup
from tiecast.sources.scratch import Snapshot, materialize

_CLASS_COLUMNS = ("class_hash", "norm", "bag")

# Fixed overhead added to each item's text size, so the number of items per block is also bounded.
_BYTES_PER_ITEM = 64
_MAX_ADDITIONS_PER_BATCH = 2**21


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    saturation_tenths: int = 8,
    length_percent: int = 90,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return each item's top `k` documents scoring above 0: `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be
    the number of documents with terms, L their total term count, and df a term's document
    frequency. The term's IDF weight is floor(1000 ln((2N + 2) / (2 df + 1))). With
    b = `length_percent`, a document of n terms has length norm m = 100 - b + (b n N) div L. Each
    distinct item term with frequency tf in the document contributes its weight times
    10^9 tf div (1000 tf + `saturation_tenths` m). Ties are broken by ascending id.

    Items are processed in blocks of at most `block_bytes` plus one text, and each block scans all
    documents once. A task holds one block's index, plus memory linear in the length of a text.

    Null and empty texts have no terms. Every row of `docs` counts as a document, including
    duplicates. Rows with a null id contribute to the corpus statistics but are never returned.
    Every distinct row of `items` gets its own ranking, regardless of its id. Other columns are
    ignored, and an empty input yields an empty result.
    """
    searcher = _BlockSearcher(
        select_id_and_text(docs), k, saturation_tenths, length_percent
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks = materialize(_assign_blocks(items, block_bytes))
        block_ids = collect_aggregates(
            blocks, numbers="sort_array(collect_set(block))"
        ).numbers or [0]
        results = [
            searcher.lists_of(blocks.filter(col("block") == block_id))
            for block_id in block_ids
        ]
    return reduce(DataFrame.union, results)


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    texts = (
        items.selectExpr("item_id", "string(text) AS text")
        .filter("text <> ''")
        .distinct()
    )
    item_bytes = octet_length("text").cast("long") + _BYTES_PER_ITEM
    with_offsets = add_running_totals(texts, [], ["item_id", "text"], end=item_bytes)
    block_id = floor((col("end") - item_bytes) / block_bytes)
    return with_offsets.select("item_id", "text", block_id.alias("block"))


@dataclass(frozen=True)
class _Bags:
    """Bags of words in CSR layout: term ids (`terms`, sorted per text) and their `frequencies`."""

    terms: np.ndarray
    frequencies: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Bags":
        term_ids = pc.index_in(words.strings, vocabulary).fill_null(-1).to_numpy()
        text_term_keys = (lengths_to_segment_ids(words.counts) << 32 | term_ids)[
            term_ids >= 0
        ]
        unique_keys, frequencies = np.unique(text_term_keys, return_counts=True)
        offsets = np.searchsorted(unique_keys >> 32, np.arange(len(words.offsets)))
        return cls(unique_keys & 0xFFFFFFFF, frequencies, offsets)

    @classmethod
    def unpack(cls, packed: pa.Array) -> "_Bags":
        data, offsets = flatten_bytes(packed)
        term_ids, frequencies = (
            data.view(np.uint32).reshape(-1, 2).T.astype(np.int64, order="C")
        )
        return cls(term_ids, frequencies, offsets // 8)

    def pack(self) -> pa.Array:
        pairs = np.column_stack([self.terms, self.frequencies]).astype(np.uint32)
        return to_binary_array(pairs.ravel(), 2 * self.offsets)

    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(np.diff(self.offsets))


class _ItemIndex:
    """Inverted index over a block of items, mapping each `vocabulary` term to its items."""

    def __init__(self, items: pa.Table):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.strings.unique()
        bags = _Bags.of(words, self.vocabulary)
        self._holders = bags.owners()[np.argsort(bags.terms, kind="stable")].astype(
            np.int32
        )
        self._counts = np.bincount(bags.terms, minlength=len(self.vocabulary))
        self._starts = np.cumsum(self._counts) - self._counts

    def scores(
        self, bags: _Bags, impacts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each batch of bags, yield its start index and a bag-by-item matrix of summed impacts."""
        n_items = len(self.item_ids)
        bag_indices = bags.owners()
        posting_counts = self._counts[bags.terms]
        additions_per_bag = np.bincount(
            bag_indices, posting_counts, len(bags.offsets) - 1
        ).astype(np.int64)
        for start, end in split_by_cost(
            additions_per_bag + n_items, _MAX_ADDITIONS_PER_BATCH
        ):
            term_slice = slice(bags.offsets[start], bags.offsets[end])
            flat_indices = np.repeat(
                (bag_indices[term_slice] - start) * n_items, posting_counts[term_slice]
            )
            flat_indices += self._holders[
                concat_ranges(
                    self._starts[bags.terms[term_slice]], posting_counts[term_slice]
                )
            ]
            score_matrix = np.zeros((end - start, n_items), np.int64)
            np.add.at(
                score_matrix.ravel(),
                flat_indices,
                np.repeat(impacts[term_slice], posting_counts[term_slice]),
            )
            yield start, score_matrix


class _TopKClasses:
    """Running top `k` classes per item, ordered by descending score, then smallest member id.

    These always contain the item's top `k` documents, because every class ranked above a
    document's own class contains a higher-ranked document.
    """

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._lowest_wanted = np.ones(n_items, np.int64)
        self.tables: list[pa.Table] = []

    def offer(self, scores: np.ndarray, members: pa.Array) -> None:
        if len(scores) >= self._k:
            kth_scores = np.partition(scores, -self._k, axis=0)[-self._k]
            np.maximum(self._lowest_wanted, kth_scores, out=self._lowest_wanted)
        class_indices, item_indices = np.nonzero(scores >= self._lowest_wanted)
        if not len(item_indices):
            return
        members = members.take(class_indices)
        candidates = pa.table(
            [
                item_indices,
                scores[class_indices, item_indices],
                pc.list_element(members, 0),
                members,
            ],
            ["item", "score", "first", "members"],
        )
        ranked = pa.concat_tables([*self.tables, candidates]).sort_by(
            [("item", "ascending"), ("score", "descending"), ("first", "ascending")]
        )
        item_indices = ranked["item"].to_numpy()
        ranks = np.arange(1, len(item_indices) + 1) - np.searchsorted(
            item_indices, item_indices
        )
        is_kth = ranks == self._k
        self._lowest_wanted[item_indices[is_kth]] = ranked["score"].to_numpy()[is_kth]
        self.tables = [ranked.filter(ranks <= self._k)]


@dataclass(frozen=True)
class _BlockSearcher:
    """Searches all `texts` for one block of items at a time."""

    texts: DataFrame
    k: int
    saturation_tenths: int
    length_percent: int

    def lists_of(self, items: DataFrame) -> DataFrame:
        """Return the ranked search results for one block of items."""
        index = _ItemIndex(items.toArrow())
        bags = Snapshot(self._bags(index.vocabulary))
        n_docs, n_terms = collect_aggregates(
            bags.rows, n_docs="count(*)", n_terms="ifnull(sum(n_terms), 1)"
        )
        doc_frequencies = count_by_slot(
            bags.rows,
            "bag",
            lambda packed: _Bags.unpack(packed).terms,
            len(index.vocabulary),
        )
        idf = np.floor(
            1000 * np.log((2.0 * n_docs + 2) / (2.0 * doc_frequencies + 1))
        ).astype(np.int64)
        b = self.length_percent
        eligible = bags.rows.filter(
            "doc_id IS NOT NULL AND length(bag) > 0"
        ).withColumn(
            "norm", expr(f"{100 - b} + ({b * n_docs}BD * n_terms) div {n_terms}")
        )
        id_type = items.schema["item_id"].dataType.simpleString()
        candidates = self._best_classes(self._classes(eligible), index, idf, id_type)
        sort_keys = [desc("score"), col("members")[0]]
        top_classes = top_k(
            partial_top_k(candidates, ["item"], sort_keys, self.k),
            ["item"],
            sort_keys,
            self.k,
        )
        exploded = top_classes.selectExpr(
            "item", "item_id", "score", "explode(members) AS doc_id"
        )
        ranked = top_k(exploded, ["item"], [desc("score"), "doc_id"], self.k)
        results = materialize(ranked.select("item_id", "rank", "doc_id", "score"))
        bags.release()
        return results

    def _bags(self, vocabulary: pa.Array) -> DataFrame:
        """Return the term count and `bag` of in-vocabulary terms for each document with terms."""

        def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "text"):
                words = Words(chunk["text"], ALPHANUMERIC)
                columns = [
                    chunk["doc_id"],
                    words.counts,
                    _Bags.of(words, vocabulary).pack(),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_terms", "bag"])

        bags = self.texts.mapInArrow(
            build_bags, "doc_id long, n_terms long, bag binary"
        )
        return bags.filter("n_terms > 0").withColumn("bag_hash", xxhash64("bag"))

    def _classes(self, bags: DataFrame) -> DataFrame:
        """Group documents by `bag` and `norm`, keeping the `k` smallest ids as `members`.

        Larger ids can never reach the top `k`. Hashes are counted first so that most
        single-document classes skip the shuffle.
        """
        hashed = bags.withColumn("class_hash", xxhash64("bag_hash", "norm"))
        duplicate_hashes = materialize(
            hashed.groupBy("class_hash").count().filter("count > 1")
        )
        maybe_duplicate = BloomFilter(duplicate_hashes, "class_hash").passes()
        grouped = (
            partial_top_k(
                hashed.filter(maybe_duplicate), _CLASS_COLUMNS, ["doc_id"], self.k
            )
            .groupBy(*_CLASS_COLUMNS)
            .agg(
                F.slice(sort_array(collect_list("doc_id")), 1, self.k).alias("members")
            )
        )
        return grouped.union(
            hashed.filter(~maybe_duplicate).select(*_CLASS_COLUMNS, array("doc_id"))
        )

    def _best_classes(
        self, classes: DataFrame, index: _ItemIndex, idf: np.ndarray, id_type: str
    ) -> DataFrame:
        """Return each partition's top `k` classes per `item`, with their `score`."""
        k, saturation = self.k, self.saturation_tenths

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_classes = _TopKClasses(len(index.item_ids), k)
            for chunk in split_batches(batches, "bag"):
                bags = _Bags.unpack(chunk["bag"])
                norms = chunk["norm"].to_numpy()[bags.owners()]
                tf = bags.frequencies
                impacts = idf[bags.terms] * (
                    10**9 * tf // (1000 * tf + saturation * norms)
                )
                for start, scores in index.scores(bags, impacts):
                    top_classes.offer(scores, chunk["members"][start:])
            for table in top_classes.tables:
                item_ids = index.item_ids.take(table["item"])
                yield from table.set_column(2, "item_id", item_ids).to_batches()

        schema = f"item long, score long, item_id {id_type}, members array<long>"
        return classes.drop("class_hash").mapInArrow(score_partition, schema)
