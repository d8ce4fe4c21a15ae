"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

Each word window is fingerprinted by its minimum k-gram hash, so two texts that share a full window
also share a fingerprint at the same offset within it. Documents and benchmark items are joined on
fingerprint, and each candidate match is expanded to its surrounding windows, which are compared
word for word. No matching window is missed, and hash collisions cause no false positives.

Every join matches at most one row per input row. A passage shared by many items is therefore
expanded only once per document, and the item ids are attached last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    expr,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tiecast.llm.arrays import (
    split_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    sliding_minimum,
)
from tiecast.llm.documents import select_id_and_text, with_row_key
from tiecast.llm.lookup import BloomFilter, bloom_might_contain
from tiecast.llm.words import ALPHANUMERIC, Words, ngram_hashes
from tiecast.session import collect_aggregates
from tiecast.sources.scratch import materialize

# `context` starts at `position` and covers every `width`-word window containing the selected k-gram.
_FINGERPRINT_SCHEMA = (
    "fingerprint long, width int, position long, context array<string>"
)


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is `window_words` consecutive words of an item, or the entire item if it is shorter.

    Returns `doc_id`, `row_key`, `n_words`, `n_hit`, `spans` (ranges of matched words, end
    exclusive), `item_ids` (distinct, sorted) and `contaminated`, which is true if at least one word
    and at least `min_hit_percent` percent of the words match.

    Null and empty texts have no words. Rows with null or duplicate ids are evaluated independently.
    An item with a null id produces matches but is omitted from `item_ids`. Other columns are
    ignored. Empty `items` yields no matches, and empty `docs` yields an empty result. Each text is
    scanned in full, using memory linear in its length, and only candidate matches leave the task.
    """
    item_marks = materialize(_fingerprint_items(items, window_words).distinct())
    widths = sorted(
        collect_aggregates(item_marks, widths="collect_set(width)").widths
    ) or [window_words]
    scanned = _scan_documents(
        docs, widths, BloomFilter(item_marks, "fingerprint").collect()
    )
    scanned = materialize(scanned.withColumn("row_no", monotonically_increasing_id()))
    doc_hits = _match_windows(scanned.selectExpr("row_no", "inline(marks)"), item_marks)
    merged = _merge_hits(scanned.drop("marks").join(doc_hits, "row_no", "left"))
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words")
    return merged.selectExpr(
        "doc_id",
        "row_key",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit",
        "spans",
        "coalesce(item_ids, array()) AS item_ids",
    ).withColumn("contaminated", is_contaminated)


@dataclass(frozen=True)
class _Winnower:
    """Winnowing fingerprinter guaranteed to detect any shared run of `width` words."""

    width: int

    @property
    def gram_words(self) -> int:
        return math.ceil(0.6 * self.width)

    def select(
        self, words: Words, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and fingerprint of each window's rightmost minimum-hash k-gram."""
        gram_hashes = ngram_hashes(words.hashes, self.gram_words)
        grams_per_window = self.width - self.gram_words + 1
        min_hashes = sliding_minimum(gram_hashes, grams_per_window)
        min_offsets = np.zeros(len(min_hashes), np.int16)
        for offset in range(1, grams_per_window):
            min_offsets[
                gram_hashes[offset : offset + len(min_hashes)] == min_hashes
            ] = offset
        window_starts = concat_ranges(
            words.offsets[text_indices],
            np.maximum(words.counts[text_indices] - self.width + 1, 0),
        )
        positions = window_starts + min_offsets[window_starts]
        positions = positions[run_start_mask(positions)]
        return positions, splitmix64(
            gram_hashes[positions] + np.uint64(self.width)
        ).view(np.int64)

    def marks(
        self, words: Words, positions: np.ndarray, fingerprints: np.ndarray
    ) -> pa.Table:
        """Build a table of the selected k-grams with their `text` index and context words."""
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        local_positions = positions - words.offsets[text_indices]
        n_before = np.minimum(local_positions, self.width - self.gram_words)
        n_forward = np.minimum(words.offsets[text_indices + 1] - positions, self.width)
        context = words.strings.take(
            concat_ranges(positions - n_before, n_before + n_forward)
        )
        return pa.table(
            {
                "text": text_indices,
                "fingerprint": fingerprints,
                "width": np.full(len(positions), self.width, np.int32),
                "position": local_positions - n_before,
                "context": to_list_array(
                    context.cast(pa.string()), lengths_to_offsets(n_before + n_forward)
                ),
            }
        )


def _fingerprint_items(items: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"], ALPHANUMERIC)
            widths = np.minimum(words.counts, window_words)
            for width in np.unique(widths[widths > 0]).tolist():
                winnower = _Winnower(width)
                selected = winnower.select(words, np.flatnonzero(widths == width))
                marks = winnower.marks(words, *selected)
                item_ids = chunk["item_id"].take(marks["text"].to_numpy())
                yield from marks.set_column(0, "item_id", item_ids).to_batches()

    texts = items.selectExpr("item_id", "string(text) AS text")
    id_type = texts.schema["item_id"].dataType.simpleString()
    return texts.mapInArrow(
        fingerprint_batches, f"item_id {id_type}, {_FINGERPRINT_SCHEMA}"
    )


def _scan_documents(
    docs: DataFrame, widths: list[int], bloom_bits: np.ndarray
) -> DataFrame:
    """Fingerprint documents in one pass, pruning with the items' Bloom filter inside each task."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"], ALPHANUMERIC)
            tables = []
            for winnower in map(_Winnower, widths):
                positions, fingerprints = winnower.select(
                    words, np.arange(chunk.num_rows)
                )
                is_candidate = bloom_might_contain(bloom_bits, fingerprints)
                tables.append(
                    winnower.marks(
                        words, positions[is_candidate], fingerprints[is_candidate]
                    )
                )
            marks = pa.concat_tables(tables).sort_by("text")
            offsets = np.searchsorted(
                marks["text"].to_numpy(), np.arange(chunk.num_rows + 1)
            )
            fields = [column.combine_chunks() for column in marks.columns[1:]]
            structs = pa.StructArray.from_arrays(fields, marks.column_names[1:])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "n_words": words.counts,
                    "marks": to_list_array(structs, offsets),
                }
            )

    schema = f"doc_id long, row_key long, n_words long, marks array<struct<{_FINGERPRINT_SCHEMA}>>"
    return with_row_key(select_id_and_text(docs)).mapInArrow(scan_batches, schema)


def _expand_to_windows(marks: DataFrame, id_column: str) -> DataFrame:
    """Explode each fingerprint into every full `window` around it, with its `start` and `end`."""
    return marks.selectExpr(
        "*", "explode(sequence(0, size(context) - width)) AS shift"
    ).selectExpr(
        id_column,
        "position + shift AS start",
        "position + shift + width AS end",
        "array_join(slice(context, shift + 1, width), ' ') AS window",
    )


def _match_windows(doc_marks: DataFrame, item_marks: DataFrame) -> DataFrame:
    """Return the matching window ranges (`hits`) and their `item_ids` for each `row_no`."""
    windows = materialize(
        _expand_to_windows(item_marks, "item_id")
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("holders", unhex(sha2(to_json("item_ids"), 256)))
    )
    hits_by_item_set = materialize(
        _confirmed_hits(doc_marks, item_marks, windows.drop("item_ids"))
        .groupBy("row_no", "holders")
        .agg(collect_set(struct("start", "end")).alias("hits"))
    )
    item_sets = materialize(windows.drop("window").distinct())
    return (
        hits_by_item_set.join(item_sets, "holders")
        .groupBy("row_no")
        .agg(
            expr("sort_array(flatten(collect_list(hits))) AS hits"),
            expr(
                "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
        )
    )


def _confirmed_hits(
    doc_marks: DataFrame, item_marks: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the document windows around shared fingerprints that exactly match an item window."""
    candidates = doc_marks.join(item_marks, "fingerprint", "left_semi")
    return _expand_to_windows(candidates, "row_no").join(windows, "window")


def _merge_hits(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `hits` into `spans`.

    With starts and ends sorted separately, a new span begins wherever a start exceeds the
    previous end.
    """
    with_bounds = df.withColumns(
        {
            "starts": expr("coalesce(hits.start, array())"),
            "ends": expr("sort_array(coalesce(hits.end, array()))"),
        }
    )
    spans_sql = """zip_with(
        filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
        filter(ends, (end, i) -> coalesce(end < get(starts, i + 1), true)),
        (start, end) -> named_struct('start', start, 'end', end))"""
    return with_bounds.withColumn("spans", expr(spans_sql))
