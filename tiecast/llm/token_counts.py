"""Byte-level BPE token counting, using vectorized merges over ragged arrays.

The distinct pre-tokens of a chunk of texts are concatenated into one array. In each iteration, every
pre-token merges all occurrences of its lowest-ranked pair, and is dropped from the array once no
mergeable pair remains. Ranks only increase, so the number of iterations is bounded by the number of
merge rules, regardless of pre-token length.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiecast.llm.arrays import (
    CHUNK_BYTES,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from tiecast.llm.documents import select_id_and_text
from tiecast.llm.merge_rules import NO_MERGE, SPLIT_PATTERN, MergeRules, PreTokens

# Bytes that map to their own code point in a byte-level vocabulary. All other bytes map, in
# order, to code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


@dataclass(frozen=True)
class MergeList:
    """A BPE tokenizer defined by ordered merges and added tokens, which always count as one token."""

    rules: MergeRules
    added_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> "MergeList":
        """Read a `tokenizer.json`. Anything but a plain byte-level BPE raises ValueError."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            merge_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError(
                f"{path} has a merge that ranks before the merge of one of its parts"
            )
        substitute_code_points = iter(range(0x100, 0x200))
        alphabet = [
            chr(b if b in _PRINTABLE_BYTES else next(substitute_code_points))
            for b in range(256)
        ]
        rules = MergeRules(
            byte_symbols=[vocab[character] for character in alphabet],
            pairs=[
                (vocab[left], vocab[right], rank)
                for rank, (left, right) in enumerate(merges)
            ],
            products=[vocab[left + right] for left, right in merges],
        )
        return cls(rules, tuple(token["content"] for token in spec["added_tokens"]))

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_token_pattern = re.compile("|".join(map(re.escape, longest_first)))
        segments = [
            added_token_pattern.split(text) if longest_first else [text]
            for text in texts
        ]
        n_segments = np.array([len(parts) for parts in segments])
        pre_tokens = PreTokens(
            (part for parts in segments for part in parts), SPLIT_PATTERN
        )
        cumulative_counts = lengths_to_offsets(
            _count_merged_symbols(pre_tokens.distinct, self.rules)[pre_tokens.codes]
        )
        return (
            np.diff(
                cumulative_counts[pre_tokens.offsets[lengths_to_offsets(n_segments)]]
            )
            + n_segments
            - 1
        )


def count_tokens(docs: DataFrame, tokenizer: MergeList) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row of `docs`, without a shuffle.

    No BOS or EOS token is added; an added token that appears in the text counts as one token. Null
    or empty text has zero tokens. Each text is processed whole, using memory linear in its length.
    Null and duplicate IDs pass through, and each row is counted independently. Other columns are
    ignored, and empty input gives an empty result.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", 2 * CHUNK_BYTES):
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            n_tokens = tokenizer.count(chunk["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _count_merged_symbols(pre_tokens: pa.Array, rules: MergeRules) -> np.ndarray:
    """Return the number of symbols in each pre-token after applying all merges."""
    data, offsets = flatten_bytes(pre_tokens)
    return _merge_batch(rules.byte_symbols[data], np.diff(offsets), rules)


def _merge_batch(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Apply merges to the sequences concatenated in `symbols` and return their final lengths.

    `ranks[i]` is the rank of the pair starting at `i`; only ranks adjacent to a merge are recomputed.
    """
    final_lengths = lengths.copy()
    active_indices = np.arange(len(lengths))
    ranks = np.full(len(symbols), NO_MERGE, np.int32)
    changed = np.ones(len(symbols), bool)
    while len(active_indices):
        offsets = lengths_to_offsets(lengths)
        stale = np.flatnonzero(changed[:-1] | changed[1:])
        ranks[stale] = rules.ranks(symbols[stale], symbols[stale + 1])
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        has_merge = min_ranks != NO_MERGE
        keep_mask = np.repeat(has_merge, lengths)
        merge_positions = _drop_overlapping_merges(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[merge_positions] = rules.products[ranks[merge_positions]]
        keep_mask[merge_positions + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[merge_positions] = True
        lengths = (lengths - np.diff(np.searchsorted(merge_positions, offsets)))[
            has_merge
        ]
        active_indices = active_indices[has_merge]
        final_lengths[active_indices] = lengths
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        changed = changed[keep_mask]
    return final_lengths


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs (e.g. `aaaa`), leftmost first."""
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]
