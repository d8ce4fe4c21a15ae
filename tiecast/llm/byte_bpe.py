"""Byte-level BPE encoding and decoding, using padded matrices of pre-tokens bucketed by length.

At each step, every row merges its leftmost lowest-ranked pair and shifts the remaining symbols
left, shrinking the matrix by one column. Rows with no mergeable pair are emitted and removed.
Pre-tokens longer than the widest bucket are processed in overlapping chunks.
"""

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tiecast.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tiecast.llm.documents import select_id_and_text
from tiecast.llm.merge_rules import NO_MERGE, SPLIT_PATTERN, MergeRules, PreTokens

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1_024, 2_048, 4_096)
_PAD = np.iinfo(np.int32).max

# (pre-token indices, token count per pre-token, concatenated token ids)
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


class RankedVocabulary:
    """A ranked BPE vocabulary. Two symbols merge if their concatenation is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = pattern
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._rules = MergeRules(
            byte_symbols=[ranks[bytes([value])] for value in range(256)],
            pairs=[
                (ranks[token[:split]], ranks[token[split:]], rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            ],
            products=range(len(self._tokens)),
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "RankedVocabulary":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        pre_tokens = PreTokens(texts, self._pattern)
        indices, lengths, ids = map(
            np.concatenate, zip(*self._encode_all(pre_tokens.distinct))
        )
        positions = np.argsort(indices)[pre_tokens.codes]
        ordered_ids = ids[
            concat_ranges(lengths_to_offsets(lengths)[positions], lengths[positions])
        ]
        return to_list_array(
            ordered_ids, lengths_to_offsets(lengths[positions])[pre_tokens.offsets]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes. Null lists decode as empty; unknown ids raise IndexError."""
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return to_binary_array(data, offsets[lengths_to_offsets(counts)])

    def _encode_all(self, pre_tokens: pa.Array) -> Iterator[_Encoded]:
        """Encode pre-tokens. Exact vocabulary matches map to one id, regardless of merge rules."""
        data, offsets = flatten_bytes(pre_tokens)
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(vocab_ids >= 0)
        yield matched_indices, np.ones_like(matched_indices), vocab_ids[matched_indices]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        for bucket in range(len(_BUCKET_WIDTHS)):
            indices = np.flatnonzero(buckets == bucket)
            yield from self._merge(data, indices, offsets[indices], lengths[indices])
        for index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            ids = self.merge_in_pieces(
                data[offsets[index] : offsets[index + 1]], _BUCKET_WIDTHS[-1]
            )
            yield np.array([index]), np.array([len(ids)]), ids

    def merge_in_pieces(self, data: np.ndarray, width: int) -> np.ndarray:
        """Encode one long pre-token in chunks of `width` bytes to avoid quadratic running time.

        A token sequence is the correct encoding if every adjacent pair is the encoding of its own
        bytes. Two chunks can therefore be joined if the second starts with the token at which the
        first was split. Otherwise, the first chunk is re-encoded at twice the width.
        """
        chunks: list[tuple[int, np.ndarray]] = []
        start, row = 0, np.zeros(1, np.int64)
        while True:
            length = min(width, len(data) - start)
            merged = self._merge(data, row, row + start, row + length)
            ids = np.concatenate([ids for _, _, ids in merged])
            if chunks and ids[0] != chunks[-1][1][-1]:
                start, width = chunks.pop()[0], 2 * width
            elif start + length == len(data):
                return np.concatenate(
                    [*(chunk_ids[:-1] for _, chunk_ids in chunks), ids]
                )
            elif split := len(ids) * 7 // 8:
                chunks.append((start, ids[: split + 1]))
                start += self._tokens.take(ids[:split]).total_values_length
            else:
                width *= 2

    def _merge(
        self,
        data: np.ndarray,
        indices: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[_Encoded]:
        width = lengths.max(initial=1)
        matrix = np.full((len(indices), width + 1), _PAD, np.int32)
        data_mask = np.arange(width + 1) < lengths[:, None]
        matrix[data_mask] = self._rules.byte_symbols[
            data[concat_ranges(starts, lengths)]
        ]
        return _merge_rows(indices, matrix, self._rules)


def encode(docs: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Tokenize each row of `docs` without a shuffle, returning `doc_id` and `token_ids`.

    No special tokens are added. Null or empty text yields an empty array. Long texts are encoded
    in full, using memory linear in their length. Null and duplicate document ids pass through, and
    each row is encoded independently. Other columns are ignored; empty input gives empty output.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            ids = vocabulary.encode(chunk["text"].to_pylist())
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": ids})

    return select_id_and_text(docs).mapInArrow(
        encode_chunks, "doc_id long, token_ids array<int>"
    )


def decode(token_ids: Column | str, vocabulary: RankedVocabulary) -> Column:
    """Decode an array of token ids to bytes. Null arrays decode as empty; unknown ids fail the job.

    The result is binary because a slice of a text's token ids can end inside a multi-byte character.
    """

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_ids(token_ids)


def _merge_rows(
    indices: np.ndarray, symbols: np.ndarray, rules: MergeRules
) -> Iterator[_Encoded]:
    """Apply BPE merges to each row, yielding rows as they finish. The last column must be padding."""
    left, right = symbols[:, :-1], symbols[:, 1:]
    ranks = rules.ranks(left.ravel(), right.ravel()).reshape(left.shape)
    while len(indices):
        merge_cols = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(indices)), merge_cols]
        can_merge = min_ranks != NO_MERGE
        if not can_merge.all():
            finished = symbols[~can_merge]
            yield indices[~can_merge], (finished != _PAD).sum(axis=1), finished[
                finished != _PAD
            ]
        indices = indices[can_merge]
        merge_cols = merge_cols[can_merge]
        rows = np.arange(can_merge.sum())
        symbols = _delete_column_per_row(symbols[can_merge], merge_cols)
        ranks = _delete_column_per_row(ranks[can_merge], merge_cols)
        symbols[rows, merge_cols] = rules.products[min_ranks[can_merge]]
        for pair_cols in (np.maximum(merge_cols - 1, 0), merge_cols):
            ranks[rows, pair_cols] = rules.ranks(
                symbols[rows, pair_cols], symbols[rows, pair_cols + 1]
            )


def _delete_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a copy of the matrix with the element at `columns[i]` removed from each row `i`."""
    prefix_mask = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
