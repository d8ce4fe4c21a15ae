"""Pre-tokenization and merge rank lookup shared by both byte-level BPE operators."""

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tiecast.llm.arrays import lengths_to_offsets

# The standard split pattern for byte-level BPE vocabularies: contractions, letters, numbers, other
# characters, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16. `regex` recognizes them, but the reference tokenizer
# libraries do not, and split them like any unassigned code point.
_POST_UNICODE_16_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_UNASSIGNED_CHAR = "\uffff"

NO_MERGE = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pre_tokenize(texts: list[str], pattern: str) -> Iterator[list[str]]:
    """Yield the matches of a split pattern in each text, using Unicode 16 character classes."""
    splitter = regex.compile(pattern)
    masking_flags = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _POST_UNICODE_16_CHARS
    )
    for text, needs_masking in zip(texts, masking_flags.to_pylist()):
        if needs_masking:
            masked = regex.sub(_POST_UNICODE_16_CHARS, _UNASSIGNED_CHAR, text)
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text)


class PreTokens:
    """Pre-tokens of a batch of texts, dictionary-encoded so each distinct one is merged only once.

    `distinct[codes[j]]` is the j-th pre-token, and the pre-tokens of text `i` start at `offsets[i]`.
    """

    def __init__(self, texts: Iterable[str], pattern: str):
        token_arrays = [
            pa.array(tokens, pa.string())
            for tokens in _pre_tokenize(list(texts), pattern)
        ]
        encoded = pa.concat_arrays(token_arrays).cast(pa.binary()).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(
            np.array([len(tokens) for tokens in token_arrays])
        )


class MergeRules:
    """A hash table with linear probing that maps each mergeable symbol pair to its rank.

    `byte_symbols[b]` is the symbol for byte `b`, and `products[r]` is the symbol produced by the
    merge with rank `r`. `pairs` holds (left symbol, right symbol, rank) tuples.
    """

    def __init__(
        self,
        byte_symbols: Sequence[int],
        pairs: Sequence[tuple[int, int, int]],
        products: Sequence[int],
    ):
        self.byte_symbols = np.array(byte_symbols, np.int32)
        self.products = np.array(products, np.int32)
        left, right, ranks = np.array(pairs, np.int64).reshape(-1, 3).T
        self._bits = (3 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys = left << 32 | right
        slots = self._home_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next_slots(slots[~inserted])

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * _SLOT_MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or `NO_MERGE` if it is not mergeable."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home_slots(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = self._next_slots(slots[pending])
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self._ranks[slots]
