"""SQL expressions for prefix filter join keys, over a set's `tokens` sorted rarest first.

A rare token is a join key on its own. Frequent tokens match ever more sets as the corpus grows, so
they are only used in pairs (k-wise signatures; Wang et al., 2016). They are bucketed by hash, and
each is paired with the rarer tokens in its bucket. Similar sets share more tokens than there are
buckets, so they must share either a rare token or one of these pairs.

A token is a "hit" if it is rare or is not the first in its bucket. Each hit before the first key
that two sets share implies a token missing from the other set. The prefix and positional filters
therefore apply as they do for single tokens, with positions counted in hits.
"""

FREQUENCY_BINS_PER_DOUBLING = 3
FREQUENCY_BIN_SHIFT = 56

# Up to this many sets per key, comparing them all is cheaper than generating token pairs.
MAX_SETS_PER_KEY = 2**10

# Tokens below this value occur fewer than MAX_SETS_PER_KEY times.
RARE_TOKEN_THRESHOLD = (
    FREQUENCY_BINS_PER_DOUBLING * (MAX_SETS_PER_KEY.bit_length() - 1)
    << FREQUENCY_BIN_SHIFT
)

# Pair codes are negative, unlike tokens. Bit layout, high to low: sign, position, join key.
_KEY_BITS = 40
_MAX_POSITION = 2 ** (63 - _KEY_BITS) - 1
_LOW_32_BITS_MASK = 2**32 - 1


def key_of(code: str) -> str:
    """Return SQL that extracts the join key from a pair code or a rare token."""
    return f"({code} & {2**_KEY_BITS - 1})"


def position_of(code: str) -> str:
    """Return SQL for a pair's position, a lower bound on the number of preceding hits."""
    return f"(shiftright({code}, {_KEY_BITS}) & {_MAX_POSITION})"


def min_match_size_sql(size: str, percent: int) -> str:
    """Return SQL for the minimum size of a set that can be similar to a set of `size` tokens."""
    return f"(({percent}L * {size} + 99) div 100)"


def pair_codes_sql(prefix_length: str, percent: int) -> str:
    """Return SQL for the pair codes of the first `prefix_length` hits at `percent` similarity.

    The smaller of two sets determines the level, and there are 4^level buckets. Level -1 covers
    sets that can match without sharing two tokens, so it uses single tokens as keys.
    """
    min_level, max_level = (
        f"if({percent}L * {n} <= 100, -1, int(log2(greatest(1, {percent}L * {n} div 400)) / 2))"
        for n in (min_match_size_sql("size(tokens)", percent), "size(tokens)")
    )
    single_codes = f"transform(slice(tokens, n_rare + 1, n_hits), (t, i) -> {_pair_code_sql('t', '0L')})"
    codes = f"transform(sequence({min_level}, {max_level}), level -> if(level < 0, {single_codes}, {_pairs()}))"
    n_rare = f"size(filter(slice(tokens, 1, {prefix_length}), t -> t < {RARE_TOKEN_THRESHOLD}))"
    prefix_codes = _let_sql(
        f"flatten({codes})", n_rare=n_rare, n_hits=f"{prefix_length} - n_rare"
    )
    return f"if(get(tokens, {prefix_length} - 1) < {RARE_TOKEN_THRESHOLD}, array(), {prefix_codes})"


def _pairs() -> str:
    """Return SQL for the pair codes of the `n_hits` hits after `n_rare` rare ones at one `level`.

    `dealt` holds the bucket and index of each candidate token, sorted so that buckets are
    contiguous. `firsts` holds the bucket start offsets, and `later` all other offsets (the hits).
    """
    rarer_token = f"tail[int(mate & {_LOW_32_BITS_MASK})]"
    hit_token = "tail[int(shiftright(hit, 32))]"
    hit_codes = _let_sql(
        f"transform(slice(dealt, start + 1, later[j] - start), mate -> {_pair_code_sql(rarer_token, hit_token)})",
        j=f"int(hit & {_LOW_32_BITS_MASK})",
        start="firsts[later[j] - j - 1]",
    )
    hits_by_rarity = (
        "sort_array(transform(later, (k, j) -> shiftleft(dealt[k], 32) | j))"
    )
    indices = "sequence(0, size(dealt) - 1)"
    return _let_sql(
        f"flatten(transform(slice({hits_by_rarity}, 1, n_hits), (hit, i) -> {hit_codes}))",
        tail="slice(tokens, n_rare + 1, n_hits + shiftleft(1, 2 * level))",
        class_bits=f"{2**FREQUENCY_BIN_SHIFT} - shiftleft(1L, greatest(32, {FREQUENCY_BIN_SHIFT} - 2 * level))",
        dealt="sort_array(transform(tail, (t, i) -> t & class_bits | i))",
        later=f"filter({indices}, k -> k > 0 AND (dealt[k] ^ dealt[k - 1]) <= {_LOW_32_BITS_MASK})",
        firsts=f"array_except({indices}, later)",
    )


def _pair_code_sql(rarer_token: str, hit_token: str) -> str:
    """Return SQL that encodes a pair for the `i`th non-rare hit. Each level has its own keys."""
    position = f"shiftleft(bigint(least(n_rare + i, {_MAX_POSITION})), {_KEY_BITS})"
    key = key_of(f"({rarer_token} ^ {hit_token} ^ level)")
    return f"{key} | {position} | {-(2**63)}L"


def _let_sql(body: str, **bindings: str) -> str:
    """Wrap `body` in let bindings that are evaluated once. Each can reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
    return body
