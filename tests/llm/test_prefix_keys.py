"""Test that similar sets always share a prefix key and others rarely do, even with frequent tokens."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import create_df, rows
from tiecast.llm.prefix_keys import (
    RARE_TOKEN_THRESHOLD,
    key_of,
    pair_codes_sql,
    position_of,
)


def get_pair_key_positions(spark, sets, threshold_percent):
    """Return a mapping from token-pair key to position for each set."""
    df = create_df(spark, "id long, tokens array<long>", enumerate(map(sorted, sets)))
    codes_expr = pair_codes_sql(
        f"int({100 - threshold_percent} * size(tokens) div 100 + 1)", threshold_percent
    )
    decode_exprs = (
        f"transform(codes, code -> {extract('code')})"
        for extract in (key_of, position_of)
    )
    decoded_rows = rows(
        df.selectExpr("id", f"{codes_expr} AS codes").selectExpr("id", *decode_exprs)
    )
    return [dict(zip(keys, positions)) for _, keys, positions in decoded_rows]


@pytest.mark.parametrize("percent", [10, 50, 80, 100])
def test_similar_sets_without_common_rare_token_share_prefix_pair_key(spark, percent):
    rng, sets = random.Random(percent), []
    for size in (1, 2, 3, 5, 12, 22, 35, 85, 140, 340):
        base_tokens = [RARE_TOKEN_THRESHOLD + rng.getrandbits(58) for _ in range(size)]
        for _ in range(40):
            n_removed, n_added = (
                rng.randint(0, size * (100 - percent) // n) for n in (100, 400)
            )
            added_tokens = (
                rng.randrange(2 * RARE_TOKEN_THRESHOLD) for _ in range(n_added)
            )
            sets.append({*rng.sample(base_tokens, size - n_removed), *added_tokens})
    n_similar = 0
    for (x, x_keys), (y, y_keys) in combinations(
        zip(sets, get_pair_key_positions(spark, sets, percent)), 2
    ):
        if 100 * len(x & y) >= percent * len(x | y):
            n_similar += 1
            shared_keys = x_keys.keys() & y_keys.keys()
            assert any(
                x_keys[key] <= len(x - y) and y_keys[key] <= len(y - x)
                for key in shared_keys
            )
    assert n_similar > 1_000


def test_unrelated_sets_of_frequent_tokens_rarely_collide(spark):
    rng = random.Random(0)
    vocabulary = [RARE_TOKEN_THRESHOLD + rng.getrandbits(58) for _ in range(5_000)]
    sets = [rng.sample(vocabulary, 30) for _ in range(3_000)]
    pair_counts = Counter(
        key for keys in get_pair_key_positions(spark, sets, 80) for key in keys
    )
    token_counts = Counter(token for tokens in sets for token in sorted(tokens)[:7])
    pair_collisions, token_collisions = (
        sum(n * (n - 1) for n in c.values()) for c in (pair_counts, token_counts)
    )
    assert (
        pair_counts.total() < 2.5 * token_counts.total()
        and pair_collisions < token_collisions / 20
    )
