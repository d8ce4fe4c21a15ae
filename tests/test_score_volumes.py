"""Tests that scores are shuffled and stored compactly, with task size independent of row count."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import create_df, create_links_df, rows
from tiecast import schemas, session
from tiecast.operators import features, suggestions

ENTRIES_SCHEMA = "node long, part long, n_parts long, candidate long, score double"
N_NODES, N_PAIRS = 2_000, 60_000


def get_shuffled_columns(df, capsys) -> list[list[str]]:
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    df.explain("formatted")
    plan = re.sub(r"#\w+", "", capsys.readouterr().out)
    return [
        columns.split(", ")
        for columns in re.findall(r"\) Exchange\nInput .*: \[(.*)\]", plan)
    ]


@pytest.mark.parametrize("calls", [3, -5, 2**62, None])
def test_drop_known_edges_preserves_profile_values(scattered, calls):
    profiles_df = create_df(
        scattered, schemas.PROFILES, [(n, n % 5, n**9, calls, 0, n) for n in range(9)]
    )
    pairs_df = create_links_df(scattered, combinations(range(9), 2))
    actual_df = features.drop_known_edges(
        pairs_df, pairs_df.filter("node_a = 0"), profiles_df
    )
    expected_df = features.attach_profiles(pairs_df.filter("node_a > 0"), profiles_df)
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_recommendation_lists_use_one_shuffle_of_packed_batches(scattered, capsys):
    scores_df = scattered.range(100).selectExpr(
        "id % 7 AS node", "id AS candidate", "id / 9 AS score"
    )
    shuffled_columns = get_shuffled_columns(
        suggestions.build_recommendation_lists(scores_df), capsys
    )
    assert shuffled_columns == [["part", "kind", "n_rows", "content"]]


def test_long_recommendation_lists_are_complete_and_sorted(scattered):
    score_rows = [(n % 2 or n % 10, n % 37, float(n % 11)) for n in range(200)]
    expected = defaultdict(list)
    for node, candidate, _ in sorted(score_rows, key=lambda row: (-row[2], row[1])):
        expected[node].append(candidate)
    scores_df = create_df(
        scattered, "node long, candidate long, score double", score_rows
    )
    assert (
        dict(rows(suggestions.build_recommendation_lists(scores_df, part_size=30)))
        == expected
    )
