"""Tests that the link prediction model trains on all pairs without shuffling or caching them."""

import re

import numpy as np
import pytest

from tests.helpers import create_df, create_graph, rows
from tiecast.operators import candidates
from tiecast.schemas import PAIR

PENALTY = 0.01


def test_flags_candidates_without_adding_rows(scattered):
    graph = create_graph(
        scattered, [*((0, n) for n in range(1, 20)), (1, 2), (19, 20)], block_size=8
    )
    flagged_pairs = [
        (0, 20),
        (1, 2),
        (3, 18),
        (3, 18),
        (5, 20),
        (98, 99),
        (None, 4),
        (4, None),
    ]
    flagged_df = create_df(scattered, "node_a long, node_b long", flagged_pairs)
    columns = (*PAIR, "common_neighbors", "linked")
    expected = [
        (*row, row[:2] in flagged_pairs)
        for row in rows(candidates.pair_scores(graph), *columns)
    ]
    assert (
        rows(candidates.pair_scores(graph, flagged=flagged_df), *columns, "flagged")
        == expected
    )


def examples():
    """Generate rows with two IDs, three features and an imbalanced label.

    The first feature is predictive, the second has a large offset and the third is constant.
    """
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 6_000))
    labels = rng.random(len(x)) < 1 / (1 + np.exp(3 - x - y / 2))
    values = np.column_stack([x, 500 + y, np.full(len(x), 0.1), labels]).tolist()
    return [(n, n + 1, *row) for n, row in enumerate(values)]
