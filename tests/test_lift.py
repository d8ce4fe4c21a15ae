"""Tests for matching suggested pairs with controls, on a graph small enough to verify by hand."""

import pytest

from tests.helpers import (
    create_df,
    create_graph,
    create_links_df,
    parametrize_computation,
    rows,
)
from tiecast.operators.lift import compute_suggestion_lift

# Hubs 10, 20 and 30 have 2, 3 and 4 leaves, so their leaf pairs score 1/ln(2), 1/ln(3) and 1/ln(4).
STARS = [(hub, hub + leaf) for hub in (10, 20, 30) for leaf in range(1, hub // 10 + 2)]


def compute_lift(spark, links, suggested, met):
    suggestions_df = create_df(spark, "node long, candidate long", suggested)
    return compute_suggestion_lift(
        create_graph(spark, links), suggestions_df, create_links_df(spark, met)
    )


def three_stars(spark):
    # The last three are not candidates: an existing link, a self-pair and a pair with no common neighbor.
    suggested = [(12, 11), (11, 12), (21, 22), (31, 32), (10, 11), (11, 11), (11, 21)]
    return compute_lift(
        spark, STARS, suggested, met=[(11, 12), (22, 23), (31, 32), (33, 34), (11, 21)]
    )


def all_suggested(spark):
    return compute_lift(spark, STARS[:2], suggested=[(11, 12)], met=[(11, 12)])


@parametrize_computation(three_stars)
def test_pair_without_exact_match_uses_controls_with_nearest_score(result):
    lift = pytest.approx(2 / (0.5 + 0.5 + 0.2))
    assert rows(result) == [
        (11, 12, 1_442_695, True, 2, 0.5, lift),
        (21, 22, 910_239, False, 2, 0.5, lift),
        (31, 32, 721_348, True, 5, 0.2, lift),
    ]


@parametrize_computation(all_suggested)
def test_expected_rate_and_lift_are_null_without_controls(result):
    assert rows(result) == [(11, 12, 1_442_695, True, 0, None, None)]
