"""Tests for resolving node groups and counting links between groups."""

import pytest

from tests import worked_example
from tests.helpers import create_df, rows
from tiecast.operators import groups
from tiecast.operators.cleaning import canonicalize_edges
from tiecast.schemas import GROUP_LINKS, INTERACTIONS


@pytest.mark.parametrize(
    ("as_a", "as_b", "extremes", "majority"),
    [
        pytest.param({2: 4, 3: 1}, {3: 2}, 3, 2, id="a lone group counts twice"),
        pytest.param(
            {0: 4, 1: 3, 2: 1}, {1: 3, 2: 1}, 0, 1, id="a middle group gains nothing"
        ),
        pytest.param({4: 1}, {1: 1}, 1, 1, id="totals tie"),
        pytest.param({1: 2, 3: 2}, {}, 1, 1, id="counts tie on one side"),
    ],
)
def test_voting_strategies(spark, as_a, as_b, extremes, majority):
    records = [(1, 2, group, 0) for group, n in as_a.items() for _ in range(n)]
    records += [(2, 1, 0, group) for group, n in as_b.items() for _ in range(n)]
    interactions = create_df(spark, "a long, b long, x_a long, x_b long", records)
    assert rows(groups.resolve_groups(interactions)) == [(1, extremes), (2, 0)]
    assert rows(groups.resolve_groups(interactions, "majority")) == [
        (1, majority),
        (2, 0),
    ]


def test_unknown_voting_strategy_raises(spark):
    with pytest.raises(ValueError, match="vote must be"):
        groups.resolve_groups(create_df(spark, INTERACTIONS, []), "loudest")


def test_odds_match_worked_example(spark):
    interactions = create_df(spark, INTERACTIONS, worked_example.ROWS)
    nodes = groups.resolve_groups(interactions)
    links = groups.group_links(
        groups.repair_edge_groups(canonicalize_edges(interactions), nodes), nodes
    )
    actual = {row[:2]: row[2:] for row in rows(groups.group_odds_zscore(links))}
    assert len(actual) == 15
    assert actual[0, 1] == pytest.approx((3, 4, 3.0, 3.369087), abs=1e-6)
    assert actual[1, 3] == pytest.approx((1, 4, 1 / 3, -0.086387), abs=1e-6)
    assert actual[4, 4] == pytest.approx((0, 1, 0.0, -0.518321), abs=1e-6)


def test_fully_linked_groups_have_null_odds_and_equal_odds_have_zero_zscore(spark):
    links = create_df(spark, GROUP_LINKS, [(0, 0, 3, 3), (0, 1, 1, 11), (1, 1, 2, 22)])
    assert rows(groups.group_odds_zscore(links), "odds", "z") == [
        (None, None),
        (0.1, 0),
        (0.1, 0),
    ]


def test_potential_avoids_int32_overflow_and_includes_empty_groups(spark):
    nodes = spark.range(200_000).selectExpr("id AS node", "id % 2 AS group_id")
    potential = groups.group_pair_potential(nodes, num_groups=3)
    assert rows(potential, "group_lo", "group_hi", "potential") == [
        (0, 0, 4_999_950_000),
        (0, 1, 10_000_000_000),
        (0, 2, 0),
        (1, 1, 4_999_950_000),
        (1, 2, 0),
        (2, 2, 0),
    ]
