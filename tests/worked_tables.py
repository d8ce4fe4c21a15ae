"""Synthetic test tables, small enough to compute the expected results by hand."""

from datetime import UTC, datetime, timedelta
from math import nan

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


def timestamp_at(minutes: int) -> datetime:
    """Return the timestamp `minutes` after 00:00 UTC on Monday, 2024-03-04."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(minutes=minutes)


def _make_interaction(a, b, x_a, x_b, sent=1.0, returned=1.0, calls=0.0) -> tuple:
    return a, b, x_a, x_b, sent, calls, returned, 0.0, 0.0, 0.0


TABLES = {
    "interactions": [
        _make_interaction(1, 2, 0, 0, sent=2.5),
        _make_interaction(2, 1, 0, 0, returned=0.0),
        _make_interaction(1, 3, 0, 0),
        _make_interaction(2, 3, 0, 0),
        _make_interaction(2, 3, 0, 0),
        _make_interaction(3, 4, 0, 1, sent=0.0, returned=0.0),
        _make_interaction(4, 5, 1, 1),
        _make_interaction(5, 6, 1, 1),
        _make_interaction(6, 7, 1, 1),
        _make_interaction(8, 9, 0, 1),
        _make_interaction(9, 9, 1, 1),
        _make_interaction(None, 1, None, 0),
        _make_interaction(1, 2, 5, 0, sent=nan, returned=None),
    ],
    # Record 9 arrives late, with an event time exactly 30 minutes from both records 1 and 2.
    "interaction_feed": [
        (
            1,
            timestamp_at(0),
            timestamp_at(0),
            *_make_interaction(1, 4, 0, 1, sent=1.9, returned=0.0),
        ),
        (
            2,
            timestamp_at(60),
            timestamp_at(60 + MINUTES_PER_DAY),
            *_make_interaction(4, 1, 1, 0),
        ),
        (
            3,
            timestamp_at(91),
            timestamp_at(91),
            *_make_interaction(1, 4, 0, 1, returned=0.0),
        ),
        (
            4,
            timestamp_at(60),
            timestamp_at(60),
            *_make_interaction(4, 8, 1, 0, sent=2.0, calls=3.0),
        ),
        (
            1,
            timestamp_at(0),
            timestamp_at(0),
            *_make_interaction(1, 4, 0, 1, sent=1.9, returned=0.0),
        ),
        (
            5,
            timestamp_at(MINUTES_PER_WEEK),
            timestamp_at(MINUTES_PER_WEEK),
            *_make_interaction(1, 4, 2, 1),
        ),
        (6, None, timestamp_at(MINUTES_PER_WEEK), *_make_interaction(1, 2, 0, 0)),
        (
            7,
            timestamp_at(2 * MINUTES_PER_WEEK),
            timestamp_at(2 * MINUTES_PER_WEEK),
            *_make_interaction(8, 4, 0, 1, sent=nan),
        ),
        (
            8,
            timestamp_at(2 * MINUTES_PER_WEEK),
            timestamp_at(2 * MINUTES_PER_WEEK),
            *_make_interaction(50, 51, 3, 9, returned=0.0),
        ),
        (
            9,
            timestamp_at(30),
            timestamp_at(31 + MINUTES_PER_DAY),
            *_make_interaction(1, 4, 0, 1, returned=0.0),
        ),
        (
            10,
            timestamp_at(120),
            timestamp_at(120),
            *_make_interaction(8, 1, 0, 0, returned=0.0),
        ),
    ],
    # Changes 1 and 2 share a timestamp with records 2 and 4; change 4 shares one with record 10.
    "group_changes": [
        (1, 4, 2, False, timestamp_at(60)),
        (2, 4, 3, False, timestamp_at(60)),
        (2, 4, 3, False, timestamp_at(60)),
        (3, 4, 3, False, timestamp_at(100)),
        (4, 8, None, True, timestamp_at(120)),
        (5, 1, 7, False, timestamp_at(10)),
        (6, 8, 4, False, timestamp_at(200)),
        (7, 7, 1, True, timestamp_at(5)),
    ],
    "raw_scores": [
        (1, (4, 0.5)),
        (1, (8, 0.5)),
        (1, (4, 0.5)),
        (1, (1, 0.9)),
        (8, (1, 0.2)),
        (1, (5, nan)),
        (None, (1, 0.3)),
        (2, None),
    ],
    "trial_pairs": [
        ("x", 1, 2, 0.9, 1.0),
        ("x", 2, 1, 0.3, 0.0),
        ("x", 1, 3, 0.5, 1.0),
        ("x", 1, 4, 0.5, 0.0),
        ("x", 1, 5, 0.1, 0.0),
        ("y", 1, 2, 0.2, 1.0),
        ("y", 3, 1, 0.6, 1.0),
        ("y", 1, 4, 0.8, 0.0),
        ("y", 1, 5, 0.4, 0.0),
        ("y", 6, 6, 0.5, 1.0),
        ("y", 1, 7, nan, 1.0),
    ],
    "pair_requests": [
        (0, 1, 2),
        (1, 1, 4),
        (2, 5, 1),
        (3, 1, 6),
        (4, 1, 7),
        (5, 99, 99),
        (6, None, 1),
        (7, 1, 99),
    ],
}
