"""Small edge-case input tables. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tiecast.sources.tables import INPUT_TABLES, table_path

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
HUB = 7
IDS = [
    LOWEST_ID,
    HIGHEST_ID,
    -134,
    -33,
    -7,
    0,
    66,
    167,
    20_000_000,
    20_000_001,
    *range(1, 26),
]

# Start just before the Unix epoch to cover both negative and positive timestamps.
START = datetime(1969, 12, 20, tzinfo=UTC)


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet, leaving those missing from `tables` empty."""
    for name, schema in INPUT_TABLES.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows with nulls, NaNs, extreme IDs, duplicates, self-loops, ties and skew.

    One hub node appears in about a third of the rows.
    """
    rng = random.Random(seed)
    return {
        "interactions": _generate_interactions(rng),
        "interaction_feed": _generate_feed(rng),
        "interaction_lines": _lines(INTERACTION_FILES),
        "edge_lines": _lines(EDGE_FILES),
        "group_changes": _generate_group_changes(rng),
        "raw_scores": _with_duplicates(
            rng, [_random_raw_score(rng) for _ in range(400)]
        ),
        "trial_pairs": _generate_trials(rng),
        "pair_requests": [
            (n, _random_node(rng, wide=True), _random_node(rng, wide=True))
            for n in range(300)
        ],
        "model_weights": _generate_weights(rng),
    }


def _inject_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.03 else default


def _with_duplicates(rng, values):
    duplicated = values + rng.choices(values, k=len(values) // 8)
    rng.shuffle(duplicated)
    return duplicated


def _random_node(rng, wide=False):
    if wide and rng.random() < 0.5:
        return rng.randrange(100, 135)
    return _inject_edge_case(rng, HUB if rng.random() < 0.18 else rng.choice(IDS), None)


def _random_interaction(rng, a, b):
    groups = [
        _inject_edge_case(rng, rng.choice([0, 0, 1, 2, 4]), None, -1, 5) for _ in "ab"
    ]
    edge_cases = (None, math.nan, math.inf, -0.5, 2.0**31, 2.0**31 - 0.5, -0.0)
    counters = [
        _inject_edge_case(rng, rng.choice([0.0, 0.9, 1.0, 2.7, 40.0]), *edge_cases)
        for _ in range(6)
    ]
    return (a, b, *groups, *counters)


def _generate_interactions(rng):
    def make_row(a, b, group=1):
        return (a, b, group, group, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)

    random_rows = [
        _random_interaction(rng, _random_node(rng), _random_node(rng))
        for _ in range(190)
    ]
    leaves = [make_row(HUB, leaf) for leaf in range(100, 108)]
    chain = [make_row(1, 110), *(make_row(node, node + 1) for node in range(110, 116))]
    disconnected = [
        make_row(*pair) for pair in [(120, 121), (122, 123), (122, 124), (125, 125)]
    ]
    null_group_rows = [
        make_row(a, b, None) for a, b in [(2, 126), (126, 127), (127, 128), (129, 130)]
    ]
    other_rows = [make_row(131, None), (3, 132, 1, 1, *[0.0] * 6)]
    return (
        _with_duplicates(rng, random_rows)
        + leaves
        + chain
        + disconnected
        + null_group_rows
        + other_rows
    )


def _random_timestamp(rng):
    boundary_offset = timedelta(
        minutes=30 * rng.randrange(4), microseconds=rng.choice([0, 0, 1, -1])
    )
    return (
        START
        + timedelta(days=rng.choice([0, 1, 2, 9, 11, 12, 13, 30]))
        + boundary_offset
    )


def _generate_feed(rng):
    records = []
    for record_id in range(-5, 700):
        event_time = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([0, 0, -1, 24, 200]), microseconds=rng.randrange(2)
        )
        pair = (
            (_random_node(rng), _random_node(rng, True))
            if record_id % 3
            else rng.sample([HUB, 1, 2], 2)
        )
        records.append(
            (
                record_id,
                _inject_edge_case(rng, event_time, None),
                event_time + delay,
                *_random_interaction(rng, *pair),
            )
        )
    return _with_duplicates(rng, records)


def _generate_group_changes(rng):
    nodes = [HUB] * 8 + [LOWEST_ID, 0, 1, 2, 3, 4, 5, 6, 110, 120, 999]
    changes = [
        (
            n,
            rng.choice(nodes),
            rng.choice([0, 1, 1, 4, 5, None]),
            n % 3 == 0,
            _random_timestamp(rng),
        )
        for n in range(70)
    ]
    return _with_duplicates(rng, changes) + [(70, 121, None, True, START)]


def _random_raw_score(rng):
    score = _inject_edge_case(
        rng, rng.randrange(8) / 8, None, math.nan, math.inf, -math.inf, -0.0
    )
    return _random_node(rng), _inject_edge_case(
        rng, {"candidate": _random_node(rng), "score": score}, None
    )


def _generate_trials(rng):
    def make_trial(scorer, score, label):
        score = _inject_edge_case(rng, score, None, math.nan, -1.0, 1.5, 0.0, -0.0, 1.0)
        return (
            scorer,
            _random_node(rng),
            _random_node(rng, True),
            score,
            _inject_edge_case(rng, label, None, -1.0, 0.5),
        )

    fine_grained = [
        make_trial("fine", s, float(rng.random() < s))
        for s in (n / 457 for n in range(457))
    ]
    coarse_grained = [
        make_trial("Fine", rng.randrange(11) / 10, float(n % 3 == 0)) for n in range(80)
    ]
    single_class = [
        ("never", 1, 2, 0.3, 0.0),
        ("never", 1, 3, 0.6, 0.0),
        ("", 1, 2, 0.0, 1.0),
    ]
    return _with_duplicates(rng, fine_grained + coarse_grained) + single_class


def _generate_weights(rng):
    return [
        (model, slot, f"slot_{slot}", rng.uniform(-0.4, 0.4), rng.random(), scale)
        for model in ("current", "challenger", "Current")
        for slot, scale in enumerate([9.0, 0.0, 50.0] * 3 + [1e9] * 17)
        if slot not in (5, 17)
    ]


def _lines(files):
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(
            lines, start=2 if file_name == "headless.csv" else 1
        )
    ][::-1]


_HEADER = "A,B,x_A,x_B,c_AB,d_AB,c_BA,d_BA,s_AB,s_BA"
_VALID_LINE = "1,2,3,4,5,6,7,8,9,10"

INTERACTION_FILES = {
    "plain.csv": [
        _HEADER,
        _VALID_LINE,
        _VALID_LINE,
        " -1 ,\t002,3,4,-5.25,6.000000000000000000001,7,8,9,10\r",
        None,
        "",
        " \t\r",
        _HEADER,
        _VALID_LINE + ",",
        _VALID_LINE + "\n",
        _VALID_LINE + " ",
        *(
            _VALID_LINE.replace("1,", f"{bad},", 1)
            for bad in ("", "+1", "1.0", "1 1", "١", "9" * 19)
        ),
        *(
            _VALID_LINE.replace("5", bad)
            for bad in ("5.", ".5", "5e1", "NaN", '"5"', " 5")
        ),
    ],
    "shuffled.csv": [
        "note, s_ba ,S_AB,d_ba,c_ba,d_ab,c_ab,x_b,x_a,b,a,A\r",
        "café," + _VALID_LINE + ",x",
        '"a,b",' + _VALID_LINE + ",x",
    ],
    "incomplete.csv": [_HEADER.replace("x_B", "x"), _VALID_LINE],
    "null_header.csv": [None, _VALID_LINE],
    "headless.csv": [_VALID_LINE],
    "header_only.csv": [_HEADER],
}

EDGE_FILES = {
    "good.csv": [
        _VALID_LINE,
        _VALID_LINE,
        " +9,\t-2,3,4,5,6,7,8,9," + "9" * 18 + " \r",
        _VALID_LINE + ",junk,",
    ],
    "short.csv": [_VALID_LINE, "1,2,3"],
    "null.csv": [_VALID_LINE, None, ""],
    "blank.csv": [_VALID_LINE, ""],
    "fraction.csv": [_VALID_LINE + ".0"],
    "long.csv": [_VALID_LINE + "0" * 17],
    "gap.csv": [_VALID_LINE.replace("4", "")],
}
