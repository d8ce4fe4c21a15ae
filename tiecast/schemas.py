"""Explicit schemas for every table that the library reads from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()

# Raw row columns. c counts messages, d calls and s files; the _ab suffix means sent from a to b.
ID_COLUMNS = ("a", "b")
GROUP_COLUMNS = ("x_a", "x_b")
COUNTERS = ("c_ab", "d_ab", "c_ba", "d_ba", "s_ab", "s_ba")
CHANNELS = {"messages": "c", "calls": "d", "files": "s"}

# Canonical edge columns. node_a is the smaller ID, and the _a counters are its outgoing traffic.
PAIR = ["node_a", "node_b"]
EDGE_COUNTERS = tuple(f"{channel}_{side}" for channel in CHANNELS for side in "ab")

# Columns of an arc, the directed edge from a node to one of its neighbors.
ARC = ["node", "neighbor"]


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def long_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to `LongType`, for unpacking into `schema`."""
    return dict.fromkeys(names, LONG)


_RAW_ROW_FIELDS = long_fields(*ID_COLUMNS, *GROUP_COLUMNS) | dict.fromkeys(
    COUNTERS, DOUBLE
)

INTERACTIONS = schema(**_RAW_ROW_FIELDS)
FEED = schema(
    record_id=LONG, event_time=TIMESTAMP, logged_at=TIMESTAMP, **_RAW_ROW_FIELDS
)
LINES = schema(file_name=STRING, line_no=LONG, line=STRING)
GROUP_CHANGES = schema(
    change_id=LONG, node=LONG, group_id=LONG, removed=BOOLEAN, changed_at=TIMESTAMP
)
SCORES = schema(node=LONG, suggestion=schema(candidate=LONG, score=DOUBLE))
TRIAL_PAIRS = schema(scorer=STRING, **long_fields(*PAIR), score=DOUBLE, label=DOUBLE)
PAIR_REQUESTS = schema(**long_fields("request_id", "node", "peer"))
MODEL_WEIGHTS = schema(
    model_name=STRING,
    slot=LONG,
    feature=STRING,
    weight=DOUBLE,
    center=DOUBLE,
    spread=DOUBLE,
)

NODE_GROUPS = schema(**long_fields("node", "group_id"))
EDGES = schema(**long_fields(*PAIR, "group_a", "group_b", *EDGE_COUNTERS))
GROUP_LINKS = schema(**long_fields("group_lo", "group_hi", "links", "potential"))
PROFILES = schema(**long_fields("node", "group_id", *CHANNELS, "degree"))
ADJACENCY = schema(**long_fields("node", "part", "n_parts"), neighbors=ArrayType(LONG))
PAIR_SCORES = schema(
    **long_fields(*PAIR, "common_neighbors"), adamic_adar=DOUBLE, shard=INT
)
MODEL_SLOTS = schema(
    slot=INT, feature=STRING, weight=DOUBLE, center=DOUBLE, spread=DOUBLE
)
