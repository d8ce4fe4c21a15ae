"""Streaming jobs that derive edges, profiles, groups and sessions from valid feed records.

Each job takes the feed as a stream and returns its running query. Results are independent of batch
boundaries, duplicate records and arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiecast import schemas
from tiecast.functions.clock import exceeds, utc_hour
from tiecast.functions.numeric import sum_aggregates
from tiecast.functions.pairs import group_pair_key
from tiecast.functions.validity import is_valid_record
from tiecast.operators import groups, sessions
from tiecast.operators.cleaning import (
    canonicalize_edges,
    distinct_links,
    get_invalid_records,
    deduplicate_records,
    get_valid_records,
)
from tiecast.operators.profiles import to_directed_activity, symmetrize_edges
from tiecast.schemas import (
    BOOLEAN,
    CHANNELS,
    LONG,
    PAIR,
    STRING,
    TIMESTAMP,
    long_fields,
    schema,
)
from tiecast.sources.scratch import materialize
from tiecast.sources.store import LOOKUP_PARTITIONS, Commit, Table
from tiecast.streaming.runner import Sink

LATENESS_THRESHOLD = timedelta(hours=24)

EDGES = Table(
    "feed_edges",
    StructType(
        [
            *schema(record_id=LONG, event_time=TIMESTAMP),
            *schemas.EDGES,
            *schema(late=BOOLEAN),
        ]
    ),
)
QUARANTINE = Table("quarantine", StructType([*schemas.FEED, *schema(reason=STRING)]))
PROFILES = Table(
    "profiles",
    schema(**long_fields("node", *CHANNELS, "n_contacts"), last_event_time=TIMESTAMP),
    ["node"],
)
HOURLY_LINKS = Table(
    "hourly_links",
    schema(
        hour_start=TIMESTAMP,
        **long_fields(*groups.GROUP_PAIR_COLUMNS, "n_records", *CHANNELS),
    ),
    ["hour_start", *groups.GROUP_PAIR_COLUMNS],
)
NODE_GROUPS = Table(
    "node_groups",
    schema(**long_fields("node", "group_id", "n_reports", "n_groups")),
    ["node"],
)
SESSIONS = Table(
    "sessions",
    schema(
        **long_fields(*PAIR),
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        **long_fields("n_records", "messages"),
        a_began=BOOLEAN,
        b_began=BOOLEAN,
    ),
    [*PAIR, "session_start"],
    LOOKUP_PARTITIONS,
)


def clean_edges(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate the feed, appending canonical edges to `EDGES` and invalid rows to `QUARANTINE`."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        is_late = exceeds("event_time", "logged_at", LATENESS_THRESHOLD)
        valid_df = batch_df.filter(is_valid_record()).withColumn("late", is_late)
        commit.append(
            EDGES, canonicalize_edges(valid_df, ["record_id", "event_time", "late"])
        )
        commit.append(QUARANTINE, get_invalid_records(batch_df))

    return sink.apply(deduplicate_records(feed), EDGES, process_batch)


def node_profiles(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each node's traffic, exact distinct contact count and last event time into `PROFILES`."""
    edges = canonicalize_edges(get_valid_records(feed), ["event_time"])
    outgoing_activity = to_directed_activity(edges, "event_time").withColumn(
        "n_contacts", lit(0)
    )
    links = distinct_links(feed.filter(is_valid_record()))
    contacts = symmetrize_edges(links).withColumn("n_contacts", lit(1))
    totals = (
        outgoing_activity.unionByName(contacts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *sum_aggregates([*CHANNELS, "n_contacts"]),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return sink.upsert(totals, PROFILES)


def hourly_group_links(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert record counts and traffic per hour and reported group pair into `HOURLY_LINKS`."""
    channel_sums = (expr(f"sum({name}_a + {name}_b) AS {name}") for name in CHANNELS)
    hourly_totals = (
        canonicalize_edges(get_valid_records(feed), ["event_time"])
        .groupBy(utc_hour("event_time").alias("hour_start"), *group_pair_key())
        .agg(count("*").alias("n_records"), *channel_sums)
    )
    return sink.upsert(hourly_totals, HOURLY_LINKS)


def resolve_groups(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each node's group, resolved by vote over all its reports so far, into `NODE_GROUPS`."""
    return sink.upsert(
        groups.resolve_votes(groups.group_votes(get_valid_records(feed))), NODE_GROUPS
    )


def contact_sessions(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Sessionize each pair's interactions into `SESSIONS`. Late records can extend or merge sessions.

    Spark's session windows emit a session only after the watermark has finalized it, so this job
    instead merges new records with the stored sessions of the same pairs.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_sessions = sessions.build_partial_sessions(batch_df)
        stored_sessions = sink.store.read(
            SESSIONS, matching=new_sessions.select(PAIR).distinct()
        )
        mergeable_sessions = materialize(
            sessions.filter_mergeable_sessions(stored_sessions, new_sessions)
        )
        merged_sessions = materialize(
            sessions.merge_sessions(mergeable_sessions.unionByName(new_sessions))
        )
        commit.upsert(
            SESSIONS,
            merged_sessions.join(
                mergeable_sessions, [*SESSIONS.key, "n_records"], "left_anti"
            ),
            deleted=mergeable_sessions.join(merged_sessions, SESSIONS.key, "left_anti"),
        )

    interactions = get_valid_records(feed.filter("a <> b")).select(
        "a", "b", "event_time", "c_ab", "c_ba"
    )
    return sink.apply(interactions, SESSIONS, process_batch)
