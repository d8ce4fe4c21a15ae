"""Queries that replay historical data through the streaming jobs and return the final tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiecast.operators.suggestions import rank_suggestions
from tiecast.queries import inputs
from tiecast.schemas import FEED, PAIR_REQUESTS
from tiecast.sources.scratch import materialize
from tiecast.sources.store import Store
from tiecast.sources.tables import table_path
from tiecast.streaming import links, traffic
from tiecast.streaming.runner import Sink, replay


def stream_clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid feed records as canonical edges with a late-arrival flag."""
    return _replay_feed(spark, data_dir, traffic.clean_edges).read(traffic.EDGES)


def stream_node_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's traffic totals and contact count in the feed."""
    return _replay_feed(spark, data_dir, traffic.node_profiles).read(traffic.PROFILES)


def stream_group_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interactions and traffic between groups in hourly event-time windows."""
    return _replay_feed(spark, data_dir, traffic.hourly_group_links).read(
        traffic.HOURLY_LINKS
    )


def stream_resolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each node's group by voting over all groups reported for it in the feed."""
    return _replay_feed(spark, data_dir, traffic.resolve_groups).read(
        traffic.NODE_GROUPS
    )


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's interactions with a maximum gap of 30 minutes."""
    sessions = _replay_feed(spark, data_dir, traffic.contact_sessions).read(
        traffic.SESSIONS
    )
    return sessions.selectExpr(
        "* EXCEPT (a_began, b_began)", "a_began AND b_began AS both_began"
    )


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links absent from the base graph and whether common neighbors predicted them."""
    job = partial(links.new_links, graph=inputs.load_graph(spark, data_dir))
    return _replay_feed(spark, data_dir, job).read(links.NEW_LINKS)


def stream_suggestion_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggestions that converted to links, with their rank in the node's list."""
    ranked = materialize(rank_suggestions(inputs.load_suggestions(spark, data_dir)))
    job = partial(links.suggestion_hits, ranked=ranked)
    return _replay_feed(spark, data_dir, job).read(links.HITS)


def stream_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs of the feed graph and when each first became a candidate."""
    return _replay_feed(spark, data_dir, links.candidate_counts).read(
        links.CANDIDATE_COUNTS
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proximity scores for each requested node pair."""
    job = partial(links.score_requests, graph=inputs.load_graph(spark, data_dir))
    requests_path = table_path(data_dir, "pair_requests")
    return replay(spark, requests_path, PAIR_REQUESTS, job).read(links.ANSWERS)


def _replay_feed(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, Sink], StreamingQuery]
) -> Store:
    return replay(spark, table_path(data_dir, "interaction_feed"), FEED, job)
