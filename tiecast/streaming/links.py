"""Streaming jobs for links and suggestions. Each job returns its running query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit
from pyspark.sql.streaming import StreamingQuery

from tiecast.functions.pairs import ordered_pair
from tiecast.functions.validity import is_reciprocated, is_timestamped_contact
from tiecast.operators import closeness
from tiecast.operators.candidate_updates import dated_path_changes
from tiecast.operators.cleaning import deduplicate_records
from tiecast.operators.graph import BLOCK_SIZE, Graph
from tiecast.operators.profiles import symmetrize_edges
from tiecast.operators.suggestions import SUGGESTION_KEY
from tiecast.schemas import (
    ARC,
    BOOLEAN,
    DOUBLE,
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

NEW_LINKS = Table(
    "new_links",
    schema(
        **long_fields(*PAIR),
        first_event_time=TIMESTAMP,
        n_records=LONG,
        answered=BOOLEAN,
        common_neighbors=LONG,
    ),
    PAIR,
)
HITS = Table(
    "hits",
    schema(
        **long_fields(*SUGGESTION_KEY, "rank"),
        score=DOUBLE,
        n_records=LONG,
        first_event_time=TIMESTAMP,
    ),
    SUGGESTION_KEY,
)
DATED_ARCS = Table(
    "dated_arcs", schema(**long_fields(*ARC), since=TIMESTAMP), ARC, LOOKUP_PARTITIONS
)
CANDIDATE_COUNTS = Table(
    "candidate_counts",
    schema(**long_fields(*PAIR, "common_neighbors"), candidate_since=TIMESTAMP),
    PAIR,
    fold={
        "common_neighbors": "sum(common_neighbors)",
        "candidate_since": "min(candidate_since)",
    },
)
ANSWERS = Table(
    "answers",
    schema(
        request_id=LONG,
        status=STRING,
        common_neighbors=LONG,
        adamic_adar=DOUBLE,
        jaccard=DOUBLE,
        preferential_attachment=LONG,
    ),
)


def new_links(feed: DataFrame, sink: Sink, graph: Graph) -> StreamingQuery:
    """Upsert interacting pairs missing from `graph` into `NEW_LINKS`, with common neighbor counts."""
    contacts = feed.filter(is_timestamped_contact()).select(
        "record_id",
        "event_time",
        *ordered_pair("a", "b"),
        is_reciprocated().alias("answered"),
    )
    pair_stats = (
        deduplicate_records(contacts)
        .groupBy(PAIR)
        .agg(
            *_first_event_and_count_aggregates(), bool_or("answered").alias("answered")
        )
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        unlinked_pairs = materialize(batch_df.join(graph.links, PAIR, "left_anti"))
        commit.upsert(NEW_LINKS, closeness.with_common_neighbors(graph, unlinked_pairs))

    return sink.apply(pair_stats, NEW_LINKS, process_batch)


def suggestion_hits(feed: DataFrame, sink: Sink, ranked: DataFrame) -> StreamingQuery:
    """Upsert into `HITS` the `ranked` suggestions whose node initiated contact with the candidate."""
    contacts = feed.filter(is_timestamped_contact()).selectExpr(
        "record_id", "event_time", "a AS node", "b AS candidate"
    )
    pair_stats = (
        deduplicate_records(contacts)
        .groupBy(SUGGESTION_KEY)
        .agg(*_first_event_and_count_aggregates())
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert(HITS, batch_df.join(ranked, SUGGESTION_KEY))

    return sink.apply(pair_stats, HITS, process_batch)


def candidate_counts(
    feed: DataFrame, sink: Sink, block_size: int = BLOCK_SIZE
) -> StreamingQuery:
    """Incrementally update `DATED_ARCS` and `CANDIDATE_COUNTS` from reciprocated interactions.

    Each batch reads only the links of its own nodes, enumerates only the paths that use a new or
    backdated link, and writes the counts as deltas without reading the stored totals.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_arcs = symmetrize_edges(batch_df, "event_time")
        stored_arcs = materialize(
            sink.store.read(DATED_ARCS, matching=batch_arcs.select("node").distinct())
        )
        changed_arcs = materialize(
            batch_arcs.groupBy(ARC)
            .agg(F.min("event_time").alias("since"))
            .join(stored_arcs.withColumnRenamed("since", "known_since"), ARC, "left")
            .filter("known_since IS NULL OR since < known_since")
            .selectExpr(*ARC, "since", "if(known_since IS NULL, 2, 1) AS change")
        )
        unchanged_arcs = stored_arcs.join(changed_arcs, ARC, "left_anti").withColumn(
            "change", lit(0)
        )
        count_deltas = dated_path_changes(
            unchanged_arcs.unionByName(changed_arcs), block_size
        )
        commit.upsert(DATED_ARCS, changed_arcs)
        commit.fold_in(CANDIDATE_COUNTS, count_deltas)

    reciprocated_records = feed.filter(is_timestamped_contact() & is_reciprocated())
    edges = reciprocated_records.select(*ordered_pair("a", "b"), "event_time")
    return sink.apply(edges, CANDIDATE_COUNTS, process_batch)


def score_requests(requests: DataFrame, sink: Sink, graph: Graph) -> StreamingQuery:
    """Compute similarity scores in `graph` for each requested pair and append them to `ANSWERS`."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(ANSWERS, closeness.score_pair_requests(graph, batch_df))

    return sink.apply(requests, ANSWERS, process_batch)


def _first_event_and_count_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("first_event_time"),
        count("*").alias("n_records"),
    ]
