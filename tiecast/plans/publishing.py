"""Publish eligible suggestions and update suggestion lists incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tiecast.functions.pairs import ordered_pair
from tiecast.operators import suggestions
from tiecast.operators.cleaning import distinct_links
from tiecast.operators.directory import get_deleted_nodes
from tiecast.operators.graph import BLOCK_SIZE, Graph
from tiecast.operators.profiles import symmetrize_edges
from tiecast.operators.suggestions import SUGGESTION_KEY
from tiecast.operators.top_candidates import compute_adamic_adar_suggestions
from tiecast.schemas import ARC, DOUBLE, ID_COLUMNS, INT, STRING, long_fields, schema
from tiecast.sources.scratch import materialize, scratch_scope
from tiecast.sources.store import LOOKUP_PARTITIONS, Store, Table

SUGGESTIONS = Table(
    "suggestions", schema(**long_fields("node", "candidate"), rank=INT, score=DOUBLE)
)
LISTS = Table(
    "lists",
    schema(**long_fields(*SUGGESTION_KEY), rank=INT),
    SUGGESTION_KEY,
    LOOKUP_PARTITIONS,
)
LIST_CHANGES = Table(
    "list_changes",
    schema(
        **long_fields("version", *SUGGESTION_KEY),
        old_rank=INT,
        new_rank=INT,
        change=STRING
    ),
)

# Source tables for the lists. A departed node's links are retained because it may be reactivated.
CONTACTS = Table("contacts", schema(**long_fields(*ARC)), ARC, LOOKUP_PARTITIONS)
DEPARTED_NODES = Table("departed", schema(**long_fields("node")), ["node"])

_CHANGE_REASON_SQL = """CASE
    WHEN old_rank IS NULL THEN 'added'
    WHEN new_rank IS NOT NULL THEN 'moved'
    WHEN node_left OR candidate_left THEN 'left'
    WHEN linked THEN 'linked'
    ELSE 'dropped' END"""


def publish_fresh_suggestions(
    store: Store,
    raw_scores: DataFrame,
    interactions: DataFrame,
    feed: DataFrame,
    changes: DataFrame,
    k: int = 10,
) -> None:
    """Overwrite `SUGGESTIONS` with top-k lists that exclude linked pairs and departed nodes.

    The overwrite is atomic: readers see the old table until the new one is complete.
    """
    candidates = suggestions.deduplicate_suggestions(
        suggestions.get_valid_scores(raw_scores)
    )
    existing_links = distinct_links(
        interactions.select(*ID_COLUMNS).union(feed.select(*ID_COLUMNS))
    )
    with scratch_scope(store.spark), store.commit() as commit:
        departed = materialize(get_deleted_nodes(changes))
        commit.replace(
            SUGGESTIONS,
            suggestions.get_fresh_suggestions(candidates, existing_links, departed, k),
        )


def initialize_lists(store: Store, links: DataFrame, k: int = 10) -> None:
    """Write the links to `CONTACTS` and each node's top `k` Adamic-Adar candidates to `LISTS`."""
    with scratch_scope(store.spark), store.commit() as commit:
        graph = Graph.from_links(links)
        commit.replace(CONTACTS, graph.arcs)
        commit.replace(LISTS, compute_adamic_adar_suggestions(graph, k))


def update_lists(
    store: Store,
    links: DataFrame,
    departed: DataFrame,
    k: int = 10,
    block_size: int = BLOCK_SIZE,
) -> int:
    """Apply new `links` and the full `departed` snapshot; return the number of lists recomputed.

    A list can only change if its node or one of its neighbors gains or loses a link. Only those
    lists are recomputed, using the links within two hops of their nodes.

    Only changed entries are written, and each is logged to `LIST_CHANGES` with its reason and the
    store's new `version`. The update is idempotent: repeating it writes nothing.
    """
    with scratch_scope(store.spark):
        arcs = materialize(symmetrize_edges(links.distinct()))
        new_arcs = materialize(
            arcs.join(store.read(CONTACTS, matching=arcs), ARC, "left_anti")
        )
        departed = materialize(departed.select("node").distinct())
        previously_departed = store.read(DEPARTED_NODES)
        newly_departed = departed.subtract(previously_departed)
        reactivated = previously_departed.subtract(departed)
        changed_nodes = materialize(newly_departed.union(reactivated))
        if new_arcs.isEmpty() and changed_nodes.isEmpty():
            return 0
        lookup = _NeighborLookup(store, new_arcs, departed)
        stale_nodes = lookup.with_neighbors(
            lookup.with_neighbors(changed_nodes).union(new_arcs.select("node"))
        )
        graph = Graph.from_links(
            lookup.links_within_two_steps(stale_nodes), block_size=block_size
        )
        old_ranks = store.read(LISTS, matching=stale_nodes).withColumnRenamed(
            "rank", "old_rank"
        )
        new_ranks = compute_adamic_adar_suggestions(graph, k, stale_nodes).selectExpr(
            *SUGGESTION_KEY, "rank AS new_rank"
        )
        rank_diff = old_ranks.join(new_ranks, SUGGESTION_KEY, "full").filter(
            "NOT old_rank <=> new_rank"
        )
        changes = materialize(_add_change_reasons(rank_diff, graph, departed))
        upserts = changes.withColumnRenamed("new_rank", "rank").filter(
            "rank IS NOT NULL"
        )
        version = lit(store.last_version() + 1)
        with store.commit() as commit:
            commit.upsert(CONTACTS, new_arcs)
            commit.upsert(DEPARTED_NODES, newly_departed, deleted=reactivated)
            commit.upsert(LISTS, upserts, deleted=changes.filter("new_rank IS NULL"))
            commit.append(LIST_CHANGES, changes.withColumn("version", version))
        return stale_nodes.count()


class _NeighborLookup:
    """Neighbor lookups over the union of the stored `CONTACTS` and `new_arcs`."""

    def __init__(self, store: Store, new_arcs: DataFrame, departed: DataFrame):
        self._store = store
        self._new = new_arcs
        self._departed = departed

    def with_neighbors(self, nodes: DataFrame) -> DataFrame:
        """Return `nodes` and their neighbors, excluding departed neighbors."""
        neighbors = self._arcs_from(nodes).selectExpr("neighbor AS node")
        active_neighbors = neighbors.join(self._departed, "node", "left_anti")
        return materialize(active_neighbors.union(nodes).distinct())

    def links_within_two_steps(self, nodes: DataFrame) -> DataFrame:
        """Return links within two hops of `nodes`, excluding those with a departed endpoint."""
        arcs = self._arcs_from(self.with_neighbors(nodes))
        for endpoint in ARC:
            arcs = arcs.join(self._departed.toDF(endpoint), endpoint, "left_anti")
        return arcs.select(ordered_pair(*ARC)).distinct()

    def _arcs_from(self, nodes: DataFrame) -> DataFrame:
        new_arcs = self._new.join(nodes, "node", "left_semi")
        return self._store.read(CONTACTS, matching=nodes).unionByName(new_arcs)


def _add_change_reasons(
    entries: DataFrame, graph: Graph, departed: DataFrame
) -> DataFrame:
    flag_lookups = {
        "node_left": departed,
        "candidate_left": departed.toDF("candidate"),
        "linked": graph.arcs_as(*SUGGESTION_KEY),
    }
    for flag, lookup in flag_lookups.items():
        entries = entries.join(
            lookup.withColumn(flag, lit(True)), lookup.columns, "left"
        )
    return entries.withColumn("change", expr(_CHANGE_REASON_SQL)).drop(*flag_lookups)
