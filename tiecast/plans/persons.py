"""Entity resolution: merge accounts that share most of their neighbors into one person."""

from pyspark.sql import DataFrame

from tiecast.algorithms.components import connected_components
from tiecast.functions.pairs import ordered_pair
from tiecast.operators.closeness import group_by_neighbor_set
from tiecast.operators.graph import Graph
from tiecast.operators.profiles import compute_node_degrees
from tiecast.operators.structure import find_similar_neighborhoods
from tiecast.schemas import PAIR, long_fields, schema
from tiecast.sources.scratch import materialize, scratch_scope
from tiecast.sources.store import Store, Table

ACCOUNTS = Table("accounts", schema(**long_fields("node", "person", "n_accounts")))
PERSON_LINKS = Table("person_links", schema(**long_fields(*PAIR)))


def merge_duplicate_accounts(
    store: Store, links: DataFrame, min_common: int = 3, min_jaccard: float = 0.5
) -> None:
    """Write the node-to-person mapping to `ACCOUNTS` and person-level links to `PERSON_LINKS`.

    Two unlinked nodes match if they have at least `min_common` common neighbors and a Jaccard
    similarity of at least `min_jaccard`. Each connected component of matches is one person,
    identified by its smallest node ID.
    """
    with scratch_scope(store.spark), store.commit() as commit:
        graph = Graph.from_links(links)
        persons = connected_components(
            graph.nodes, _find_account_matches(graph, min_common, min_jaccard)
        )
        accounts = materialize(persons.toDF(*ACCOUNTS.schema.names))
        person_links = graph.links
        for side in "ab":
            person_lookup = accounts.selectExpr(
                f"node AS node_{side}", f"person AS person_{side}"
            )
            person_links = person_links.join(person_lookup, f"node_{side}")
        person_links = person_links.filter("person_a <> person_b").select(
            ordered_pair("person_a", "person_b")
        )
        commit.replace(ACCOUNTS, accounts)
        commit.replace(PERSON_LINKS, person_links.distinct())


def read_accounts_with_degrees(store: Store) -> DataFrame:
    """Read `ACCOUNTS` and add the degree of each account's person in `PERSON_LINKS`."""
    degrees = compute_node_degrees(store.read(PERSON_LINKS)).toDF(
        "person", "person_degree"
    )
    joined = store.read(ACCOUNTS).join(materialize(degrees), "person", "left").fillna(0)
    return joined.select(*ACCOUNTS.schema.names, "person_degree")


def _find_account_matches(
    graph: Graph, min_common: int, min_jaccard: float
) -> DataFrame:
    """Return a subset of the matching pairs that yields the same connected components.

    Nodes with identical neighbor sets match each other and have the same similarity to every other
    node. Comparing only one representative per set avoids enumerating all pairs within it.
    """
    eligible = graph.nodes.filter(f"degree >= {min_common}")
    equivalent_nodes = group_by_neighbor_set(
        graph.arcs.join(eligible, "node", "left_semi")
    )
    similar_pairs = find_similar_neighborhoods(
        graph, min_jaccard, min_common, equivalent_nodes.filter("node = twin")
    )
    return (
        similar_pairs.filter(f"common_neighbors >= {min_common}")
        .join(graph.links, PAIR, "left_anti")
        .select(PAIR)
        .union(equivalent_nodes.filter("node <> twin").select("twin", "node"))
    )
