"""Graph structure queries: degrees, triangles, connected components, k-cores and communities."""

from pyspark.sql import DataFrame, SparkSession

from tiecast.algorithms import communities, components, cores, influence, paths, reach
from tiecast.operators import cleaning, structure
from tiecast.operators.profiles import compute_node_degrees
from tiecast.plans import persons
from tiecast.plans.sharded_graph import ShardedGraph
from tiecast.queries import inputs
from tiecast.sources.scratch import new_scratch_path
from tiecast.sources.tables import load_table


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and the share of two-hop paths through the largest hubs."""
    return structure.compute_degree_distribution(
        compute_node_degrees(inputs.load_edges(spark, data_dir))
    )


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    return structure.compute_clustering_coefficients(inputs.load_graph(spark, data_dir))


def link_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's embeddedness and identify local bridges (no common neighbors)."""
    return structure.compute_link_overlap(inputs.load_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph."""
    nodes = cleaning.distinct_nodes(load_table(spark, data_dir, "interactions"))
    return components.connected_components(nodes, inputs.links(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank on the directed message graph."""
    edges = cleaning.simplify_edges(inputs.load_edges(spark, data_dir))
    return influence.pagerank(influence.message_graph(edges))


def request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requested pair's distance, up to four hops, and who could introduce them."""
    requests = load_table(spark, data_dir, "pair_requests")
    return paths.request_distances(inputs.load_graph(spark, data_dir), requests)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's k-core number, which separates the dense core from the periphery."""
    return cores.core_numbers(inputs.load_graph(spark, data_dir))


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of label propagation."""
    return communities.label_communities(inputs.load_graph(spark, data_dir))


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connected, high-modularity communities, within which new links are most likely."""
    return communities.modularity_communities(inputs.load_graph(spark, data_dir))


def partition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph to 100 balanced, locality-preserving shards and return each node's shard."""
    sharded_graph = ShardedGraph(spark, new_scratch_path(spark, "shards"))
    sharded_graph.write(inputs.links(spark, data_dir))
    return sharded_graph.nodes()


def approx_neighborhood_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes reachable from each node within two and three hops."""
    return reach.neighborhood_reach(inputs.load_graph(spark, data_dir))


def approx_similar_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that share at least half of their neighbors, such as duplicate accounts."""
    return structure.find_similar_neighborhoods(inputs.load_graph(spark, data_dir))


def merge_second_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a person, merging unlinked accounts that share most of their neighbors."""
    store = inputs.create_scratch_store(spark)
    persons.merge_duplicate_accounts(store, inputs.links(spark, data_dir))
    return persons.read_accounts_with_degrees(store)
