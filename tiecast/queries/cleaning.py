"""Queries for raw data quality, node group resolution and traffic between groups."""

from pyspark.sql import DataFrame, SparkSession

from tiecast.algorithms import group_inference
from tiecast.operators import cleaning, groups, profiles
from tiecast.queries import inputs
from tiecast.sources.tables import load_table


def validate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each data quality rule."""
    return cleaning.validation_report(load_table(spark, data_dir, "interactions"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nodes, group memberships and conflicted nodes in the raw graph."""
    return groups.graph_summary(load_table(spark, data_dir, "interactions"))


def observed_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported (node, group) pair with its row count on either side."""
    return groups.observed_memberships(inputs.load_valid_interactions(spark, data_dir))


def conflicted_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes reported in multiple groups, with the evidence for each."""
    return groups.conflicted_nodes(inputs.load_valid_interactions(spark, data_dir))


def resolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's group by min/max vote alongside its group by simple majority."""
    resolved = groups.resolve_votes(
        groups.group_votes(inputs.load_valid_interactions(spark, data_dir))
    )
    return resolved.select("node", "group_id", "majority_group_id")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes in each resolved group."""
    return groups.group_sizes(
        groups.resolve_groups(inputs.load_valid_interactions(spark, data_dir))
    )


def group_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actual and potential links for each pair of groups."""
    nodes = inputs.load_node_groups(spark, data_dir)
    edges = groups.repair_edge_groups(inputs.load_edges(spark, data_dir), nodes)
    return groups.group_links(edges, nodes)


def group_odds_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link odds and their z-scores to identify unusually densely linked groups."""
    return groups.group_odds_zscore(group_links(spark, data_dir))


def canonicalize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid rows to integer edges with the smaller ID first and groups as reported."""
    return inputs.load_edges(spark, data_dir)


def simplify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop self-loops and aggregate to one edge per node pair, summing the traffic."""
    return cleaning.simplify_edges(inputs.load_edges(spark, data_dir))


def node_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's resolved group, outgoing traffic and degree, without its adjacency list."""
    nodes = groups.resolve_groups(inputs.load_valid_interactions(spark, data_dir))
    return profiles.build_node_profiles(nodes, inputs.load_edges(spark, data_dir))


def group_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed traffic by the resolved groups of sender and recipient."""
    return groups.group_traffic_matrix(
        inputs.load_feed_edges(spark, data_dir),
        inputs.load_node_groups(spark, data_dir),
    )


def neighbor_group_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's neighbors by group to find nodes linked mostly to another group."""
    links = cleaning.distinct_links(inputs.load_valid_interactions(spark, data_dir))
    return groups.neighbor_group_mix(links, inputs.load_node_groups(spark, data_dir))


def infer_missing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a group for nodes that never report one by propagating their neighbors' groups."""
    return group_inference.infer_missing_groups(
        load_table(spark, data_dir, "interactions")
    )
