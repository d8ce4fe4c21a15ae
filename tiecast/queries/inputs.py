"""Shared loaders that prepare the tables in a data directory as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tiecast.functions.validity import is_labeled_trial
from tiecast.operators import (
    candidates,
    cleaning,
    features,
    groups,
    profiles,
    suggestions,
)
from tiecast.operators.graph import BLOCK_SIZE, Graph
from tiecast.session import run_concurrently
from tiecast.sources.scratch import materialize, new_scratch_path
from tiecast.sources.store import Store
from tiecast.sources.tables import load_table


def load_valid_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of `interactions`."""
    return cleaning.filter_valid_rows(load_table(spark, data_dir, "interactions"))


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one canonical edge per valid row, with the groups as reported in that row."""
    return cleaning.canonicalize_edges(load_valid_interactions(spark, data_dir))


def load_feed_edges(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load one canonical edge per valid feed record, retaining the record's `extra_cols`."""
    records = cleaning.get_valid_records(
        load_table(spark, data_dir, "interaction_feed")
    )
    return cleaning.canonicalize_edges(records, extra_cols)


def load_node_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each node's resolved group, materialized for use in joins."""
    return materialize(groups.resolve_groups(load_valid_interactions(spark, data_dir)))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct node pairs from all rows of `interactions`, including invalid rows."""
    return cleaning.distinct_links(load_table(spark, data_dir, "interactions"))


def load_later_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pairs that messaged each other within a single feed record."""
    return cleaning.reciprocal_links(load_table(spark, data_dir, "interaction_feed"))


def load_graph(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> Graph:
    """Build the simple graph from `links`."""
    return Graph.from_links(links(spark, data_dir), block_size=block_size)


def load_multigraph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the multigraph from the valid rows, preserving duplicate edges."""
    return Graph.from_repeated_arcs(
        profiles.symmetrize_edges(load_edges(spark, data_dir))
    )


def load_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate pairs from the valid rows, counting every duplicate edge."""
    return candidates.pair_scores(load_multigraph(spark, data_dir))


def examples(
    spark: SparkSession,
    data_dir: str,
    flagged: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Build the features and label for every candidate pair from the valid rows.

    `flagged` and `stored` are passed through to `features.pair_scores_with_profiles`.
    """
    all_edges = load_edges(spark, data_dir)

    def build_profiles_and_group_links() -> list[DataFrame]:
        nodes = load_node_groups(spark, data_dir)
        repaired_edges = groups.repair_edge_groups(all_edges, nodes)
        return run_concurrently(
            spark,
            lambda: materialize(profiles.build_node_profiles(nodes, all_edges)),
            lambda: materialize(groups.group_links(repaired_edges, nodes)),
        )

    multigraph, (node_profiles, group_links) = run_concurrently(
        spark, lambda: load_multigraph(spark, data_dir), build_profiles_and_group_links
    )
    pairs = features.pair_scores_with_profiles(
        multigraph, node_profiles, flagged, stored
    )
    return features.pair_features(pairs, node_profiles, group_links)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the valid rows of `raw_scores`."""
    return suggestions.get_valid_scores(load_table(spark, data_dir, "raw_scores"))


def load_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each node's deduplicated candidates from `raw_scores`."""
    return suggestions.deduplicate_suggestions(scores(spark, data_dir))


def load_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of `trial_pairs` that have a probability score and a label."""
    return load_table(spark, data_dir, "trial_pairs").filter(is_labeled_trial())


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))
