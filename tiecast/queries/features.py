"""Queries for candidate pair scores, features and feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from tiecast.algorithms import paths
from tiecast.operators import (
    candidates,
    feature_statistics,
    features,
    point_in_time,
    scaling,
)
from tiecast.operators.cleaning import simplify_edges
from tiecast.queries import inputs
from tiecast.schemas import PAIR
from tiecast.sources.tables import load_table


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair with its 16 numeric features, both groups and its edge label."""
    return inputs.examples(spark, data_dir)


def standardize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each candidate's model input: standardized features followed by group indicators."""
    return scaling.standardize_examples(inputs.examples(spark, data_dir))


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled candidates deterministically into 20% training and 80% holdout."""
    labeled_pairs = inputs.load_pair_scores(spark, data_dir).selectExpr(
        *PAIR, "double(linked) AS label"
    )
    return features.split_examples(labeled_pairs)


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each feature's scaling between training and scoring."""
    return feature_statistics.scaler_drift(inputs.examples(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations among the numeric features and with the label."""
    return feature_statistics.feature_correlations(inputs.examples(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each numeric feature, separately for edges and non-edges."""
    return feature_statistics.feature_quantiles(inputs.examples(spark, data_dir))


def similarity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard neighborhood similarity indices for all candidates in the simple graph."""
    return candidates.similarity_indices(inputs.load_graph(spark, data_dir))


def weighted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlinked pairs by the traffic through their common neighbors."""
    graph = candidates.traffic_graph(simplify_edges(inputs.load_edges(spark, data_dir)))
    return candidates.weighted_candidates(graph)


def katz_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Katz scores for the requested pairs from walks of up to three hops."""
    requests = load_table(spark, data_dir, "pair_requests")
    return paths.katz_scores(inputs.load_graph(spark, data_dir), requests)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph and traffic features for each new feed link as of just before it formed."""
    feed_edges = inputs.load_feed_edges(spark, data_dir, "event_time")
    return point_in_time.compute_point_in_time_features(
        inputs.load_edges(spark, data_dir), feed_edges
    )
