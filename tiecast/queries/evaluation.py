"""Queries that evaluate external scorers and graph heuristics."""

from pyspark.sql import DataFrame, SparkSession

from tiecast.functions.pairs import group_pair_key
from tiecast.operators import backtest, evaluation, groups, lift, metrics, significance
from tiecast.operators.top_candidates import compute_adamic_adar_suggestions
from tiecast.queries import inputs

_SCORER_KEY = ["scorer"]


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's precision, recall, F1 and ROC curve at about 100 thresholds."""
    return metrics.compute_f1_by_threshold(
        inputs.load_trials(spark, data_dir), _SCORER_KEY
    ).drop("fn")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each scorer's F1, searching all of its scores."""
    curve = metrics.compute_f1_by_threshold(
        inputs.load_trials(spark, data_dir), _SCORER_KEY, num_bins=0
    )
    return metrics.select_best_f1(curve, _SCORER_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact and binned ROC AUC and its average precision."""
    return metrics.compute_roc_auc(
        inputs.load_trials(spark, data_dir), _SCORER_KEY
    ).drop("mean_score")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed acceptance rates in ten score bins per scorer."""
    return metrics.build_calibration_table(
        inputs.load_trials(spark, data_dir), _SCORER_KEY
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's ranking metrics over the top five entries of each user's list."""
    return metrics.compute_ranking_metrics(
        inputs.load_trials(spark, data_dir), _SCORER_KEY
    )


def scorer_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether one scorer significantly outperforms another on the pairs both scored."""
    return significance.compute_scorer_significance(inputs.load_trials(spark, data_dir))


def quality_by_group_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's ROC AUC per group pair."""
    trials = groups.with_endpoint_groups(
        inputs.load_trials(spark, data_dir), inputs.load_node_groups(spark, data_dir)
    )
    segment_cols = [*_SCORER_KEY, *groups.GROUP_PAIR_COLUMNS]
    return metrics.compute_roc_auc(
        trials.select("*", *group_pair_key()), segment_cols
    ).selectExpr(
        *segment_cols,
        "positives + negatives AS n_rows",
        "positives",
        "mean_score",
        "auc"
    )


def backtest_heuristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well four graph heuristics predict the new links in the feed."""
    return backtest.backtest_heuristics(
        inputs.load_graph(spark, data_dir), inputs.load_later_links(spark, data_dir)
    )


def heldout_link_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@10 of the suggestions on a 10% holdout of each node's links."""
    return evaluation.heldout_link_recall(inputs.links(spark, data_dir))


def closure_by_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of existing and future links by number of common neighbors."""
    return evaluation.closure_by_common_neighbors(
        inputs.load_graph(spark, data_dir), inputs.load_later_links(spark, data_dir)
    )


def suggestion_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias: how often each node appears in the Adamic-Adar top-10 lists."""
    graph = inputs.load_graph(spark, data_dir)
    return evaluation.suggestion_exposure(graph, compute_adamic_adar_suggestions(graph))


def suggestion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the link rate of suggested pairs with that of equally close unsuggested pairs."""
    return lift.compute_suggestion_lift(
        inputs.load_graph(spark, data_dir),
        inputs.scores(spark, data_dir),
        inputs.load_later_links(spark, data_dir),
    )
