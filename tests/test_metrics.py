"""Tests for F1 curves and AUC metrics against hand-computed values and Spark's evaluator."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.helpers import create_df, rows
from tiecast.operators import metrics


@pytest.fixture
def scored(spark):
    return create_df(
        spark, "score double, label double", [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)]
    )


def test_f1_curve_and_best_threshold(scored):
    curve = metrics.compute_f1_by_threshold(scored)
    assert [f1 for _, f1 in rows(curve, "bin", "f1")] == pytest.approx(
        [2 / 3, 1 / 2, 4 / 5, 2 / 3]
    )
    assert rows(metrics.select_best_f1(curve)) == [(0.7, 0.8, 2, 1, 0)]


def test_beta_weights_recall(scored):
    curve = rows(
        metrics.compute_f1_by_threshold(scored, num_bins=2, beta=2),
        "bin",
        "threshold",
        "f1",
    )
    assert curve == [(1, 0.8, 0.5), (2, 0.1, pytest.approx(5 / 6))]


def test_auc_and_average_precision(scored):
    (actual,) = rows(
        metrics.compute_roc_auc(scored, num_bins=2),
        "auc",
        "binned_auc",
        "average_precision",
    )
    assert actual == pytest.approx((0.75, 0.5, 5 / 6))


def test_auc_across_partitions_matches_spark_evaluator(scattered):
    predictions = scattered.range(5000).selectExpr(
        "id % 700 / 700 AS score", "double(pmod(hash(id), 700) < id % 700) AS label"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert metrics.compute_roc_auc(predictions).first().auc == pytest.approx(
        evaluator.evaluate(predictions)
    )
