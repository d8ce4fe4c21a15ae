"""Evaluation metrics for scores that classify pairs as accepted (label 1) or declined (label 0).

`group_cols` identifies the scorers or segments to evaluate separately.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    struct,
    try_divide,
)

from tiecast.defaults import CURVE_BINS
from tiecast.functions.numeric import log_loss, ratio_or_zero, sum_aggregates
from tiecast.functions.pairs import explode_endpoints, ordered_pair
from tiecast.operators.ordering import add_row_numbers, add_running_totals
from tiecast.schemas import PAIR


def count_labels_by_score(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `positives` and `negatives` at each distinct score."""
    return scored.groupBy(*group_cols, "score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )


def add_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the descending score rank (`place`) and cumulative `tp` and `fp` counts.

    Expects the output of `count_labels_by_score`. Each added column also gets a `<name>_total`
    column, as in `ordering.add_running_totals`.
    """
    increments = {"place": lit(1), "tp": col("positives"), "fp": col("negatives")}
    return add_running_totals(counts, group_cols, [desc("score")], **increments)


def compute_f1_by_threshold(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    num_bins: int = CURVE_BINS,
    beta: float = 1.0,
) -> DataFrame:
    """Compute precision, recall, false positive rate and F-measure for "score >= threshold".

    Distinct scores are split into about `num_bins` equal-sized bins, and each bin's lowest score is
    its threshold. With `num_bins=0`, every distinct score is a threshold. `beta` weights recall
    relative to precision.
    """
    tp = col("tp")
    fp = col("fp")
    positives = col("tp_total")
    return _bin_curve_points(
        add_cumulative_counts(count_labels_by_score(scored, group_cols), group_cols),
        group_cols,
        num_bins,
    ).select(
        *group_cols,
        "bin",
        "threshold",
        tp,
        fp,
        (positives - tp).alias("fn"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, positives).alias("recall"),
        ratio_or_zero(fp, col("fp_total")).alias("false_positive_rate"),
        ratio_or_zero((1 + beta**2) * tp, tp + fp + beta**2 * positives).alias("f1"),
    )


def select_best_f1(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Select the `compute_f1_by_threshold` row with the highest F-measure in each group.

    Ties are broken by the highest threshold.
    """
    best = F.max(struct("f1", "threshold", "tp", "fp", "fn")).alias("best")
    fields = (f"best.{name}" for name in ("threshold", "f1", "tp", "fp", "fn"))
    return curve.groupBy(*group_cols).agg(best).select(*group_cols, *fields)


def compute_roc_auc(
    scored: DataFrame, group_cols: Sequence[str] = (), num_bins: int = CURVE_BINS
) -> DataFrame:
    """Compute the exact ROC AUC, binned ROC AUC and average precision.

    Tied scores count as half a concordant pair. All three metrics are null unless both labels are
    present.
    """
    total_pairs_sql = "nullif(double(sum(positives)) * sum(negatives), 0)"
    return (
        _bin_curve_points(
            add_cumulative_counts(
                count_labels_by_score(scored, group_cols), group_cols
            ),
            group_cols,
            num_bins,
        )
        .withColumn("binned_wins", count_concordant_pairs())
        .groupBy(*group_cols)
        .agg(
            *sum_aggregates(["positives", "negatives"]),
            expr("sum(score_sum) / sum(positives + negatives) AS mean_score"),
            expr(f"sum(wins) / {total_pairs_sql} AS auc"),
            expr(f"sum(binned_wins) / {total_pairs_sql} AS binned_auc"),
            expr(
                f"if({total_pairs_sql} > 0, sum(precisions) / sum(positives), NULL)"
            ).alias("average_precision"),
        )
    )


def build_validation_report(scored: DataFrame, num_bins: int = CURVE_BINS) -> DataFrame:
    """Return one row with the binned curve's `best_f1`, its `threshold`, and the binned `auc`."""
    total_pairs = expr("double(tp_total) * fp_total")
    return (
        _bin_curve_points(
            add_cumulative_counts(count_labels_by_score(scored)), (), num_bins
        )
        .agg(
            expr(
                "max(struct(2 * tp / (tp + fp + tp_total) AS best_f1, threshold)) AS best"
            ),
            F.sum(try_divide(count_concordant_pairs(), total_pairs)).alias("auc"),
        )
        .select("best.*", "auc")
    )


def count_concordant_pairs() -> Column:
    """Count the pairs in which a positive scores higher than one of this row's negatives.

    Applies to rows from `add_cumulative_counts`. Ties count as half a pair.
    """
    return expr("negatives * (tp - positives / 2)")


def _bin_curve_points(
    points: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    metric_terms = {
        "wins": count_concordant_pairs(),
        "precisions": expr("positives * (tp / (tp + fp))"),
        "score_sum": expr("score * (positives + negatives)"),
    }
    points = points.withColumns(metric_terms).withColumnRenamed("score", "threshold")
    if not num_bins:
        return points.withColumnRenamed("place", "bin")
    bin_index = expr(
        f"int((place - 1) div greatest(1, place_total div {num_bins}) + 1) AS bin"
    )
    return points.groupBy(*group_cols, bin_index, "tp_total", "fp_total").agg(
        F.min("threshold").alias("threshold"),
        F.max("tp").alias("tp"),
        F.max("fp").alias("fp"),
        *sum_aggregates(["positives", "negatives", *metric_terms]),
    )


def build_calibration_table(
    scored: DataFrame, group_cols: Sequence[str] = (), num_bands: int = 10
) -> DataFrame:
    """Compute mean score, acceptance rate, Brier score and log loss per equal-width score band."""
    score, label = col("score"), col("label")
    band = least(floor(num_bands * score), lit(num_bands - 1)).cast("int").alias("band")
    return scored.groupBy(*group_cols, band).agg(
        count("*").alias("n_rows"),
        count_if(label == 1).alias("positives"),
        avg(score).alias("mean_score"),
        avg(label).alias("positive_rate"),
        avg((score - label) * (score - label)).alias("brier"),
        avg(log_loss(score, label)).alias("log_loss"),
    )


def compute_ranking_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), k: int = 5
) -> DataFrame:
    """Compute mean precision@k, recall@k, NDCG@k and reciprocal rank over per-node rankings.

    Pairs are deduplicated to their maximum score and label, then ranked for both endpoints. Nodes
    without an accepted pair are excluded.
    """
    candidates = (
        scored.filter("node_a <> node_b")
        .groupBy(*group_cols, *ordered_pair(*PAIR))
        .agg(F.max("score").alias("score"), F.max("label").alias("label"))
        .select(
            *group_cols,
            "score",
            "label",
            explode_endpoints("node_{0} AS node, node_{1} AS other"),
        )
    )
    node_stats = (
        add_row_numbers(candidates, [*group_cols, "node"], [desc("score"), "other"])
        .filter("label = 1")
        .groupBy(*group_cols, "node")
        .agg(
            count("*").alias("accepted"),
            F.min("rank").alias("first"),
            expr(f"count_if(rank <= {k}) AS hits"),
            expr(f"sum(if(rank <= {k}, 1 / log2(rank + 1), 0)) AS gain"),
        )
    )
    ideal_dcg_values = [
        sum(1 / math.log2(rank + 2) for rank in range(n + 1)) for n in range(k)
    ]
    ideal_dcg = lit(ideal_dcg_values)[expr(f"least(accepted, {k}) - 1")]
    return node_stats.groupBy(*group_cols).agg(
        count("*").alias("n_lists"),
        expr(f"avg(hits / {k}) AS precision_at_{k}"),
        expr(f"avg(hits / accepted) AS recall_at_{k}"),
        expr("avg(1 / first) AS reciprocal_rank"),
        avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )
