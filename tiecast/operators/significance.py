"""Significance testing of ROC AUC differences using the paired test of DeLong et al. (1988)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tiecast.functions.pairs import ordered_pair
from tiecast.operators.metrics import add_cumulative_counts, count_labels_by_score
from tiecast.schemas import PAIR
from tiecast.sources.scratch import materialize

_SCORER_PAIR = ["scorer_x", "scorer_y"]


def compute_scorer_significance(trials: DataFrame, z: float = 1.96) -> DataFrame:
    """Compare the ROC AUC of every two scorers on the node pairs they share with matching labels.

    `std_error` is the standard error of the AUC difference, and `winner` is the scorer that leads
    by more than `z` standard errors. Both AUCs, `std_error` and `winner` are null unless each label
    occurs at least twice. Repeated pairs are deduplicated to their maximum score and label.
    """
    deduplicated = (
        trials.filter("node_a <> node_b")
        .groupBy("scorer", *ordered_pair(*PAIR))
        .agg(F.max("label").alias("label"), F.max("score").alias("score"))
    )
    scores_x, scores_y = (
        deduplicated.toDF(f"scorer_{side}", *PAIR, "label", f"score_{side}")
        for side in "xy"
    )
    joined = scores_x.join(scores_y, [*PAIR, "label"]).filter("scorer_x < scorer_y")
    paired_scores = materialize(joined.drop(*PAIR))
    placements = _compute_doubled_placements(paired_scores)
    for side in "xy":
        side_placements = placements.filter(col("side") == side).drop("side")
        side_placements = side_placements.withColumnsRenamed(
            {"score": f"score_{side}", "wins": f"wins_{side}"}
        )
        paired_scores = paired_scores.join(
            side_placements, [*_SCORER_PAIR, f"score_{side}", "label"]
        )
    totals = paired_scores.groupBy(_SCORER_PAIR).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
        *(expr(f"sum(label * wins_{side}) AS wins_{side}") for side in "xy"),
        *(
            expr(f"var_samp(if(label = {label}, wins_x - wins_y, NULL)) spread_{label}")
            for label in (0, 1)
        ),
    )
    denominator_sql = (
        "if(least(positives, negatives) >= 2, 2D * positives * negatives, NULL)"
    )
    best_scorer_sql = "if(auc_x > auc_y, scorer_x, scorer_y)"
    winner_sql = f"if(abs(auc_x - auc_y) > {z}D * std_error, {best_scorer_sql}, NULL)"
    return totals.selectExpr(
        *_SCORER_PAIR,
        "positives",
        "negatives",
        *(f"wins_{side} / {denominator_sql} AS auc_{side}" for side in "xy"),
        f"sqrt(positives * spread_1 + negatives * spread_0) / {denominator_sql} AS std_error",
    ).withColumn("winner", expr(winner_sql))


def _compute_doubled_placements(paired_scores: DataFrame) -> DataFrame:
    """Compute doubled DeLong placement counts (`wins`) per side, score and label.

    Each example with the opposite label contributes 2 if its score is lower and 1 if it is tied.
    """
    group_cols = [*_SCORER_PAIR, "side"]
    scored = paired_scores.selectExpr(
        "*", "stack(2, 'x', score_x, 'y', score_y) AS (side, score)"
    )
    placements_sql = (
        "1D, 2 * (fp_total - fp) + negatives, 0D, 2 * (tp_total - tp) + positives"
    )
    cumulative_counts = add_cumulative_counts(
        count_labels_by_score(scored, group_cols), group_cols
    )
    return materialize(
        cumulative_counts.selectExpr(
            *group_cols, "score", f"stack(2, {placements_sql}) AS (label, wins)"
        )
    )
