"""Isotonic calibration: fit a non-decreasing map from scores to acceptance rates for each scorer.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Chunks of
consecutive scores are therefore pooled in parallel, and the few remaining steps are merged
hierarchically.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiecast.operators.metrics import count_labels_by_score
from tiecast.operators.ordering import add_row_numbers
from tiecast.session import collect_aggregates
from tiecast.sources.scratch import materialize

_RUN_LENGTH = 100_000
_FAN_IN = 256
_LOOKUP_BUCKET_SIZE = 4096

_STEP_SCHEMA = (
    "scorer string, first_no long, last_no long, from_score double, to_score double, "
    "n_rows long, positives long"
)


def calibrate_scores(
    labeled_scores: DataFrame, run_length: int = _RUN_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Return each scorer's fitted step function, and its scores with their `calibrated` values."""
    counts = count_labels_by_score(labeled_scores, ["scorer"]).selectExpr(
        "scorer", "score", "positives + negatives AS n_rows", "positives"
    )
    points = materialize(
        add_row_numbers(counts, ["scorer"], ["score"], "score_no").drop(
            "score_no_total"
        )
    )
    max_score_no = collect_aggregates(points, n="max(score_no)").n or 0
    steps = points.selectExpr(
        "scorer",
        "score_no AS first_no",
        "score_no AS last_no",
        "score AS from_score",
        "score AS to_score",
        "n_rows",
        "positives",
    )
    steps = _pool_runs(steps, run_length)
    while run_length < max_score_no:
        run_length *= _FAN_IN
        steps = _pool_runs(steps, run_length)
    steps = materialize(steps.selectExpr("*", "positives / n_rows AS calibrated"))
    return steps.drop("first_no", "last_no"), _join_scores_to_steps(points, steps)


def _pool_runs(steps: DataFrame, run_length: int) -> DataFrame:
    """Apply PAVA within each run of `run_length` scores, leaving strictly increasing rates.

    Distinct rates require distinct fractions, so a run of n rows leaves at most O(n^(2/3)) steps.
    """

    def pool_run(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("first_no", ignore_index=True)
        starts, n_rows, positives = _pool_adjacent_violators(
            run.n_rows.to_numpy(), run.positives.to_numpy()
        )
        end_rows = run.iloc[[start - 1 for start in starts[1:]] + [-1]]
        return run.iloc[starts].assign(
            last_no=end_rows.last_no.values,
            to_score=end_rows.to_score.values,
            n_rows=n_rows,
            positives=positives,
        )

    runs = steps.groupBy("scorer", expr(f"(first_no - 1) div {run_length}"))
    return runs.applyInPandas(pool_run, _STEP_SCHEMA)


def _pool_adjacent_violators(
    n_rows: np.ndarray, positives: np.ndarray
) -> list[list[int]]:
    """Return the start indices, row counts and positive counts of the pooled steps.

    Vectorized passes merge all non-increasing runs as long as each pass removes more than 10% of
    the steps. A stack-based pass merges the remaining violators.
    """
    starts = np.arange(len(n_rows))
    prev_n_steps = np.inf
    while len(starts) < 0.9 * prev_n_steps:
        prev_n_steps = len(starts)
        boundaries = np.flatnonzero(np.diff(positives / n_rows, prepend=-1) > 0)
        starts = starts[boundaries]
        n_rows = np.add.reduceat(n_rows, boundaries)
        positives = np.add.reduceat(positives, boundaries)
    stack = []
    for start, count, n_pos in zip(
        starts.tolist(), n_rows.tolist(), positives.tolist()
    ):
        while stack and stack[-1][2] * count >= n_pos * stack[-1][1]:
            start, prev_count, prev_n_pos = stack.pop()
            count = count + prev_count
            n_pos = n_pos + prev_n_pos
        stack.append((start, count, n_pos))
    return [list(values) for values in zip(*stack)]


def _join_scores_to_steps(points: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each score to its step, bucketing `score_no` to turn the range join into an equi-join."""
    buckets = f"sequence(first_no div {_LOOKUP_BUCKET_SIZE}, last_no div {_LOOKUP_BUCKET_SIZE})"
    bucketed_steps = steps.selectExpr(
        "scorer", "first_no", "last_no", "calibrated", f"explode({buckets}) AS bucket"
    )
    return (
        points.selectExpr("*", f"score_no div {_LOOKUP_BUCKET_SIZE} AS bucket")
        .join(bucketed_steps, ["scorer", "bucket"])
        .where("score_no BETWEEN first_no AND last_no")
        .select("scorer", "score_no", "score", "n_rows", "positives", "calibrated")
    )
