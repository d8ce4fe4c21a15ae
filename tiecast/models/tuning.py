"""Tune the link model's L2 penalty with cross-validation.

The held-out loss is sensitive to weights that the training loss only weakly constrains, so these
fits need a much tighter tolerance than a single model does. Newton's method converges in about ten
passes over the examples, and each pass updates all penalties and folds at once. Large datasets are
warm-started on a sample, so only the last few passes read all the examples.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tiecast.defaults import MAX_ITERATIONS, SEED
from tiecast.functions.numeric import alias_columns
from tiecast.functions.pairs import pair_uniform_hash
from tiecast.models.logistic import parts_with_both_labels
from tiecast.operators.scaling import Scaler, model_inputs
from tiecast.schemas import BOOLEAN, DOUBLE, INT, LONG, schema
from tiecast.sources.scratch import materialize, scratch_scope
from tiecast.sources.tables import create_small_dataframe

REPORT_SCHEMA = schema(
    setting=INT, fold=INT, penalty=DOUBLE, n_test=LONG, log_loss=DOUBLE, chosen=BOOLEAN
)

# A fit has converged when the predicted loss reduction of a full Newton step is below this value.
_CONVERGENCE_TOLERANCE = 1e-12

# The warm start only sets the initial weights. The minimum over the full dataset is unique.
_WARM_START_FRACTION = 1 / 16
_MIN_ROWS_TO_REHEARSE = 1_000_000


def tune_link_model(
    examples: DataFrame,
    penalties: Sequence[float] = (0.0001, 0.001, 0.01),
    folds: int = 3,
) -> DataFrame:
    """Return the held-out log loss for each penalty and fold.

    `chosen` marks the penalty with the lowest mean loss. A penalty p adds p / 2 times the sum of
    squared weights to the mean log loss. Pairs are assigned to folds by their smaller node ID. The
    report is empty unless every fold contains both labels.
    """
    spark = examples.sparkSession
    fold_col = pmod("node_a", lit(folds))
    if len(parts_with_both_labels(examples, fold_col)) < folds:
        return create_small_dataframe(spark, [], REPORT_SCHEMA)
    columns = [
        fold_col.alias("fold"),
        "label",
        *alias_columns(model_inputs(Scaler.fit(examples))),
    ]
    start = np.zeros((folds, len(penalties), len(columns) - 2))
    if examples.count() >= _MIN_ROWS_TO_REHEARSE:
        with scratch_scope(spark):
            sample = materialize(
                examples.filter(pair_uniform_hash(SEED) < _WARM_START_FRACTION)
            )
            if len(parts_with_both_labels(sample, fold_col)) == folds:
                start, _, _ = _cross_validate(
                    sample.select(columns), np.array(penalties), start
                )
    _, test_sizes, losses = _cross_validate(
        examples.select(columns), np.array(penalties), start
    )
    penalty_indices = range(len(penalties))
    best_index = min(
        penalty_indices, key=lambda i: (losses[:, i].mean(), -penalties[i])
    )
    report = [
        (
            i + 1,
            fold,
            penalties[i],
            int(test_sizes[fold, i]),
            losses[fold, i],
            i == best_index,
        )
        for i in penalty_indices
        for fold in range(folds)
    ]
    return create_small_dataframe(spark, report, REPORT_SCHEMA)


def _cross_validate(
    rows: DataFrame, penalties: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weights, held-out row counts and mean held-out losses, indexed by [fold, penalty]."""
    n_weights = start.shape[-1]
    best_weights = start
    step = np.zeros_like(start)
    best_objective = np.full(start.shape[:2], np.inf)
    for _ in range(MAX_ITERATIONS):
        weights = best_weights - step
        totals = _totals(rows, weights)
        n_train = totals[..., 0]
        n_test = totals[..., 1]
        test_loss = totals[..., 2]
        loss, gradient, hessian = np.split(
            totals[..., 3:] / n_train[..., None], [1, 1 + n_weights], -1
        )
        objective = loss[..., 0] + penalties / 2 * (weights**2).sum(axis=-1)
        gradient = gradient + penalties[:, None] * weights
        hessian = hessian.reshape(*weights.shape, n_weights) + penalties[
            :, None, None
        ] * np.eye(n_weights)
        newton_step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        if (gradient * newton_step).sum(axis=-1).max() / 2 < _CONVERGENCE_TOLERANCE:
            return weights, n_test, test_loss / n_test
        # Backtracking: if a model's step overshot, halve it for the next pass.
        improved = (objective <= best_objective + _CONVERGENCE_TOLERANCE)[..., None]
        best_weights = np.where(improved, weights, best_weights)
        step = np.where(improved, newton_step, step / 2)
        best_objective = np.minimum(best_objective, objective)
    raise RuntimeError(f"cross-validation did not converge in {MAX_ITERATIONS} passes")


def _totals(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum each model's train and test row counts, test loss, train loss, gradient and Hessian."""
    n_weights = weights.shape[-1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*weights.shape[:2], 4 + n_weights + n_weights**2))
        for batch in batches:
            fold_ids, labels, *columns = (column.to_numpy() for column in batch.columns)
            inputs = np.array(columns)
            for fold in range(len(weights)):
                x = inputs.compress(fold_ids == fold, axis=1)
                y = labels[fold_ids == fold]
                margins = weights @ x
                softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
                losses = softplus.sum(axis=-1) - margins @ y
                scores = np.exp(margins - softplus)
                for model_index in np.ndindex(losses.shape):
                    if model_index[0] == fold:
                        totals[model_index][1:3] += len(y), losses[model_index]
                    else:
                        p = scores[model_index]
                        derivatives = x @ (p - y), ((x * (p - p * p)) @ x.T).ravel()
                        totals[model_index] += np.hstack(
                            [len(y), 0, 0, losses[model_index], *derivatives]
                        )
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(totals.size), "value": totals.ravel()}
        )

    totals_df = (
        rows.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return (
        totals_df.toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(*weights.shape[:2], -1)
    )
