"""Logistic regression with an intercept, fitted in only a few passes over a large table.

Spark's L-BFGS solver caches every row as a dense vector and makes dozens of passes, so its input
size is capped. For larger tables, it is fitted on a sample to warm-start Newton's method, which
minimizes the same regularized loss over all rows while holding one batch in memory at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tiecast.defaults import MAX_ITERATIONS, SEED
from tiecast.functions.pairs import pair_uniform_hash
from tiecast.models.logistic import SOLVER_TOLERANCE
from tiecast.session import collect_aggregates
from tiecast.sources.scratch import materialize, scratch_scope

# Approximate maximum number of rows per label that Spark's solver caches.
CACHED_ROWS = 250_000


class LogisticModel(Estimator):
    """Estimator that predicts `label` from the SQL expressions in `inputs`.

    The training data must contain both labels. The objective is the mean log loss plus an L2 term:
    `penalty` / 2 times the sum of squared weights of the standardized inputs. The fitted pipeline
    adds the predicted probability as `score`, using a native column expression.
    """

    def __init__(
        self, inputs: Sequence[str], penalty: float, cached_rows: int = CACHED_ROWS
    ):
        super().__init__()
        self._inputs = {
            f"input_{index}": f"double({expr})" for index, expr in enumerate(inputs)
        }
        self._penalty = penalty
        self._cached_rows = cached_rows

    def _fit(self, examples: DataFrame) -> PipelineModel:
        counts = collect_aggregates(
            examples, negatives="count_if(label = 0)", positives="count_if(label = 1)"
        )
        if max(counts) <= self._cached_rows:
            weights = self._solve_cached(examples.withColumn("weight", lit(1.0)))
        else:
            initial_weights = self._starting_weights(examples, counts)
            weights = _minimize(
                self._select_inputs(examples, "label"), initial_weights, self._penalty
            )
        intercept, *coefs = weights.tolist()
        terms = (
            f"({coef!r}D) * {expr}" for coef, expr in zip(coefs, self._inputs.values())
        )
        score = f"1 / (1 + exp(-({' + '.join(terms)} + ({intercept!r}D)))) AS score"
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {score} FROM __THIS__")]
        )

    def _starting_weights(
        self, examples: DataFrame, counts: Sequence[int]
    ) -> np.ndarray:
        """Fit initial weights on a sample stratified by label and weighted by inverse sampling rate."""
        class_weights = [max(count / self._cached_rows, 1.0) for count in counts]
        weighted = examples.withColumn(
            "weight", lit(class_weights)[col("label").cast("int")]
        )
        sample = weighted.filter(pair_uniform_hash(SEED) * col("weight") < 1)
        with scratch_scope(examples.sparkSession):
            return self._solve_cached(materialize(sample))

    def _solve_cached(self, examples: DataFrame) -> np.ndarray:
        """Fit with Spark's solver and return the intercept followed by the coefficients."""
        assembler = VectorAssembler(inputCols=list(self._inputs), outputCol="features")
        solver = LogisticRegression(
            regParam=self._penalty, tol=SOLVER_TOLERANCE, weightCol="weight"
        )
        model = solver.fit(
            assembler.transform(self._select_inputs(examples, "label", "weight"))
        )
        return np.array([model.intercept, *model.coefficients.toArray()])

    def _select_inputs(self, examples: DataFrame, *passthrough_cols: str) -> DataFrame:
        inputs = (f"{expr} AS {name}" for name, expr in self._inputs.items())
        return examples.selectExpr(*passthrough_cols, *inputs)


def _minimize(df: DataFrame, initial_weights: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the regularized log loss with Newton's method.

    `df` holds the label followed by the inputs, and the first weight is the intercept. Stops after
    a step whose predicted relative loss reduction is at most `SOLVER_TOLERANCE`.
    """
    # Center on one row to keep the sums numerically stable and make constant inputs exactly 0.
    origin = np.array(df.first()[1:])
    best_weights = np.array(
        [initial_weights[0] + initial_weights[1:] @ origin, *initial_weights[1:]]
    )
    step = np.zeros_like(initial_weights)
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        weights = best_weights - step
        loss, variances, gradient, hessian = _compute_loss_statistics(
            df, origin, weights
        )
        loss += penalty / 2 * variances @ weights**2
        if loss > best_loss:
            step = step / 2
            continue
        gradient = gradient + penalty * variances * weights
        hessian = hessian + penalty * np.diag(variances)
        best_weights = weights
        best_loss = loss
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        if gradient @ step / 2 <= SOLVER_TOLERANCE * loss:
            weights = best_weights - step
            return np.array([weights[0] - weights[1:] @ origin, *weights[1:]])
    raise RuntimeError(f"the regression did not converge in {MAX_ITERATIONS} passes")


def _compute_loss_statistics(
    df: DataFrame, origin: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean log loss, input variances, gradient and Hessian in a single pass."""
    n_weights = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 + (3 + n_weights) * n_weights)
        for batch in batches:
            labels, *columns = (column.to_numpy() for column in batch.columns)
            x = np.array([np.ones(len(labels)), *columns])
            x[1:] -= origin[:, None]
            margins = weights @ x
            softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
            loss = softplus.sum() - margins @ labels
            p = np.exp(margins - softplus)
            moments = x.sum(axis=1), np.einsum("ij,ij->i", x, x)
            gradient = x @ (p - labels)
            x *= np.sqrt(p * (1 - p))
            totals += np.hstack([loss, *moments, gradient, (x @ x.T).ravel()])
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(totals.size), "value": totals}
        )

    totals_df = (
        df.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = totals_df.toArrow().sort_by("cell")[1].to_numpy()
    n_rows = totals[1]
    means, mean_squares, gradient, *hessian = totals[1:].reshape(-1, n_weights) / n_rows
    variances = (mean_squares - means**2) * n_rows / (n_rows - 1)
    return totals[0] / n_rows, variances, gradient, np.array(hessian)
