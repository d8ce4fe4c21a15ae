"""Minimum covariance determinant (MCD) estimation for many cohorts, using DataFrame operations.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits the mean and covariance to
the half of a cohort that is closest under the previous fit. Here it is a single aggregation:
moments are summed in narrow distance bins, and bins are accumulated nearest first until they cover
half the points. This shuffles no individual points, so it scales to any cohort size, and the
estimates stay in a DataFrame.
"""

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    spark_partition_id,
    struct,
)

from tiecast.algorithms.messaging import IterationState
from tiecast.session import collect_aggregates, broadcast_if_small
from tiecast.sources.scratch import materialize

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_QUANTILE = 0.975
_NUM_SALT_BUCKETS = 64
_DISTANCE_BINS_PER_DOUBLING = 8
_MIN_BIN_DISTANCE = 1e-3
_LOG_DETERMINANT_TOLERANCE = 0.02


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = degrees / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(1_000)
    )
    return math.fsum(map(math.exp, log_terms))


@cache
def chi_square_quantile(level: float, degrees: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 1_000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < level else (low, middle)
        )
    return high


class CovarianceEstimator:
    """MCD estimator for points with a `cohort` and a feature array `x`.

    `resolution` has one value per feature, whose square is added to that feature's variance. This
    regularization keeps the covariance invertible even if a feature is constant within a cohort or
    half the points are duplicates.
    """

    def __init__(self, resolution: Sequence[float]):
        self._resolution = resolution
        self._size = len(resolution)
        self._axes = range(self._size)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {"n": "1D"} | {f"s_{i}": f"x[{i}]" for i in self._axes}
        self._moments |= {f"s_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self._pairs}

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate `center`, `covariance` and its inverse `precision` (row-major) per `cohort`.

        One fit is initialized from the medians and one from the means. Each iterates until its
        determinant decreases by less than 2%. The better fit is then refitted to all its inliers.
        """
        fits = IterationState(materialize(self._starts(points)))
        n_fits = collect_aggregates(fits.rows, n="count(*)").n
        is_improving = expr(
            f"log_determinant + {_LOG_DETERMINANT_TOLERANCE} <= lowest_before"
        )

        def update_fits(previous: DataFrame) -> DataFrame:
            distances = self.with_distances(
                points, previous.filter(is_improving), n_fits
            )
            updated = self._concentrate(distances.filter("start IS NOT NULL"))
            return updated.unionByName(
                previous.filter(~is_improving), allowMissingColumns=True
            )

        while not fits.rows.filter(is_improving).isEmpty():
            fits.advance(update_fits)
        best_fit = min_by(
            struct("center", "precision"), struct("log_determinant", "start")
        )
        raw_fits = (
            fits.rows.groupBy("cohort")
            .agg(best_fit.alias("fit"))
            .select("cohort", "fit.*")
        )
        inliers = self.with_distances(points, raw_fits, n_fits).filter(
            col("squared_distance")
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        )
        moment_sums = inliers.groupBy("cohort").agg(*self._moment_sums())
        return self._estimates(moment_sums, _REWEIGHTING_QUANTILE, "cohort")

    def blend(self, weighted_fits: DataFrame) -> DataFrame:
        """Shrink each `own` cohort's fit toward its ancestors' fits, ordered by `breadth`.

        Of the weight left by narrower cohorts, each center gets the fraction `trust` and each
        covariance the fraction `covariance_trust`. Any remaining weight goes to the widest cohort's
        center and an identity covariance.
        """
        identity = ", ".join(f"{int(i == j)}D" for i in self._axes for j in self._axes)

        def blend_sql(field: str, weight: str, initial: str) -> str:
            interpolation = (
                f"zip_with(wider, fit.{field}, (a, b) -> a + fit.{weight} * (b - a))"
            )
            return f"aggregate(fits, {initial}, (wider, fit) -> {interpolation})"

        fit_struct = "struct(breadth, trust, center, covariance_trust, covariance)"
        widest_first = f"sort_array(collect_list({fit_struct}), false)"
        inverse = _matrix_inverse_sql(
            blend_sql("covariance", "covariance_trust", f"array({identity})"),
            self._size,
        )
        return (
            weighted_fits.groupBy("own")
            .agg(expr(f"{widest_first} AS fits"))
            .selectExpr(
                "own AS cohort",
                "element_at(fits, -1).trust AS trust",
                f"{blend_sql('center', 'trust', 'fits[0].center')} AS center",
                f"{inverse}.cells AS precision",
            )
        )

    def with_distances(
        self, points: DataFrame, fits: DataFrame, n_fits: int
    ) -> DataFrame:
        """Add the Mahalanobis `squared_distance` to each fit of a point's cohort, or null if none.

        `n_fits` is used to decide whether to broadcast `fits`.
        """
        terms = (
            f"{1 if i == j else 2} * precision[{i * self._size + j}]"
            f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
            for i, j in self._pairs
        )
        fits = broadcast_if_small(
            fits, n_fits, array_bytes=8 * n_fits * self._size * (self._size + 1)
        )
        distance = expr(f"abs({' + '.join(terms)})")
        return points.join(fits, "cohort", "left").withColumn(
            "squared_distance", distance
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build the initial fits. Medians use salted aggregation so no task merges all sketches."""

        def per_axis_sql(template: str) -> str:
            return f"array({', '.join(template.format(axis) for axis in self._axes)})"

        salted = points.withColumn(
            "lot", spark_partition_id() % _NUM_SALT_BUCKETS
        ).groupBy("cohort", "lot")
        partial_stats = salted.agg(
            count("*").alias("n"),
            expr(per_axis_sql("percentile_approx(x[{0}], 0.5, 200)")).alias("medians"),
            expr(per_axis_sql("sum(x[{0}])")).alias("sums"),
            expr(per_axis_sql("sum(x[{0}] * x[{0}])")).alias("squares"),
        )
        median = "percentile(medians[{0}], 0.5, n)"
        mean = "sum(sums[{0}]) / sum(n)"
        variance = f"abs(sum(squares[{{0}}]) / sum(n) - pow({mean}, 2))"
        centers = partial_stats.groupBy("cohort").agg(
            expr(f"array({per_axis_sql(median)}, {per_axis_sql(mean)}) AS centers"),
            expr(f"{per_axis_sql(variance)} AS variances"),
        )
        diagonal_precision = (
            f"1 / (variances[{i}] + {self._resolution[i] ** 2}D)" if i == j else "0D"
            for i in self._axes
            for j in self._axes
        )
        return centers.select(
            "cohort",
            posexplode("centers").alias("start", "center"),
            expr(f"array({', '.join(diagonal_precision)}) AS precision"),
            lit(math.inf).alias("log_determinant"),
            lit(math.inf).alias("lowest_before"),
        )

    def _moment_sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _concentrate(self, distances: DataFrame) -> DataFrame:
        """Run one C-step. The distance bin that straddles the cutoff is weighted proportionally."""
        fit_keys = ["cohort", "start"]
        distance_bin = floor(
            _DISTANCE_BINS_PER_DOUBLING
            * log2(col("squared_distance") + _MIN_BIN_DISTANCE)
        )
        bins = distances.groupBy(*fit_keys, distance_bin.alias("shell")).agg(
            expr("min(least(lowest_before, log_determinant)) AS lowest"),
            *self._moment_sums(),
        )
        fit_window = Window.partitionBy(*fit_keys)
        n_closer = F.sum("n").over(fit_window.orderBy("shell")) - col("n")
        n_remaining = (
            floor(_SUPPORT_FRACTION * F.sum("n").over(fit_window)) + 1 - n_closer
        )
        moment_sums = (
            bins.withColumn("share", least(n_remaining / col("n"), lit(1.0)))
            .filter("share > 0")
            .groupBy(*fit_keys)
            .agg(
                F.min("lowest").alias("lowest_before"),
                *(expr(f"sum(share * {name}) AS {name}") for name in self._moments),
            )
        )
        return self._estimates(
            moment_sums, _SUPPORT_FRACTION, *fit_keys, "lowest_before"
        )

    def _estimates(
        self, moment_sums: DataFrame, fraction: float, *keys: str
    ) -> DataFrame:
        """Compute estimates from the moments of the closest `fraction` of points.

        The covariance is rescaled to be consistent for normally distributed data.
        """
        n_features = self._size
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_features), n_features + 2
        )
        covariances = ", ".join(
            f"{consistency_factor}D * (s_{min(i, j)}_{max(i, j)} - s_{i} * s_{j} / n) / n"
            f" + {(i == j) * self._resolution[i] ** 2}D"
            for i in self._axes
            for j in self._axes
        )
        return moment_sums.selectExpr(
            *keys,
            f"array({', '.join(f's_{i} / n' for i in self._axes)}) AS center",
            f"array({covariances}) AS covariance",
            f"{_matrix_inverse_sql('covariance', n_features)} AS inverse",
        ).selectExpr(
            *keys,
            "center",
            "covariance",
            "inverse.cells AS precision",
            "inverse.log_determinant",
        )


def _matrix_inverse_sql(matrix: str, size: int) -> str:
    """Return SQL for the inverse (`cells`) and `log_determinant` of a positive definite matrix.

    Uses in-place Gauss-Jordan elimination, pivoting on each diagonal entry in order.
    """
    row, column = f"(at div {size})", f"(at % {size})"
    pivot = f"m.cells[k * {size + 1}]"
    pivot_column_entry = f"m.cells[{row} * {size} + k]"
    pivot_row_entry = f"m.cells[k * {size} + {column}]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_determinant', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / cell
                WHEN {row} = k THEN cell / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - {pivot_column_entry} * {pivot_row_entry} / {pivot} END),
            'log_determinant', m.log_determinant + ln({pivot})))"""
