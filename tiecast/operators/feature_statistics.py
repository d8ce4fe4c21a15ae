"""Feature statistics: drift between training and scoring data, correlations and quantiles."""

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from tiecast.defaults import TRAINING_SHARDS
from tiecast.functions.numeric import sum_aggregates
from tiecast.operators.features import NUMERIC_FEATURES
from tiecast.operators.scaling import feature_moments

_SKETCH_SIZE = 16_384
_NUM_MERGE_TASKS = 64


def scaler_drift(
    examples: DataFrame, shards: Collection[int] = TRAINING_SHARDS
) -> DataFrame:
    """Compare each feature's mean and standard deviation in training shards and all unlinked pairs.

    `shift` is the difference between the means, in training standard deviations.
    """
    populations = {"train": col("shard").isin(list(shards)), "score": col("label") == 0}
    memberships = array(
        [when(condition, name) for name, condition in populations.items()]
    )
    tagged = examples.withColumn("population", explode(memberships)).dropna(
        subset="population"
    )
    statistics = [
        expr(f"max(if(population = '{name}', {moment}, NULL)) AS {name}_{moment}")
        for name in populations
        for moment in ("mean", "std")
    ]
    feature_slots = examples.sparkSession.range(1).select(
        posexplode(lit(list(NUMERIC_FEATURES))).alias("slot", "feature")
    )
    return (
        feature_slots.unionByName(
            feature_moments(tagged, ["population"]), allowMissingColumns=True
        )
        .groupBy("slot", "feature")
        .agg(*statistics)
        .selectExpr("*", "try_divide(score_mean - train_mean, train_std) AS shift")
    )


def feature_correlations(
    examples: DataFrame, columns: Sequence[str] = (*NUMERIC_FEATURES, "label")
) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass; null if either column is constant."""
    pair_window = Window.partitionBy("x", "y")

    def offset_from_global_mean(mean_col: str) -> Column:
        return col(mean_col) - expr(f"sum(n * {mean_col})").over(pair_window) / F.sum(
            "n"
        ).over(pair_window)

    def merge_comoments(comoment_col: str, first: str, second: str) -> str:
        return f"sum({comoment_col} + n * offset_{first} * offset_{second})"

    both_vary = "min(low_x) < max(high_x) AND min(low_y) < max(high_y)"
    denominator = f"sqrt({merge_comoments('xx', 'x', 'x')}) * sqrt({merge_comoments('yy', 'y', 'y')})"
    correlation = f"if({both_vary}, try_divide({merge_comoments('xy', 'x', 'y')}, {denominator}), NULL)"
    correlations = (
        _comoments_per_partition(examples.select(*columns))
        .withColumns(
            {
                "offset_x": offset_from_global_mean("mean_x"),
                "offset_y": offset_from_global_mean("mean_y"),
            }
        )
        .groupBy("x", "y")
        .agg(expr(correlation).alias("correlation"))
    )
    last_index = len(columns) - 1
    return (
        examples.sparkSession.range(1)
        .select(
            lit(list(columns)).alias("names"),
            expr(f"explode(sequence(0, {last_index - 1})) x"),
        )
        .selectExpr("*", f"explode(sequence(x + 1, {last_index})) AS y")
        .join(correlations, ["x", "y"], "left")
        .selectExpr("names[x] AS feature_x", "names[y] AS feature_y", "correlation")
    )


def _comoments_per_partition(df: DataFrame) -> DataFrame:
    """Compute the count, means, ranges and co-moments per partition and column pair x < y."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, mean, comoments, low, high = 0, 0.0, 0.0, np.inf, -np.inf
        for batch in filter(len, batches):
            matrix = np.vstack([column.to_numpy() for column in batch.columns])
            low = np.minimum(low, matrix.min(axis=1))
            high = np.maximum(high, matrix.max(axis=1))
            batch_mean = matrix.mean(axis=1)
            batch_weight = len(batch) / (n + len(batch))
            centred = matrix - batch_mean[:, None]
            delta = batch_mean - mean
            comoments = (
                comoments
                + centred @ centred.T
                + np.outer(delta, delta) * n * batch_weight
            )
            n, mean = n + len(batch), mean + delta * batch_weight
        if n:
            x, y = (index.astype("int32") for index in np.triu_indices(len(mean), 1))
            stats = {"x": x, "y": y, "n": np.full(len(x), n), "xy": comoments[x, y]}
            for name, index in (("x", x), ("y", y)):
                stats[name * 2] = comoments[index, index]
                for stat_name, values in (("mean", mean), ("low", low), ("high", high)):
                    stats[f"{stat_name}_{name}"] = values[index]
            yield pa.RecordBatch.from_pydict(stats)

    stat_fields = (
        f"{n}{n} double, mean_{n} double, low_{n} double, high_{n} double" for n in "xy"
    )
    return df.mapInArrow(
        summarize_partition,
        f"x int, y int, n long, xy double, {', '.join(stat_fields)}",
    )


def feature_quantiles(
    examples: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate each numeric feature's quantiles per label, with a rank error up to about 0.0002.

    Each task keeps one KLL sketch (Karnin, Lang and Liberty, 2016) of bounded size per feature and
    label. The sketches are merged in two stages, so that no task has to merge them all.
    """
    sketches = array(
        *(kll_sketch_agg_double(name, _SKETCH_SIZE) for name in NUMERIC_FEATURES)
    )
    ranks = ", ".join(f"{percent / 100}D" for percent in percents)
    return (
        examples.withColumn("merger", spark_partition_id() % _NUM_MERGE_TASKS)
        .groupBy("label", "merger")
        .agg(count("*").alias("n_rows"), sketches.alias("sketches"))
        .select("label", "n_rows", posexplode("sketches").alias("slot", "sketch"))
        .groupBy("label", "slot")
        .agg(
            *sum_aggregates(["n_rows"]),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "*", f"posexplode(kll_sketch_get_quantile_double(sketch, array({ranks})))"
        )
        .select(
            col("label").cast("int"),
            lit(list(NUMERIC_FEATURES))[col("slot")].alias("feature"),
            lit(list(percents))[col("pos")].alias("percent"),
            "n_rows",
            col("col").alias("estimate"),
        )
    )
