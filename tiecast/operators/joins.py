"""A skew-resistant many-to-many join that distributes its output evenly across partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiecast.session import collect_aggregates, estimate_task_count
from tiecast.sources.scratch import materialize


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int
) -> DataFrame:
    """Inner join on `key`, splitting each key's output into tiles of about `tile_size`**2 rows.

    Adaptive query execution splits a key with many input rows, but not one whose few input rows
    produce many output rows. Here each row is hashed into one salt bucket (band) of its own side
    and replicated to every bucket of the other. Both inputs are read twice, and must share no
    column other than `key`.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    key_counts = materialize(
        tagged_keys.groupBy(key)
        .agg(
            expr("count_if(is_left) AS _n_left"),
            expr("count_if(NOT is_left) AS _n_right"),
        )
        .filter("_n_left > 0 AND _n_right > 0")
    )
    n_matches = (
        collect_aggregates(key_counts, n="sum(double(_n_left) * _n_right)").n or 0
    )
    join_keys = [key, "_left_band", "_right_band"]
    num_partitions = estimate_task_count(left.sparkSession, n_matches)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.join(key_counts, key).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), ceil(_n_{side} / {tile_size})) _{side}_band",
            f"explode(sequence(0, ceil(_n_{other_side} / {tile_size}) - 1)) AS _{other_side}_band",
        )
        return salted.repartition(num_partitions, *join_keys)

    joined = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), join_keys
    )
    return joined.drop("_left_band", "_right_band")
