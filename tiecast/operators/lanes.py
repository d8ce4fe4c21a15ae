"""Hot key salting, for skew that adaptive query execution (AQE) cannot handle.

AQE splits a skewed join, but not a window or a shuffle shared by a window and a join. Here each hot
key gets several salt buckets, called lanes. Each row on the large side is assigned to one bucket,
and the matching rows on the small side are replicated to all of them, so that joining on key and
bucket gives the same result as joining on the key alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    count,
    expr,
    pmod,
    posexplode,
    xxhash64,
)

from tiecast.schemas import LONG, schema
from tiecast.sources.tables import create_small_dataframe

# Keys with fewer rows than this are not worth salting.
MIN_LANE_ROWS = 100_000

_HOT_KEYS_PER_PARTITION = 4
_MAX_HOT_KEYS = 2**18
_SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class Lanes:
    """A salting plan for the integer column `key`.

    `hot` maps each hot value to its number of salt buckets, `n_lanes`, or is None if there are no
    hot values. A value is hot if it accounts for more than a fixed fraction of all rows, so there
    are at most about `_MAX_HOT_KEYS` of them for any input, and they can be broadcast.
    """

    key: str
    hot: DataFrame | None = None

    @classmethod
    def sampled(
        cls, df: DataFrame, keys: Sequence[str], min_rows: int = MIN_LANE_ROWS
    ) -> list["Lanes"]:
        """Build a salting plan for each of `keys` from one sample of `df`, which has distinct rows.

        The sample has a fixed size per task. It affects only partitioning, never the result.
        """
        spark, n_rows = df.sparkSession, df.count()
        rows_per_bucket = max(min_rows, n_rows // _get_hot_key_limit(spark))
        if n_rows <= rows_per_bucket:
            return [cls(key) for key in keys]
        sample_interval = max(rows_per_bucket // _SAMPLES_PER_BUCKET, 1)
        hot_keys = (
            df.filter(xxhash64(*df.columns) % sample_interval == 0)
            .select(posexplode(array(*keys)).alias("column", "value"))
            .groupBy("column", "value")
            .agg(ceil(count("*") * sample_interval / rows_per_bucket).alias("n_lanes"))
            .filter("n_lanes > 1")
            .collect()
        )

        def build_plan(key_index: int, key: str) -> "Lanes":
            hot_rows = [
                (row.value, row.n_lanes) for row in hot_keys if row.column == key_index
            ]
            hot_schema = schema(**{key: LONG}, n_lanes=LONG)
            return cls(
                key,
                (
                    broadcast(create_small_dataframe(spark, hot_rows, hot_schema))
                    if hot_rows
                    else None
                ),
            )

        return [build_plan(key_index, key) for key_index, key in enumerate(keys)]

    @property
    def column(self) -> str:
        """The name of the salt bucket column."""
        return f"{self.key}_lane"

    @property
    def keys(self) -> list[str]:
        """The columns to shuffle by."""
        return [self.key] if self.hot is None else [self.key, self.column]

    def deal(self, df: DataFrame, salt: Column) -> DataFrame:
        """Assign each row to a bucket based on the integer `salt`, unless it already has one."""
        return self._with_lane(df, pmod(salt, expr("ifnull(n_lanes, 1)")))

    def join(
        self,
        large_df: DataFrame,
        small_df: DataFrame,
        salt: Column,
        how: str = "inner",
        hint: str = "",
    ) -> DataFrame:
        """Run a salted inner or left join on `key`, with an optional join `hint` for `small_df`."""
        replicated = self._with_lane(
            small_df, expr("explode(sequence(0, ifnull(n_lanes, 1) - 1))")
        )
        replicated = replicated.hint(hint) if hint else replicated
        return (
            self.deal(large_df, salt).join(replicated, self.keys, how).drop(self.column)
        )

    def _with_lane(self, df: DataFrame, bucket: Column) -> DataFrame:
        if self.hot is None or self.column in df.columns:
            return df
        return df.join(self.hot, self.key, "left").select(
            *df.columns, bucket.alias(self.column)
        )


def _get_hot_key_limit(spark: SparkSession) -> int:
    return min(
        _HOT_KEYS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_HOT_KEYS,
    )
