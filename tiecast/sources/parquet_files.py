"""Read and write Parquet tables, including pair scores partitioned by shard."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiecast.defaults import NUM_SHARDS
from tiecast.schemas import PAIR_SCORES
from tiecast.sources import folders

# IDs and scores are too high-cardinality for dictionary encoding, but compress well with zstd.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def write_parquet_table(
    df: DataFrame, path: str, num_files: int | None = None, compact: bool = False
) -> None:
    """Write a Parquet table, optionally repartitioned into `num_files`. Fails if the path exists.

    `compact` uses zstd without dictionary encoding, which suits large tables of IDs and scores.
    """
    output_df = df.repartition(num_files) if num_files else df
    output_df.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)


def list_completed_shards(spark: SparkSession, path: str) -> set[int]:
    """Return the IDs of the stored shards. A shard's directory appears only once it is complete."""
    return {
        int(shard_dir.rpartition("=")[2])
        for shard_dir in folders.find(spark, f"{path}/shard=*")
    }


def write_pair_shards(
    pair_scores: DataFrame, path: str, shards: Collection[int]
) -> None:
    """Write the given shards in one pass. A shard without pairs gets an empty directory.

    The rows are not shuffled, so each partition writes one file for every shard it contains.
    """
    spark = pair_scores.sparkSession
    with folders.OwnFolder(spark, path, "_staging") as staging:
        df = pair_scores.select(PAIR_SCORES.names)
        df.write.options(**_COMPACT_WRITE_OPTIONS).partitionBy("shard").parquet(
            f"{staging.path}/pairs"
        )
        non_empty_shards = list_completed_shards(spark, f"{staging.path}/pairs")
        for shard in shards:
            if shard in non_empty_shards:
                staging.move_out(f"pairs/shard={shard}", f"{path}/shard={shard}")
            else:
                folders.create(spark, f"{path}/shard={shard}")


def read_pair_shards(
    spark: SparkSession, path: str, shards: Collection[int] = range(NUM_SHARDS)
) -> DataFrame:
    """Read only the requested shards. Raises `FileNotFoundError` if any of them is missing."""
    missing = set(shards) - list_completed_shards(spark, path)
    if missing:
        raise FileNotFoundError(f"{path} lacks the shards {sorted(missing)}")
    shards_sql = ", ".join(str(shard) for shard in shards)
    return read_parquet_table(spark, path, PAIR_SCORES).filter(
        f"shard IN ({shards_sql})"
    )
