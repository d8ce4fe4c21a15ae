"""Registry and loader for the input tables in a data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiecast import schemas
from tiecast.sources.parquet_files import read_parquet_table

INPUT_TABLES = {
    "interactions": schemas.INTERACTIONS,
    "interaction_feed": schemas.FEED,
    "interaction_lines": schemas.LINES,
    "edge_lines": schemas.LINES,
    "group_changes": schemas.GROUP_CHANGES,
    "raw_scores": schemas.SCORES,
    "trial_pairs": schemas.TRIAL_PAIRS,
    "pair_requests": schemas.PAIR_REQUESTS,
    "model_weights": schemas.MODEL_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet_table(spark, table_path(data_dir, name), INPUT_TABLES[name])


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as model weights, via Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
