"""Write feed records to a landing table partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date
from pyspark.sql.types import DateType, StructType

from tiecast.functions.clock import utc_date
from tiecast.functions.validity import is_valid_record
from tiecast.operators.cleaning import get_invalid_records, deduplicate_records
from tiecast.schemas import FEED, STRING, schema
from tiecast.session import run_concurrently
from tiecast.sources import folders
from tiecast.sources.parquet_files import read_parquet_table

_RECORD_SCHEMA = StructType([*FEED, *schema(event_date=DateType())])
_QUARANTINE_SCHEMA = StructType([*FEED, *schema(reason=STRING, logged_date=DateType())])


def land_batch(batch: DataFrame, root: str) -> None:
    """Append valid records to their event date partition and quarantine invalid ones.

    Late records are written as new files in their own partition; existing files are not modified.
    Records that are already stored are skipped, so the write is idempotent and a batch can be
    rerun after a complete or an interrupted attempt.
    """
    valid = batch.filter(is_valid_record()).withColumn(
        "event_date", utc_date("event_time")
    )
    invalid = get_invalid_records(batch).withColumn(
        "logged_date", utc_date("logged_at")
    )
    run_concurrently(
        batch.sparkSession,
        lambda: _append_new_records(valid, f"{root}/records", "event_date"),
        lambda: _append_new_records(invalid, f"{root}/quarantine", "logged_date"),
    )


def read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Read all valid records with their `event_date`."""
    return read_parquet_table(spark, f"{root}/records", _RECORD_SCHEMA)


def read_quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Read all invalid records with their `reason` and `logged_date`."""
    return read_parquet_table(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)


def _append_new_records(records: DataFrame, path: str, date_col: str) -> None:
    spark = records.sparkSession
    new_records = deduplicate_records(records)
    if folders.exists(spark, path):
        # Duplicates share a partition date, so only this batch's date range needs to be read.
        min_date, max_date = records.agg(
            F.min(unix_date(date_col)), F.max(unix_date(date_col))
        ).first()
        existing = read_parquet_table(spark, path, records.schema)
        existing = existing.filter(unix_date(date_col).between(min_date, max_date))
        new_records = new_records.join(
            existing.select("record_id"), "record_id", "left_anti"
        )
    new_records.hint("rebalance", date_col).write.mode("append").partitionBy(
        date_col
    ).parquet(path)
