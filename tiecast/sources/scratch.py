"""Intermediate tables, written to the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage and survives the loss of any executor. It also has a measured size,
so Spark broadcasts it only while it is small, and otherwise joins it by a shuffle whose skewed
partitions adaptive execution can split.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tiecast.sources.folders import OwnFolder, qualified

_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, OwnFolder] = {}
_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root directory, which must be accessible to all executors.

    Falls back to `/tmp` on the default file system if no checkpoint directory is configured.
    Falling back to local disk is allowed only in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    root = qualified(spark, "/tmp")
    if root.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return root


def _get_current_folder(spark: SparkSession) -> OwnFolder:
    if folder := _scope.get():
        return folder
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = OwnFolder(
                spark, get_shared_root(spark), "tiecast"
            )
            _application_folders[app_id].remove_at_exit()
        return _application_folders[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Unscoped tables last until Spark exits."""
    with OwnFolder(spark, get_shared_root(spark), "tiecast") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_get_current_folder(spark).path}/{purpose}-{uuid.uuid4().hex}"


class Snapshot:
    """A DataFrame written to the scratch directory and read back as `rows`.

    `plain` disables dictionary encoding and compression, which only add overhead for hash values.
    """

    def __init__(self, df: DataFrame, plain: bool = False):
        self._folder = _get_current_folder(df.sparkSession)
        self._name = f"table-{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{self._name}"
        df.write.options(**(_UNCOMPRESSED_WRITE_OPTIONS if plain else {})).parquet(path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the table without waiting for its scope to end."""
        self._folder.remove(self._name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it can be reused without recomputation."""
    return Snapshot(df).rows
