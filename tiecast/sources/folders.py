"""Directory operations and atomic output publishing on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format `find` returns."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class OwnFolder:
    """A uniquely named directory owned by the library, which never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._as_location = spark._jvm.org.apache.hadoop.fs.Path

    def move_out(self, name: str, target: str) -> None:
        """Rename an entry of this directory to `target`, which must not exist."""
        destination = self._as_location(target)
        if self._files.exists(destination):
            raise FileExistsError(f"{target} exists already")
        if not self._files.rename(
            self._as_location(f"{self.path}/{name}"), destination
        ):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def publish(self, target: str) -> None:
        """Rename this directory to `target`, which must not exist, and track the new path."""
        self.move_out("", target)
        self.path, self._location = target, self._as_location(target)

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        self._files.delete(self._as_location(f"{self.path}/{name}"), True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the Spark application exits."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` if the block succeeds.

    Partial output is never visible at `path`, and existing output is never overwritten. Like
    streaming checkpoints, this requires a file system with atomic directory renames.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already and will not be overwritten")
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    with OwnFolder(spark, parent, "_staging") as staging:
        yield f"{staging.path}/output"
        staging.move_out("output", path)
