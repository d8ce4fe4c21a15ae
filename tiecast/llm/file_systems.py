"""Map Spark file systems to their pyarrow equivalents, for tasks that read byte ranges directly."""

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

_ConfigGetter = Callable[[str], str | None]

# Maps Hadoop config keys (without the `fs.s3a.` prefix) to pyarrow S3 client options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SCHEMES = ("s3", "s3a", "s3n")
_AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")
_HADOOP_SCHEMES = ("hdfs", "viewfs")


def get_file_system(spark: SparkSession, uri: str) -> arrow_fs.FileSystem:
    """Return the file system for a fully qualified URI, using the session's endpoint and credentials.

    If no credentials are configured, pyarrow falls back to the cloud provider's default credential
    chain. HDFS requires libhdfs.
    """
    parsed_uri = urlsplit(uri)
    get_config = spark._jsparkSession.sessionState().newHadoopConf().get
    if parsed_uri.scheme == "file":
        return arrow_fs.LocalFileSystem()
    if parsed_uri.scheme in _S3_SCHEMES:
        return _create_s3_file_system(parsed_uri.netloc, get_config)
    if parsed_uri.scheme in _AZURE_SCHEMES:
        account_key = get_config(f"fs.azure.account.key.{parsed_uri.hostname}")
        return arrow_fs.AzureFileSystem(
            parsed_uri.hostname.partition(".")[0], account_key=account_key
        )
    if parsed_uri.scheme == "gs":
        return arrow_fs.GcsFileSystem()
    if parsed_uri.scheme in _HADOOP_SCHEMES:
        return arrow_fs.HadoopFileSystem.from_uri(
            f"{parsed_uri.scheme}://{parsed_uri.netloc}/"
        )
    raise ValueError(
        f"pyarrow cannot open {parsed_uri.scheme} paths; pass a file system that can"
    )


def uri_to_path(uri: str) -> str:
    """Convert a URI to a file system path. Object store paths start with the bucket name."""
    parsed_uri = urlsplit(uri)
    has_bucket = parsed_uri.scheme not in ("file", *_HADOOP_SCHEMES)
    return parsed_uri.netloc.partition("@")[0] * has_bucket + unquote(parsed_uri.path)


def _create_s3_file_system(
    bucket: str, get_config: _ConfigGetter
) -> arrow_fs.FileSystem:
    def get_bucket_config(key: str) -> str | None:
        return (
            get_config(f"fs.s3a.bucket.{bucket}.{key}")
            or get_config(f"fs.s3a.{key}")
            or None
        )

    scheme = (
        "http" if get_bucket_config("connection.ssl.enabled") == "false" else "https"
    )
    options = {option: get_bucket_config(key) for key, option in _S3_OPTIONS.items()}
    return arrow_fs.S3FileSystem(scheme=scheme, **options)
