"""A deduplicating writer and a splittable reader for WARC files with one gzip member per record.

The reader splits files into byte ranges. Each task scans its range for the gzip magic bytes,
validates each candidate by decoding it, and reads every record that starts inside the range, even
if it ends outside it.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiecast.llm.arrays import CHUNK_BYTES, split_batches
from tiecast.llm.file_systems import get_file_system, uri_to_path
from tiecast.llm.warc_records import RECORD_START, build_page_record, parse_record
from tiecast.operators.ordering import explode_range
from tiecast.session import collect_aggregates
from tiecast.sources import folders
from tiecast.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**14


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response and the others as revisits of it. Duplicate rows produce
    records that differ only in record ID, and a page with a null ID is always a response.

    Null HTML is written as an empty payload, a missing URL becomes `about:blank`, and other columns
    are ignored. Each payload is loaded fully into memory. Empty input produces a directory with no
    records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "payload"):
            records = (build_page_record(page, date) for page in chunk.to_pylist())
            members = [
                _compress_unterminated_member(record, compression_level)
                for record in records
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = _with_originals(pages, min_revisit_bytes).mapInArrow(
        compress_pages, "member binary"
    )
    spark = pages.sparkSession
    with folders.publishing(spark, path) as output_dir:
        with folders.OwnFolder(spark, output_dir, "_unnamed") as staging_dir:
            writer = members.selectExpr("string(member)").write
            writer.text(staging_dir.path, compression="none", lineSep="\0")
            for file in folders.find(spark, f"{staging_dir.path}/part-*"):
                name = file.rpartition("/")[2]
                staging_dir.move_out(
                    name, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
                )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 * 2**20,
    file_system: arrow_fs.FileSystem | None = None,
    skip_damage: bool = False,
) -> DataFrame:
    """Read all WARC records from a file, directory or glob into a DataFrame with `RECORD_SCHEMA`.

    A revisit has a null `payload` but carries the size and digest of the original payload. Each
    record is loaded fully into memory. Spark lists the files, and tasks open them through
    `file_system`, which defaults to the PyArrow file system for the local, HDFS, S3, Azure or
    Google Cloud path.

    A corrupt archive fails the job. With `skip_damage`, each corrupt byte range produces one row of
    type `damaged` instead, and reading resumes at the next valid member. That member may belong to
    a nested archive stored uncompressed inside a payload.
    """
    file_system = file_system or get_file_system(spark, folders.qualified(spark, path))
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    splits = files.selectExpr(
        "_metadata.file_path AS file",
        f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start",
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with file_system.open_input_file(uri_to_path(split["file"])) as file:
                reader = _ArchiveReader(file, split["file"])
                read_records = (
                    reader.salvaged_records if skip_damage else reader.records
                )
                yield from _to_record_batches(read_records(split["start"], split_bytes))

    num_partitions = max(collect_aggregates(splits, n="count(*)").n, 1)
    return splits.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` that each page revisits, and a `serial` that is 0 only for originals.

    The aggregation uses digests rather than payloads. Duplicates are detected with SHA-256 because
    SHA-1 is vulnerable to collision attacks.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content", "page_id", "url")
        .count()
        .groupBy("content")
        .agg(
            expr("max(struct(page_id, url, count)) AS last"),
            expr("sum(count) AS copies"),
        )
        .where("copies > 1")
    )
    is_original = expr(
        "last IS NOT NULL AND page_id <=> last.page_id AND url <=> last.url"
    )
    serial = when(is_original, 0).otherwise(monotonically_increasing_id() + 1)
    rows = payloads.join(duplicates, "content", "left").withColumn("serial", serial)
    if not (duplicate_originals := duplicates.where("last.count > 1")).isEmpty():
        # Copies of an original row are indistinguishable, so deduplicate and regenerate them
        # with distinct serials.
        distinct_originals = (
            payloads.join(duplicate_originals, "content").where(is_original).distinct()
        )
        copies = explode_range(distinct_originals, col("last.count"), "serial")
        rows = rows.where(~is_original | expr("last.count = 1")).unionByName(
            copies.withColumn("serial", 1 - col("serial"))
        )
    return rows.selectExpr(
        "serial",
        "page_id",
        "url",
        "payload",
        "unhex(sha1(payload)) AS sha1",
        "if(page_id < last.page_id, last, NULL) AS original",
    )


def _compress_unterminated_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, omitting the trailing zero byte.

    Spark's text writer restores that byte as the line separator. It is used because it supports
    every file system and commits each task exactly once. A member ends with the most significant
    byte of its uncompressed size, so records of 16 MB or more get an extra empty member to make the
    last byte zero.
    """
    member = zlib.compress(record, level, _GZIP_FORMAT)
    if member[-1]:
        member += zlib.compress(b"", level, _GZIP_FORMAT)
    return member[:-1]


def _to_record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += len(record.get("payload") or b"") + len(record["file"])
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


class _ArchiveReader:
    """Buffered reader for the gzip members of an open file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, length: int) -> Iterator[dict]:
        """Yield the records that start in a byte range.

        The boundary after the last record is validated with the same check the next task uses, so
        corruption cannot cause that task to skip records silently.
        """
        end = min(start + length, self._size)
        offset = (
            next(filter(self._is_boundary, self._magics(start, end)), end)
            if start
            else 0
        )
        while offset < end:
            record, next_offset = self._member(offset)
            if record:
                yield {"file": self._name, "offset": offset, **record}
            offset = next_offset
            if offset >= end and not self._is_boundary(offset):
                raise ValueError(f"{self._name} is damaged after byte {offset}")

    def salvaged_records(self, start: int, length: int) -> Iterator[dict]:
        """Yield the records that start in a byte range, skipping corrupt data.

        Each corrupt range is reported by the task that reads the preceding record.
        """
        end = min(start + length, self._size)
        is_synced = start == 0
        offset = start
        while offset < end or (is_synced and offset < self._size):
            try:
                record, next_offset = self._member(offset)
            except ValueError:
                if is_synced:
                    yield {
                        "file": self._name,
                        "offset": offset,
                        "record_type": "damaged",
                    }
                is_synced, offset = False, next(self._magics(offset + 1, end), end)
                continue
            if offset >= end:
                return
            if record:
                yield {"file": self._name, "offset": offset, **record}
            is_synced, offset = True, next_offset

    def _read(self, offset: int, length: int) -> bytes:
        pos = offset - self._buffer_start
        if pos < 0 or pos + min(length, self._size - offset) > len(self._buffer):
            self._file.seek(offset)
            self._buffer, self._buffer_start, pos = (
                self._file.read(_READ_BYTES),
                offset,
                0,
            )
        return self._buffer[pos : pos + length]

    def _magics(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            pos = -1
            while (pos := data.find(_GZIP_MAGIC, pos + 1)) >= 0:
                yield offset + pos

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid members run from `offset` to EOF or beyond one stored deflate block.

        An archive nested in a payload appears verbatim inside stored (uncompressed) blocks, but
        does not parse across block boundaries.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        try:
            while offset < lookahead_end:
                _, offset = self._member(offset)
        except ValueError:
            return False
        return True

    def _member(self, start: int) -> tuple[dict | None, int]:
        """Decode the member at `start` and return its record (None if empty) and end offset."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        offset = start
        try:
            while not decompressor.eof:
                data = self._read(offset, _INFLATE_BYTES)
                content += decompressor.decompress(data)
                offset += len(data)
                if not data or not RECORD_START.startswith(
                    content[: len(RECORD_START)]
                ):
                    raise ValueError("no whole WARC record")
            record = parse_record(bytes(content)) if content else None
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{self._name} is damaged at byte {start}: {error}"
            ) from error
        return record, offset - len(decompressor.unused_data)
