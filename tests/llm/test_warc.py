"""Tests that WARC files round-trip and each record is read exactly once for any split size."""

import base64
import gzip
import hashlib
import pickle

import pyarrow.fs as arrow_fs
import pytest
from pyspark.errors import PythonException

from tests.helpers import create_df, parametrize_analyses, rows
from tests.llm.corpora import (
    TextGenerator,
    sort_rows,
    read_table_rows,
    with_clashing_columns,
)
from tiecast.llm import queries
from tiecast.llm.file_systems import get_file_system, uri_to_path
from tiecast.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages, min_bytes=0):
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = [
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        ]
        max_id = max(duplicate_ids, default=None)
        is_revisit = (
            page_id is not None and page_id < max_id and len(payload) >= min_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", max_id) if is_revisit else ("response", None)
        records.append((page_id, len(payload), digest, *type_and_ref))
    return sort_rows(records)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trips_edge_case_pages(spark, tmp_path, min_bytes):
    # The URLs and the header injection attempt are synthetic test data.
    pages = [(i, f"http://example.org/{i}", "<p>é😀</p>") for i in range(-3, 9)]
    pages += [
        (20, None, None),
        (21, "", ""),
        (None, "x", "<p>é😀</p>"),
        pages[-1],
        pages[0],
    ]
    pages += [
        (
            22,
            "http://example.org/a b\r\nWARC-Type: x",
            "\r\n\r\nWARC/1.1\r\n\0\x1f\x8b\x08",
        )
    ]
    pages += [(23, "big", "long page " * (1_700_000 if min_bytes else 1))]
    output_dir = tmp_path / "web archives"
    write_warc(
        with_clashing_columns(create_df(spark, PAGES_SCHEMA, pages)),
        str(output_dir),
        None,
        min_bytes,
    )
    records = read_warc(spark, str(output_dir), split_bytes=30_000).toArrow()
    assert rows(records, *SUMMARY_COLUMNS) == expected_records(pages, min_bytes)
    payloads = dict(rows(records, "record_id", "payload"))
    assert len(payloads) == len(pages)
    for record in records.to_pylist():
        html = next(html for page_id, _, html in pages if page_id == record["page_id"])
        response_id = record["refers_to_record_id"] or record["record_id"]
        assert payloads[response_id] == (html or "").encode()
    decompressed = b"".join(
        gzip.decompress(part.read_bytes()) for part in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(pages)


@pytest.mark.parametrize("n_splits", [1, 7])
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, n_splits):
    generator = TextGenerator(9)
    nested_archive = b"".join(
        make_gzip_member(generator.prose(4).encode()) for _ in range(400)
    )
    blocks = [b"first", nested_archive, b"\x1f\x8b\x08" * 3_000]
    blocks += [*(b"%d" % i for i in range(900)), nested_archive[:-9]]
    archive = b"".join(make_gzip_member(block, level=0) for block in blocks)
    (tmp_path / "crawl.warc.gz").write_bytes(archive)
    records = read_warc(spark, str(tmp_path), split_bytes=len(archive) // n_splits)
    assert [payload for _, payload in rows(records, "offset", "payload")] == blocks


@pytest.mark.parametrize("shift", [-1, 0, 1])
def test_splits_at_and_near_record_boundaries(spark, tmp_path, shift):
    record = make_gzip_member(b"same")
    (tmp_path / "crawl.warc.gz").write_bytes(record * 4)
    records = read_warc(spark, str(tmp_path), split_bytes=len(record) + shift)
    assert rows(records, "offset") == [(i * len(record),) for i in range(4)]


def test_corrupt_record_fails_job(spark, tmp_path):
    # The truncated record is synthetic test data.
    record = make_gzip_member(b"same")
    (tmp_path / "crawl.warc.gz").write_bytes(record * 3 + record[:-12] + record)
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path), split_bytes=2 * len(record)).collect()


@pytest.mark.parametrize("split_bytes", [50, 10_000])
def test_skipped_corrupt_records_are_reported_once(spark, tmp_path, split_bytes):
    # The invalid bytes and truncated records are synthetic test data.
    parts = [
        b"junk",
        make_gzip_member(b"a"),
        make_gzip_member(b"b"),
        make_gzip_member(b"cut")[:-12],
        make_gzip_member(b"c"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(parts) + make_gzip_member(b"end")[:20]
    )
    records = read_warc(spark, str(tmp_path), split_bytes, skip_damage=True)
    actual = [
        payload or record_type
        for _, record_type, payload in rows(records, "offset", "record_type", "payload")
    ]
    assert actual == ["damaged", b"a", b"b", "damaged", b"c", "damaged"]


def test_tasks_read_from_custom_file_system(spark, tmp_path):
    mirror_dir = tmp_path / "mirror" / tmp_path.relative_to("/")
    mirror_dir.mkdir(parents=True)
    for directory, block in ((tmp_path, b"listed"), (mirror_dir, b"opened")):
        (directory / "crawl.warc.gz").write_bytes(make_gzip_member(block, level=0))
    subtree_fs = arrow_fs.SubTreeFileSystem(
        f"{tmp_path}/mirror", arrow_fs.LocalFileSystem()
    )
    records = read_warc(spark, f"{tmp_path}/*.gz", file_system=subtree_fs)
    assert rows(records, "payload") == [(b"opened",)]


def test_cloud_file_systems_use_session_config(spark):
    # The hosts and credentials are fake, and nothing is opened.
    session = spark.newSession()
    settings = {
        "fs.s3a.access.key": "id",
        "fs.s3a.secret.key": "key",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.endpoint": "other.invalid",
        "fs.s3a.bucket.crawl.endpoint": "store.invalid",
        "fs.azure.account.key.team.blob.core.windows.net": "a2V5",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    expected = {
        "s3a://crawl/a%20b/c.warc.gz": arrow_fs.S3FileSystem(
            access_key="id",
            secret_key="key",
            region="eu-west-1",
            endpoint_override="store.invalid",
        ),
        "wasbs://crawl@team.blob.core.windows.net/a%20b/c.warc.gz": arrow_fs.AzureFileSystem(
            "team", account_key="a2V5"
        ),
    }
    for uri, file_system in expected.items():
        assert pickle.loads(pickle.dumps(get_file_system(session, uri))).equals(
            file_system
        )
        assert uri_to_path(uri) == "crawl/a b/c.warc.gz"
    assert uri_to_path("hdfs://names:8020/crawl/c.warc.gz") == "/crawl/c.warc.gz"
    with pytest.raises(ValueError, match="pass a file system"):
        get_file_system(session, "ftp://host/crawl")


def test_empty_table(spark, tmp_path):
    write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


@parametrize_analyses(queries.archived_pages, on=["medium"])
def test_sample_data(result, data_dir):
    assert rows(result) == expected_records(
        read_table_rows(data_dir, "pages", "page_id", "url", "html")
    )
