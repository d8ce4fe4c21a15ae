"""Serialize web pages as WARC 1.1 records and parse individual records of any type."""

import base64
import hashlib
import re
import uuid
from urllib.parse import quote

RECORD_START = b"WARC/1."

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record for a page, or a revisit record if the page has an `original`."""
    payload = page["payload"]
    original = page["original"]
    digest = base64.b32encode(page["sha1"]).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse a record's main fields and payload. Raise ValueError unless given exactly one record."""
    header, _, remainder = record.partition(_HEADER_TERMINATOR)
    fields = _parse_headers(header)
    length = _parse_long(fields.get("content-length"))
    if (
        not header.startswith(RECORD_START)
        or "warc-type" not in fields
        or length is None
    ):
        raise ValueError("no WARC header")
    if remainder[length:] != _HEADER_TERMINATOR:
        raise ValueError("the block does not have the declared length")
    payload, http_headers = remainder[:length], {}
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, *body = _BLANK_LINE.split(payload, maxsplit=1)
        payload = b"".join(body)
        http_headers = _parse_headers(raw_http_headers)
    if fields["warc-type"] == "revisit":
        size = _parse_long(http_headers.get("content-length"))
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to_record_id": fields.get("warc-refers-to"),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest or None,
    }


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Derive a deterministic ID, so a revisit can reference its original without a lookup."""
    name = (
        f"{page['page_id']} {_target_uri(page)} {digest} {date} {page.get('serial', 0)}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, _, value in parts}


def _parse_long(value: str | None) -> int | None:
    is_long = (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_long else None
