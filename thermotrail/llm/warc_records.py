"""Serialize and parse WARC 1.1 (ISO 28500) ``response`` and ``revisit`` records."""

import base64
import hashlib
import re
from typing import Any
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_NOT_IN_URLS = re.compile(r"[\x00-\x20\x7f]")


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(page: dict[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into the ``RECORD_SCHEMA`` columns. Raise ``ValueError`` on a length or digest mismatch."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"].strip("<>")
    length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[:length].partition(_BLANK_LINE)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    if body[length:] != _BLANK_LINE or (
        payload is not None and sha1_base32(payload) != digest
    ):
        raise ValueError(f"record {record_id} is damaged")
    return {
        "record_id": record_id,
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }


def _target_uri(url: str | None) -> str:
    return _NOT_IN_URLS.sub(lambda match: quote(match[0]), url) if url else _NO_URL
