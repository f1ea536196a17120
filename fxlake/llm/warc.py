"""Build and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, original_id string, "
    "payload_digest string, payload binary"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass(frozen=True)
class Page:
    """The page id and URL that identify a capture."""

    page_id: int | None
    url: str | None

    def uri(self) -> str:
        """Return the URL percent-encoded for safe use in a header, or a URN if there is no URL."""
        return (
            quote(self.url, string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri()} {self.page_id} {digest}').urn}>"


def build_record(
    page: Page, payload: bytes, captured_at: datetime, original: Page | None
) -> bytes:
    """Build a gzipped response record, or a revisit without a payload if ``original`` is given."""
    digest = payload_digest(payload)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original.record_id(digest)
        fields["WARC-Refers-To-Target-URI"] = original.uri()
        fields["WARC-Refers-To-Date"] = date
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def parse_record(data: bytes) -> tuple:
    """Parse a plain or gzipped record into ``RECORD_SCHEMA`` columns, raising if it is corrupt.

    The payload of an HTTP message is its body as stored. A revisit has no payload, so its declared
    digest is returned. For other records the digest is computed and must match any declared SHA-1.
    """
    data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    header, _, content = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(content):
        raise ValueError("not a WARC record, or one that was cut short")

    record_type = fields.get("warc-type")
    record_id = fields.get("warc-record-id")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if record_type == "revisit":
        payload, digest = None, declared_digest or None
    else:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = (
            content[:length].partition(_BLANK_LINE)[2] if is_http else content[:length]
        )
        digest = payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise ValueError(f"record {record_id} does not match its digest")
    page_id = fields.get("warc-page-id", "")
    page_id = int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None
    url = fields.get("warc-target-uri")
    original_id = fields.get("warc-refers-to")
    return record_id, record_type, page_id, url, original_id, digest, payload


def build_index_line(
    page: Page, captured_at: datetime, archive_name: str, offset: int, length: int
) -> str:
    """Build a CDXJ line. The key reverses the host labels (SURT) so a site's pages sort together."""
    uri = page.uri()
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    fields = {"url": uri, "filename": archive_name, "offset": offset, "length": length}
    return f"{reversed_host})/{path} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into its URL, archive name, offset and length."""
    fields = json.loads(line.split(b" ", 2)[2])
    return (
        fields.get("url"),
        fields["filename"],
        int(fields["offset"]),
        int(fields["length"]),
    )
