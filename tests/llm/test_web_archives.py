import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from fxlake.llm import warc
from fxlake.llm.web_archives import (
    locate_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from fxlake.llm.zip_directory import read_directory
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import assert_rows, table

MEMBERS = {
    "a/é.warc": b"PK\x05\x06" * 50,
    "empty": b"",
    "big.cdxj": b"line\n" * 700_000,
}


def pages(rows):
    return with_conflicting_columns(
        table("page_id bigint, url string, html string", rows)
    )


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"not the end: PK\x05\x06" + bytes(40)
        for name, data in members.items():
            package.writestr(name, data, zipfile.ZIP_DEFLATED * name.endswith(".cdxj"))
    return buffer.getvalue()


def extract_zip(content):
    reader = pa.BufferReader(content)
    return {
        member.name: b"".join(member.chunks(reader))
        for member in read_directory(reader)
    }


@pytest.mark.parametrize("zip64_from", [100, zipfile.ZIP64_LIMIT])
def test_reads_members_from_zip_and_zip64_central_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    content = build_zip(MEMBERS)
    assert (b"PK\x06\x06" in content) == (zip64_from == 100)
    assert extract_zip(content) == MEMBERS


def test_corrupt_zip_or_warc_record_raises():
    # The package and the record are corrupted on purpose.
    content = build_zip({"a.warc": b"some content"})
    for corrupted in (b"", content[:-70], content.replace(b"some", b"same")):
        with pytest.raises(ValueError, match="ZIP"):
            extract_zip(corrupted)
    header = f"WARC/1.0\r\nWARC-Payload-Digest: sha1:{digest('ab')}\r\nContent-Length: 2\r\n\r\n"
    assert warc.parse_record(f"{header}ab".encode())[-1] == b"ab"
    for block in ("a", "ax"):
        with pytest.raises(ValueError, match="record"):
            warc.parse_record(f"{header}{block}".encode())


def test_edge_case_pages_round_trip_with_revisit_records(folder):
    large_html = " ".join(generate_words(1, 300_000))
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (1, "x://a/", "same"),
        (7, None, "same"),
        (None, "", "same"),
        (1, "x://a/", "same"),
    ]
    rows += [
        (2, "x\r\nWARC-Type: y", None),
        (3, "http://é/ b", ""),
        (4, "u", large_html),
    ]
    rows += [(5, "u", warc_like_html)] * 2
    write_packages(pages(rows), folder, archive_bytes=1)
    refers_to = [7, None, 7, 7, 3, None, None, None, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html or ""),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, refers_to)
    ]
    assert_rows(resolve_revisits(read_records(folder)), expected)
    filtered_df = read_records(folder, locate_records(folder).filter("url = 'u'"))
    assert_rows(
        filtered_df.selectExpr("string(payload)"),
        [(large_html,), (warc_like_html,), (warc_like_html,)],
    )
    for path in Path(folder.path).glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert (
                package.testzip() is None and "datapackage.json" in package.namelist()
            )


def test_small_payloads_are_not_deduplicated_and_orphaned_packages_are_ignored(folder):
    rows = [(1, "u", "a"), (2, "u", "a"), (3, "u", "ab"), (4, "u", "ab")]
    write_packages(pages(rows), folder, min_revisit_bytes=2)
    package_path = next(Path(folder.path).glob("*.wacz"))
    package_path.with_name("of-a-lost-task.wacz").write_bytes(package_path.read_bytes())
    result_df = resolve_revisits(read_records(folder)).select("page_id", "refers_to")
    assert_rows(result_df, [(1, None), (2, None), (3, 4), (4, None)])


def test_reads_third_party_package_in_place(folder, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 2\r\n\r\nhi\r\n\r\n"
    )
    entry = {
        "url": "u",
        "filename": "x.warc",
        "offset": "5",
        "length": str(len(record)),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"u 2024 {json.dumps(entry)}".encode()
    )
    members = {"archive/x.warc": b"12345" + record, "indexes/index.cdx.gz": index}
    folder.create()
    Path(folder.path, "other.wacz").write_bytes(build_zip(members))
    assert_rows(
        read_records(folder).select("record_type", "payload"), [("resource", b"hi")]
    )


def test_empty_input_writes_no_packages(folder):
    write_packages(pages([]), folder)
    assert resolve_revisits(read_records(folder)).collect() == []
