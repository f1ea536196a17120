"""Web archives packaged as ZIP files (WACZ), written and read in place by the executors.

A package stores WARC files under ``archive/`` without recompressing them, and their CDXJ indexes
under ``indexes/``. The ZIP directory and an index together give a record's byte range in the
package, so many tasks can read one large package in parallel without extracting it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm import warc
from fxlake.llm.batches import Batches, chunk_by_size, map_batches
from fxlake.llm.steps import CheckpointManager, keep, write_table
from fxlake.llm.text import text_or_empty
from fxlake.llm.zip_directory import GZIP, STORED, inflate, read_directory
from fxlake.operators.grouping import null_safe_join
from fxlake.session import estimate_task_count
from fxlake.sources.folders import Folder
from fxlake.sources.task_folder import SerializableFolder

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_MANIFEST = "manifest"
_RANGE_BYTES = 4 << 20


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _build_package_members(
    pages: Iterable[dict], captured_at: datetime, archive_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(path, content)`` for each WARC file built from ``pages``, followed by its index."""

    def serialize_page(row: dict) -> tuple[warc.Page, bytes]:
        page = warc.Page(row["page_id"], row["url"])
        original = row["original"] and warc.Page(**row["original"])
        return page, warc.build_record(page, row["payload"], captured_at, original)

    for file_number, records in enumerate(
        chunk_by_size(map(serialize_page, pages), lambda r: len(r[1]), archive_bytes)
    ):
        archive_name = f"data-{file_number:05}.warc.gz"
        offset = 0
        index_lines = []
        for page, record in records:
            index_lines.append(
                warc.build_index_line(
                    page, captured_at, archive_name, offset, len(record)
                )
            )
            offset += len(record)
        yield f"archive/{archive_name}", b"".join(record for _, record in records)
        yield f"indexes/data-{file_number:05}.cdxj", "".join(
            sorted(index_lines)
        ).encode()


def _write_package(stream: pa.NativeFile, members: Iterable[tuple[str, bytes]]) -> None:
    resources = []
    with zipfile.ZipFile(stream, "w") as package:
        for path, content in members:
            compression = (
                zipfile.ZIP_STORED
                if path.startswith("archive/")
                else zipfile.ZIP_DEFLATED
            )
            package.writestr(zipfile.ZipInfo(path), content, compression)
            name, digest = (
                posixpath.basename(path),
                f"sha256:{hashlib.sha256(content).hexdigest()}",
            )
            resources.append(
                {"name": name, "path": path, "hash": digest, "bytes": len(content)}
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(descriptor))


def write_packages(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> None:
    """Archive ``(page_id, url, html)`` rows in a new folder, one record per row, dated in UTC.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the others as revisits. Null ids sort lowest, ties are broken by
    URL, and exact duplicates of the response row are also written as responses. Null HTML becomes
    an empty payload. The manifest is written last and lists only packages from successful tasks.
    """
    if any(folder.names()):
        raise FileExistsError(f"{folder.path} is not empty")
    package_folder = SerializableFolder.created(folder)

    def write_partition(batches: Batches) -> Iterator[list]:
        members = _build_package_members(
            _iter_rows(batches), captured_at, archive_bytes
        )
        if first_member := next(members, None):
            filename = f"{uuid.uuid4().hex}.wacz"
            with package_folder.open_new(filename) as stream:
                _write_package(stream, chain([first_member], members))
            yield [[filename]]

    payload = text_or_empty("html").cast("binary")
    page_key = F.struct("page_id", "url")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    digest_groups = hashed_pages.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.max(page_key).alias("original"), F.count("*").alias("copies")
    )
    with CheckpointManager(pages.sparkSession) as checkpoints:
        # Checkpoint the duplicate digests so Spark knows their size and broadcasts them if small.
        hashed_pages = hashed_pages.join(
            checkpoints.save(digest_groups.filter(F.col("copies") > 1)),
            "digest",
            "left",
        )
        original = F.when(F.col("original") != page_key, F.col("original")).alias(
            "original"
        )
        records = hashed_pages.select("page_id", "url", "payload", original)
        write_table(
            map_batches(records, write_partition, "package string"), folder / _MANIFEST
        )


def list_packages(folder: Folder) -> DataFrame:
    """List the ``package`` names in a folder's manifest, or its ZIP files if it has no manifest."""
    if (folder / _MANIFEST).exists():
        return folder.spark.read.schema("package string").parquet(
            (folder / _MANIFEST).path
        )
    files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.{wacz,zip}"
    )
    return files.select(F.substring_index("path", "/", -1).alias("package"))


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_indexed_ranges(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    """Yield the URL, byte offset within the package and length of each indexed record."""
    members = list(read_directory(file))
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ValueError("the package has no index")
    archive_ranges = {
        posixpath.basename(member.name): (member.data_offset(file), member.size)
        for member in members
        if member.name.endswith((".warc", ".warc.gz")) and member.method == STORED
    }
    for index in indexes:
        chunks = index.chunks(file)
        for line in _iter_lines(
            inflate(chunks, GZIP) if index.name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!"):
                url, archive_name, offset, length = warc.parse_index_line(line)
                archive_start, archive_size = archive_ranges.get(
                    posixpath.basename(archive_name), (0, -1)
                )
                if not 0 <= offset <= offset + length <= archive_size:
                    raise ValueError(
                        f"{archive_name} is absent, compressed, or shorter than indexed"
                    )
                yield url, archive_start + offset, length


def locate_records(folder: Folder) -> DataFrame:
    """Return ``(package, url, offset, length)`` for each indexed record without reading it.

    The job fails if a package is corrupt, has no index or applies ZIP compression to its WARC files.
    """
    package_folder = SerializableFolder.of(folder)

    def read_indexes(batches: Batches) -> Iterator[list]:
        for row in _iter_rows(batches):
            with package_folder.open(row["package"]) as file:
                try:
                    for locations in chunk_by_size(
                        _read_indexed_ranges(file), lambda _: 1, 10_000
                    ):
                        yield [
                            [row["package"]] * len(locations),
                            *zip(*locations, strict=True),
                        ]
                except ValueError as error:
                    raise ValueError(f"{row['package']}: {error}") from error

    packages = list_packages(folder).repartition(estimate_task_count(folder.spark))
    return map_batches(
        packages,
        read_indexes,
        "package string, url string, offset bigint, length bigint",
    )


def read_records(folder: Folder, locations: DataFrame | None = None) -> DataFrame:
    """Read WARC records into a DataFrame with schema ``warc.RECORD_SCHEMA``.

    ``locations`` holds rows from ``locate_records`` and defaults to all of them. Records that
    start within the same few megabytes of a package are fetched in one range read.
    """
    package_folder = SerializableFolder.of(folder)

    def read_partition(batches: Batches) -> Iterator[list]:
        for (package, _), rows in groupby(
            _iter_rows(batches), lambda r: (r["package"], r["range"])
        ):
            spans = [(row["offset"], row["offset"] + row["length"]) for row in rows]
            range_start, range_stop = min(start for start, _ in spans), max(
                stop for _, stop in spans
            )
            with package_folder.open(package) as file:
                data = file.read_at(range_stop - range_start, range_start)
            records = (
                warc.parse_record(data[start - range_start : stop - range_start])
                for start, stop in spans
            )
            for chunk in chunk_by_size(
                records, lambda record: len(record[-1] or b""), _RANGE_BYTES
            ):
                yield list(zip(*chunk, strict=True))

    locations = locate_records(folder) if locations is None else locations
    range_index = F.floor(F.col("offset") / _RANGE_BYTES).alias("range")
    read_requests = locations.select("package", "offset", "length", range_index)
    partitioned = read_requests.repartition(
        estimate_task_count(folder.spark), "package", "range"
    )
    return map_batches(
        partitioned.sortWithinPartitions("package", "range"),
        read_partition,
        warc.RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the full payload size, digest and ``refers_to`` for each response and revisit.

    ``refers_to`` is the page id of a revisit's original response. If that response is missing from
    ``records``, both ``refers_to`` and ``payload_bytes`` are null.
    """
    is_revisit = F.col("record_type") == "revisit"
    captures = keep(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            "page_id",
            "payload_digest",
            "record_type",
            F.when(is_revisit, F.col("original_id"))
            .otherwise(F.col("record_id"))
            .alias("holder"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
        )
    )
    responses = captures.filter(~is_revisit).groupBy("holder")
    responses = responses.agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("response"),
    )
    resolved = null_safe_join(captures.drop("payload_bytes"), responses, ["holder"])
    refers_to = F.when(is_revisit, F.col("response")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
