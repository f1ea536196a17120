"""Fetch snapshots and land them in the raw zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.dates import in_date_range
from fxlake.functions.text import safe_file_name
from fxlake.operators.payloads import (
    filter_accepted_payloads,
    get_latest_accepted_payloads,
    classify_fetch_outcome,
    get_latest_per_feed,
)
from fxlake.sources.documents import read_documents, write_documents
from fxlake.sources.folders import Folder
from fxlake.sources.providers import Provider
from fxlake.sources.tables import PartitionedTable
from fxlake.workspace import create_local_df


def build_requests(
    spark: SparkSession, run_date: date, sources: Iterable[str]
) -> DataFrame:
    """Build one request per source, with a deterministic ID that is stable across reruns."""
    requests = create_local_df(
        spark, [(run_date, name) for name in sources], "run_date date, source string"
    )
    return requests.select(F.xxhash64("run_date", "source").alias("request_id"), "*")


def fetch(requests: DataFrame, provider: Provider, staging: PartitionedTable) -> None:
    """Send each request to the provider and stage the outcomes. Failures are recorded, not raised.

    Downstream steps read the staged rows, so recomputing them never calls the provider again.
    """
    responses = provider.answer(requests).withColumn(
        "outcome", classify_fetch_outcome()
    )
    staging.replace(
        responses.withColumn("body", F.when(F.col("outcome") == "saved", F.col("body")))
    )


def land(responses: DataFrame, raw: PartitionedTable) -> None:
    """Upsert the latest accepted payload for each run date and source into the raw zone.

    A feed's existing payload is kept unless the responses contain a newer one.
    """
    land_payloads(filter_accepted_payloads(responses), raw)


def land_payloads(payloads: DataFrame, raw: PartitionedTable) -> None:
    """Like :func:`land`, for responses that are known to be accepted."""
    raw.ensure()
    raw.merge(
        payloads,
        lambda existing, incoming: get_latest_per_feed(existing.unionByName(incoming)),
    )


def land_as_files(responses: DataFrame, folder: Folder) -> None:
    """Write each feed's latest accepted payload to ``run_date=<date>/<source>.json``.

    This layout is for tools that need plain JSON documents; :func:`land` writes far fewer files.
    """
    file_name = F.concat(safe_file_name(F.col("source")), F.lit(".json"))
    payloads = get_latest_accepted_payloads(responses)
    write_documents(
        payloads.withColumns({"name": file_name, "content": F.col("body")}), folder
    )


def read_dated_files(
    folder: Folder, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read an archive of ``<source>_<YYYY-MM-DD>.json`` files as responses, ready to be landed.

    Files outside the date range are pruned by name, without being opened.
    """
    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", "*_????-??-??.json"
    )
    source, date_str = (
        F.regexp_extract("_metadata.file_name", r"(.*)_(.*)\.json", i) for i in (1, 2)
    )
    files = reader.load(folder.path).filter(
        in_date_range(date_str.try_cast("date"), first, last)
    )
    return files.select(
        F.xxhash64("path").alias("request_id"),
        date_str.try_cast("date").alias("run_date"),
        source.alias("source"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTPStatus.OK.value).alias("status"),
        F.col("content").cast("string").alias("body"),
    )


def read_payload_files(folder: Folder) -> DataFrame:
    """Read one ``(run_date, name, body)`` row per JSON file, including corrupt files."""
    return read_documents(folder).withColumnRenamed("content", "body")
