"""Publish files for consumers outside Spark: one CSV per run date, and JSON snapshots."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators.series import compute_daily_rates
from fxlake.sources.csv_files import (
    HEADER,
    csv_zone,
    parse_multiline_quotes,
    read_lines,
)
from fxlake.sources.documents import concatenate_parts
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.workspace import create_local_df, create_scratch_folder

_DAILY_FILE_PATTERN = r"rates_(\d{4}-\d\d-\d\d)\.csv"


def daily_file_name(run_date: date) -> str:
    return f"rates_{run_date.isoformat()}.csv"


def publish_zone(zone: Folder, folder: Folder, run_dates: Collection[date]) -> None:
    """Concatenate a zone's CSV part files into one file per run date, replacing only those dates.

    Lines are copied byte for byte, so the load can still detect malformed records. A run date with
    no data gets a header-only file.
    """
    file_specs = [(daily_file_name(day), f"run_date={day}") for day in run_dates]
    files = create_local_df(folder.spark, file_specs, "name string, subfolder string")
    concatenate_parts(files, zone, folder, HEADER)


def publish_daily_csv(
    quotes: DataFrame, folder: Folder, run_dates: Collection[date] = ()
) -> None:
    """Publish one CSV file for each run date in ``quotes`` or ``run_dates``.

    Large run dates are serialized in parallel across all tasks.
    """
    with create_scratch_folder(folder.spark, "csv-parts") as scratch:
        parts = csv_zone(scratch)
        parts.append(quotes)
        publish_zone(scratch, folder, {*parts.partitions(), *run_dates})


def publish_csv_contents(files: DataFrame, folder: Folder) -> None:
    """Publish ``(run_date, content)`` CSV files as one file per run, with their lines unchanged."""
    lines = F.posexplode(F.split("content", r"\r?\n|\r\z")).alias("nth", "line")
    data_lines = files.select("run_date", lines).filter("nth > 0 AND line <> ''")
    with create_scratch_folder(folder.spark, "csv-parts") as scratch:
        parts = PartitionedTable(
            scratch, "run_date date, line string", "run_date", (), "text"
        )
        parts.append(data_lines)
        publish_zone(scratch, folder, parts.partitions_of(files))


def list_published_run_dates(folder: Folder, first: date, last: date) -> list[date]:
    """List the published run dates within an inclusive range. The folder must exist."""
    if not folder.exists():
        raise FileNotFoundError(f"nothing is published at {folder.path}")
    matches = filter(
        None, (re.fullmatch(_DAILY_FILE_PATTERN, name) for name in folder.names())
    )
    return sorted(
        day
        for match in matches
        if first <= (day := date.fromisoformat(match[1])) <= last
    )


def read_published_lines(folder: Folder, run_dates: Collection[date]) -> DataFrame:
    """Read the lines of the published files for the given run dates."""
    run_date = F.regexp_extract("_metadata.file_name", _DAILY_FILE_PATTERN, 1).cast(
        "date"
    )
    return read_lines(folder, [daily_file_name(day) for day in run_dates], run_date)


def read_daily_csv(
    folder: Folder, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read the published quotes for a range of run dates, with their ``file_name``."""
    lines = read_published_lines(folder, list_published_run_dates(folder, first, last))
    return (
        parse_multiline_quotes(lines)
        .drop("bad_line")
        .withColumnRenamed("file", "file_name")
    )


def build_daily_csv_manifest(folder: Folder) -> DataFrame:
    """Build a manifest with one row per run date by reading back the published files."""
    by_run = read_daily_csv(folder).groupBy("run_date")
    return by_run.agg(
        F.min("file_name").alias("file_name"),
        F.size(F.collect_set("file_name")).cast("bigint").alias("files"),
        F.count("*").alias("quotes"),
        F.count_if(F.col("date").isNull()).alias("undated"),
        F.min("date").alias("first_quote"),
        F.max("date").alias("last_quote"),
    )


def publish_snapshots(stored: DataFrame, folder: Folder) -> None:
    """Write the daily rates as JSON Lines in the provider's format, partitioned by day.

    There is one document per date and base, deduplicated to one entry per currency.
    """
    entries = F.sort_array(F.collect_list(F.struct("currency", "rate")))
    snapshots = compute_daily_rates(stored).groupBy("date", "base")
    documents = snapshots.agg(F.map_from_entries(entries).alias("rates"))
    schema = "day date, date string, base string, rates map<string, double>"
    table = PartitionedTable(
        folder, schema, "day", sort_by=["base"], file_format="json"
    )
    table.replace(documents.withColumn("day", F.col("date")))


def read_published_snapshots(folder: Folder) -> DataFrame:
    """Read each published document's raw ``body`` and parsed ``date``, ``base`` and ``rates``."""
    lines = PartitionedTable(
        folder, "day date, body string", "day", file_format="text"
    ).read()
    return lines.select(
        F.inline(F.array(F.from_json("body", schemas.SNAPSHOT_SCHEMA))), "body"
    )
