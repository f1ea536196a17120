"""Queries that write, publish and read CSV and JSON quote files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.plans import publish
from fxlake.queries import sql
from fxlake.sources.csv_files import parse_quote_lines, read_zone_lines
from fxlake.sources.datasets import read_table
from fxlake.sources.documents import write_documents
from fxlake.sources.folders import Folder
from fxlake.sources.lake import Lake, read_run_dates
from fxlake.workspace import create_scratch_folder


def write_validated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch quotes to the validated zone and read them back."""
    zone = Lake(create_scratch_folder(spark, "validated")).validated
    zone.replace(read_table(spark, data_dir, "batch_quotes"))
    return zone.read()


VALIDATED_CSV_SQL = """
SELECT * REPLACE (nullif(base, '') AS base, nullif(currency, '') AS currency) FROM batch_quotes"""


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one CSV file per run date and return a manifest of the files."""
    folder = create_scratch_folder(spark, "published")
    publish.publish_daily_csv(read_table(spark, data_dir, "batch_quotes"), folder)
    return publish.build_daily_csv_manifest(folder)


DAILY_CSV_MANIFEST_SQL = """
SELECT run_date, 'rates_' || run_date || '.csv' AS file_name, 1::BIGINT AS files,
       count(*) AS quotes, count(*) - count(date) AS undated,
       min(date) AS first_quote, max(date) AS last_quote
FROM batch_quotes GROUP BY run_date"""


def scan_run_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 14),
    end_date: date = date(2024, 3, 20),
) -> DataFrame:
    """Write the batch quotes partitioned by run date and read back an inclusive date range."""
    zone = Lake(create_scratch_folder(spark, "runs")).batches
    zone.replace(read_table(spark, data_dir, "batch_quotes"))
    return read_run_dates(zone, start_date, end_date)


RUN_DATE_RANGE_SQL = (
    "SELECT * FROM batch_quotes WHERE run_date BETWEEN '2024-03-14' AND '2024-03-20'"
)


def write_rate_files(spark: SparkSession, data_dir: str) -> Folder:
    """Write the dataset's CSV files to a new folder, partitioned by run date, and return it."""
    files = read_table(spark, data_dir, "rate_files")
    folder = create_scratch_folder(spark, "rate-files")
    write_documents(files.withColumnRenamed("file_name", "name"), folder)
    return folder


def scan_validated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the CSV files, preserving malformed lines as raw text."""
    return parse_quote_lines(read_zone_lines(write_rate_files(spark, data_dir))).drop(
        "file"
    )


CSV_LINES_SQL = f"WITH {sql.CSV_LINES_CTE} SELECT * FROM csv_lines"


def rebuild_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse as one JSON document per date and base, and read them back."""
    folder = create_scratch_folder(spark, "snapshots")
    publish.publish_snapshots(read_table(spark, data_dir, "stored_rates"), folder)
    return publish.read_published_snapshots(folder).select(
        F.col("date").cast("date"),
        "base",
        F.size("rates").cast("bigint").alias("entries"),
        F.array_join(F.map_keys("rates"), "|").alias("codes"),
        "body",
    )
