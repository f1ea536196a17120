"""Individual cleaning steps and the full cleaning pipeline for raw intraday quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.text import trim_text
from fxlake.operators import cleaning
from fxlake.plans.validate import clean_with_quarantine
from fxlake.sources.datasets import read_table
from fxlake.workspace import create_scratch_folder

_REJECTION_REASONS_CTE = """
fates AS (
    SELECT *,
           CASE WHEN rate IS NULL OR trim(rate, ' ') IN ('', 'na') THEN 'missing'
                WHEN row_number() OVER (
                    PARTITION BY run_date, source, received_at, date, base, currency, rate) > 1
                    THEN 'duplicate'
                WHEN TRY_CAST(rate AS DOUBLE) IS NULL THEN 'not_a_number'
                WHEN TRY_CAST(rate AS DOUBLE) <= 0 THEN 'not_positive' END AS reason
    FROM raw_quotes)"""


def trim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw quote's rate the same way the missing-value check does."""
    return read_table(spark, data_dir, "raw_quotes").withColumn(
        "rate", trim_text(F.col("rate"))
    )


TRIMMED_RATES_SQL = "SELECT * REPLACE (trim(rate, ' ') AS rate) FROM raw_quotes"


def drop_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw quotes whose rate is null, blank or ``na``."""
    return cleaning.drop_missing_rates(read_table(spark, data_dir, "raw_quotes"))


PRESENT_RATES_SQL = "SELECT * FROM raw_quotes WHERE trim(rate, ' ') NOT IN ('', 'na')"


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw quotes."""
    return cleaning.deduplicate_quotes(read_table(spark, data_dir, "raw_quotes"))


DISTINCT_QUOTES_SQL = "SELECT DISTINCT * FROM raw_quotes"


def parse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw quote's rate as a double; unparseable values become null."""
    return cleaning.parse_rate(read_table(spark, data_dir, "raw_quotes"))


NUMERIC_RATES_SQL = (
    "SELECT * REPLACE (TRY_CAST(rate AS DOUBLE) AS rate) FROM raw_quotes"
)


def positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rates and keep only quotes with a positive rate."""
    return cleaning.filter_positive_rates(parse_rate(spark, data_dir))


POSITIVE_RATES_SQL = f"SELECT * FROM ({NUMERIC_RATES_SQL}) WHERE rate > 0"


def parse_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw quote's date as a timestamp; unparseable values become null."""
    return cleaning.parse_quote_time(read_table(spark, data_dir, "raw_quotes"))


QUOTE_TIMES_SQL = (
    "SELECT * REPLACE (TRY_CAST(date AS TIMESTAMPTZ) AS date) FROM raw_quotes"
)


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse the raw quotes, dropping missing or non-positive rates."""
    return cleaning.clean_quotes(read_table(spark, data_dir, "raw_quotes"))


CLEAN_QUOTES_SQL = """
SELECT * REPLACE (TRY_CAST(date AS TIMESTAMPTZ) AS date, TRY_CAST(rate AS DOUBLE) AS rate)
FROM (SELECT DISTINCT * FROM raw_quotes) q
WHERE TRY_CAST(q.rate AS DOUBLE) > 0"""


def quarantine_rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean quotes, quarantine the rest, and return the quarantined rows."""
    quotes = read_table(spark, data_dir, "raw_quotes")
    _, quarantine = clean_with_quarantine(
        quotes, create_scratch_folder(spark, "cleaning")
    )
    return quarantine.read()


REJECTED_QUOTES_SQL = (
    f"WITH {_REJECTION_REASONS_CTE} SELECT * FROM fates WHERE reason IS NOT NULL"
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes removed by each cleaning rule, per run and feed."""
    return cleaning.compute_cleaning_funnel(read_table(spark, data_dir, "raw_quotes"))


CLEANING_FUNNEL_SQL = f"""
WITH {_REJECTION_REASONS_CTE}
SELECT run_date, source, count(*) AS received,
       count(*) FILTER (reason = 'missing') AS missing,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (reason = 'not_a_number') AS not_a_number,
       count(*) FILTER (reason = 'not_positive') AS not_positive,
       count(*) FILTER (reason IS NULL) AS kept,
       count(*) FILTER (reason IS NULL AND TRY_CAST(date AS TIMESTAMPTZ) IS NULL) AS kept_undated,
       count(*) FILTER (reason IS NULL AND NOT isfinite(TRY_CAST(rate AS DOUBLE)))
           AS kept_non_finite
FROM fates GROUP BY ALL"""
