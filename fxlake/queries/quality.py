"""Data quality checks for the stored rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.analytics import quality
from fxlake.queries import sql
from fxlake.sources.datasets import read_table


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of weekdays on which a pair has no valid rate, as candidates for backfill."""
    return quality.find_coverage_gaps(read_table(spark, data_dir, "stored_rates"))


COVERAGE_GAPS_SQL = f"""
WITH {sql.RETURNS_CTE}
SELECT base, currency, previous_date AS last_before, date AS first_after,
       count(*)::INT AS missing_weekdays
FROM (SELECT *, unnest(range(1, date - previous_date))::INT AS later FROM returns)
WHERE isodow(previous_date + later) <= 5
GROUP BY ALL"""


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily rate outliers against a rolling median, such as misplaced decimal points."""
    return quality.detect_rate_spikes(read_table(spark, data_dir, "stored_rates"))


RATE_SPIKES_SQL = f"""
WITH {sql.DAILY_RATES_CTE}
SELECT *,
       median(rate) OVER (PARTITION BY base, currency ORDER BY date
                          ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS typical,
       rate / typical AS ratio
FROM daily QUALIFY ratio NOT BETWEEN 0.8 AND 1.25"""


def frozen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale rates: periods in which a pair's rate did not change."""
    return quality.detect_stale_rates(read_table(spark, data_dir, "stored_rates"))


FROZEN_RATES_SQL = f"""
WITH {sql.DAILY_RATES_CTE},
numbered AS (
    SELECT *, max(date) OVER (PARTITION BY base, currency) AS newest,
           row_number() OVER (PARTITION BY base, currency ORDER BY date)
           - row_number() OVER (PARTITION BY base, currency, rate ORDER BY date) AS stretch
    FROM daily WHERE base <> currency)
SELECT base, currency, min(date) AS first_date, max(date) AS last_date, count(*) AS days, rate,
       max(date) = newest AS ongoing
FROM numbered GROUP BY base, currency, rate, stretch, newest HAVING days >= 5"""


def inverse_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose direct and inverse rates are inconsistent on the same date."""
    return quality.find_inverse_mismatches(read_table(spark, data_dir, "stored_rates"))


INVERSE_MISMATCHES_SQL = f"""
WITH {sql.DAILY_RATES_CTE}
SELECT a.*, b.rate AS inverse_rate, a.rate * b.rate AS round_trip
FROM daily a JOIN daily b ON b.date = a.date AND b.base = a.currency AND b.currency = a.base
WHERE a.base < a.currency AND round_trip NOT BETWEEN 0.995 AND 1.005"""


def float_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision lost by casting batch rates to the warehouse's 32-bit float, per base."""
    return quality.measure_float_precision_loss(
        read_table(spark, data_dir, "batch_quotes")
    )


FLOAT_PRECISION_LOSS_SQL = f"""
SELECT base, count(*) AS quotes, count(*) FILTER (kept <> rate) AS changed,
       count(*) FILTER (isinf(kept)) AS overflowed, count(*) FILTER (kept = 0) AS underflowed,
       max(abs(kept - rate) / rate) FILTER (isfinite(kept) AND kept > 0) AS max_relative_error
FROM (SELECT *, {sql.as_float("rate")}::DOUBLE AS kept FROM batch_quotes)
WHERE isfinite(rate) AND rate > 0
GROUP BY base"""


def currency_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse's currencies with their names, spelling counts and date ranges."""
    stored_rates = read_table(spark, data_dir, "stored_rates")
    return quality.build_currency_catalog(
        stored_rates, read_table(spark, data_dir, "currencies")
    )


CURRENCY_CATALOG_SQL = """
WITH mentions AS (
    SELECT *, translate(trim(spelling, ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM (SELECT date, base AS spelling, true AS is_base FROM stored_rates
          UNION ALL SELECT date, currency, false FROM stored_rates))
SELECT code, currency_name, count(DISTINCT spelling) AS spellings,
       count(*) FILTER (is_base) AS as_base, count(*) FILTER (NOT is_base) AS as_currency,
       min(date) AS first_date, max(date) AS last_date
FROM mentions LEFT JOIN currencies USING (code)
WHERE code <> '' GROUP BY ALL"""
