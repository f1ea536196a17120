"""Queries that run the streaming jobs against recorded tables.

Each query replays its input in arrival order as several micro-batches, stopping and restarting
the job between batches, and returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.queries import sql
from fxlake.queries.loads import warehouse_copy
from fxlake.sources.datasets import read_table
from fxlake.sources.lake import Lake
from fxlake.streaming.loads import DateReplacer, OverdueRequests, PayloadValidator
from fxlake.streaming.payments import PaymentTotals
from fxlake.streaming.quotes import (
    CleanQuotes,
    FeedSessions,
    HourlyBars,
    LatestQuotes,
    RateAlerts,
)
from fxlake.streaming.runner import StreamJob, split_into_batches, replay
from fxlake.workspace import create_scratch_folder

_ARRIVAL_TIME_COLUMNS = {
    "fetch_requests": "requested_at",
    "feed_responses": "fetched_at",
    "raw_quotes": "received_at",
    "batch_quotes": "run_date",
    "payments": "booked_at",
}


def _replay_stream(
    spark: SparkSession, data_dir: str, job: StreamJob, *tables: str
) -> DataFrame:
    batches_per_table = [
        split_into_batches(
            read_table(spark, data_dir, name), _ARRIVAL_TIME_COLUMNS[name]
        )
        for name in tables
    ]
    replay(job, create_scratch_folder(spark, "replay"), *batches_per_table)
    return job.read()


def stream_validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and validate responses as they arrive; a rerun replaces its feed's quotes."""
    job = PayloadValidator(Lake(create_scratch_folder(spark, "lake")))
    return _replay_stream(spark, data_dir, job, "feed_responses")


FEED_QUOTES_SQL = f"""
WITH {sql.LAST_USABLE_CTE}, {sql.build_entries_cte("last_usable")}
SELECT run_date, source, TRY_CAST(date AS TIMESTAMPTZ) AS date, base, currency,
       TRY_CAST(rate AS DOUBLE) AS rate
FROM entries e WHERE TRY_CAST(e.rate AS DOUBLE) > 0"""


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate intraday quotes as they arrive, writing each one exactly once."""
    return _replay_stream(
        spark,
        data_dir,
        CleanQuotes(create_scratch_folder(spark, "clean")),
        "raw_quotes",
    )


DEDUPLICATED_QUOTES_SQL = """
SELECT * REPLACE (TRY_CAST(date AS TIMESTAMPTZ) AS date, TRY_CAST(rate AS DOUBLE) AS rate)
FROM (SELECT DISTINCT source, date, base, currency, rate FROM raw_quotes) q
WHERE TRY_CAST(q.rate AS DOUBLE) > 0"""


def stream_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the warehouse, overwriting a date whenever a newer run has quotes for it."""
    warehouse = warehouse_copy(spark, data_dir, "stored_rates")
    job = DateReplacer(warehouse, quarantine=create_scratch_folder(spark, "quarantine"))
    return _replay_stream(spark, data_dir, job, "batch_quotes")


TABLE_AT_LATEST_RUNS_SQL = f"""
WITH dated AS (SELECT * FROM batch_quotes WHERE date IS NOT NULL),
{sql.build_batch_cte("dated")} {sql.loaded("stored_rates")}"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest valid quote for each pair."""
    return _replay_stream(
        spark,
        data_dir,
        LatestQuotes(create_scratch_folder(spark, "latest")),
        "raw_quotes",
    )


LATEST_QUOTES_SQL = f"""
WITH {sql.VALID_QUOTES_CTE}
SELECT base, currency, quoted_at, source, rate FROM valid
QUALIFY row_number() OVER (
    PARTITION BY base, currency ORDER BY quoted_at DESC, received_at DESC, source, rate DESC) = 1"""


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into hourly open, high, low and close (OHLC) bars per pair."""
    return _replay_stream(
        spark, data_dir, HourlyBars(create_scratch_folder(spark, "bars")), "raw_quotes"
    )


HOURLY_BARS_SQL = f"""
WITH {sql.VALID_QUOTES_CTE}
SELECT base, currency, date_trunc('hour', quoted_at) AS hour_start, count(*) AS quotes,
       first(rate ORDER BY quoted_at, rate) AS open_rate, max(rate) AS high, min(rate) AS low,
       last(rate ORDER BY quoted_at, rate) AS close_rate
FROM (SELECT DISTINCT source, quoted_at, base, currency, rate FROM valid)
GROUP BY ALL"""


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a feed's rate for a pair changes by more than 5% between consecutive quotes."""
    return _replay_stream(
        spark,
        data_dir,
        RateAlerts(create_scratch_folder(spark, "alerts")),
        "raw_quotes",
    )


RATE_JUMPS_SQL = f"""
WITH {sql.VALID_QUOTES_CTE}
SELECT *, lag(quoted_at) OVER series AS previous_at, lag(rate) OVER series AS previous_rate
FROM (SELECT source, base, currency, quoted_at, max(rate) AS rate FROM valid GROUP BY ALL)
WINDOW series AS (PARTITION BY source, base, currency ORDER BY quoted_at)
QUALIFY rate / previous_rate NOT BETWEEN 0.95 AND 1.05"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's quotes to expose gaps in activity."""
    return _replay_stream(
        spark,
        data_dir,
        FeedSessions(create_scratch_folder(spark, "sessions")),
        "raw_quotes",
    )


FEED_SESSIONS_SQL = """
WITH arrivals AS (
    SELECT source, received_at, count(*) AS quotes,
           received_at - lag(received_at) OVER (PARTITION BY source ORDER BY received_at) AS silence
    FROM raw_quotes GROUP BY source, received_at)
SELECT source, min(received_at) AS started_at, max(received_at) AS ended_at,
       sum(quotes)::BIGINT AS quotes
FROM (SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTES)
                    OVER (PARTITION BY source ORDER BY received_at) AS session
      FROM arrivals)
GROUP BY source, session"""


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to responses and return the requests with no response within 30 seconds."""
    job = OverdueRequests(create_scratch_folder(spark, "overdue"))
    return _replay_stream(spark, data_dir, job, "fetch_requests", "feed_responses")


OVERDUE_REQUESTS_SQL = """
SELECT request_id, q.source, requested_at,
       CASE WHEN fetched_at IS NULL THEN 'unanswered' ELSE 'late' END AS state, fetched_at
FROM fetch_requests q LEFT JOIN feed_responses USING (request_id)
WHERE fetched_at IS NULL OR fetched_at > requested_at + INTERVAL 30 SECONDS"""


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payments as they arrive and maintain daily totals per book currency."""
    job = PaymentTotals(create_scratch_folder(spark, "totals"))
    job.use_rates(read_table(spark, data_dir, "stored_rates"))
    return _replay_stream(spark, data_dir, job, "payments")


PAYMENT_TOTALS_SQL = f"""
WITH {sql.CONVERTED_PAYMENTS_CTE}
SELECT booked_at::DATE AS date, base, count(*) AS payments, count(*) - count(rate) AS unconverted,
       coalesce(sum(amount / rate) FILTER (amount > 0), 0) AS inflow,
       coalesce(sum(-amount / rate) FILTER (amount < 0), 0) AS outflow
FROM converted WHERE booked_at IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL"""
