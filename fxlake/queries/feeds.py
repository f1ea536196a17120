"""Monitoring queries for the daily and intraday feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.analytics import feeds, intraday
from fxlake.operators.payloads import filter_accepted_payloads
from fxlake.queries import sql
from fxlake.sources.datasets import read_table


def infer_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's JSON fields and types over time to reveal schema drift."""
    return feeds.profile_snapshot_fields(read_table(spark, data_dir, "feed_responses"))


SNAPSHOT_FIELDS_SQL = """
WITH objects AS (
    SELECT request_id, run_date, source, unnest(['top', 'rates']) AS level,
           unnest([body::JSON, json_extract(body, '$.rates')]) AS object
    FROM feed_responses WHERE status < 400 AND json_valid(body)),
fields AS (
    SELECT run_date, source, level, e.key AS field, lower(e.type) AS kind
    FROM objects, json_each(object) e
    WHERE json_type(object) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, level, e.key ORDER BY e.id DESC) = 1)
SELECT source, level, field,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       count(*) AS responses, min(run_date) AS first_run, max(run_date) AS last_run
FROM fields GROUP BY ALL"""


def currency_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect currencies added to or removed from a feed between consecutive snapshots."""
    accepted_payloads = filter_accepted_payloads(
        read_table(spark, data_dir, "feed_responses")
    )
    return feeds.detect_currency_set_changes(accepted_payloads)


CURRENCY_SET_CHANGES_SQL = f"""
WITH {sql.PAYLOADS_CTE},
successive AS (
    SELECT source, run_date, lag(run_date) OVER runs AS previous_run_date,
           json_keys(rates) AS codes, lag(json_keys(rates)) OVER runs AS previous_codes
    FROM payloads WHERE usable
    WINDOW runs AS (PARTITION BY source ORDER BY run_date))
SELECT DISTINCT source, run_date, previous_run_date, currency,
       CASE WHEN list_contains(codes, currency) THEN 'added' ELSE 'removed' END AS change
FROM successive, unnest(codes || previous_codes) AS every(currency)
WHERE list_contains(codes, currency) <> list_contains(previous_codes, currency)"""


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed snapshot's freshness by comparing its quote date with its run date."""
    accepted_payloads = filter_accepted_payloads(
        read_table(spark, data_dir, "feed_responses")
    )
    return feeds.compute_snapshot_freshness(accepted_payloads)


SNAPSHOT_FRESHNESS_SQL = f"""
WITH {sql.PAYLOADS_CTE}
SELECT run_date, source, TRY_CAST(date AS TIMESTAMPTZ)::DATE AS quote_day,
       (run_date - quote_day)::INT AS lag_days,
       CASE WHEN quote_day IS NULL THEN 'undated'
            WHEN lag_days < 0 THEN 'ahead' WHEN lag_days = 0 THEN 'fresh'
            WHEN lag_days = isodow(run_date) - 5 THEN 'weekend' ELSE 'stale' END AS verdict
FROM payloads"""


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a feed has no landed snapshot."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return feeds.find_missing_runs(
        requests, read_table(spark, data_dir, "feed_responses")
    )


MISSING_RUNS_SQL = f"""
WITH {sql.PAYLOADS_CTE},
calendar AS (
    SELECT min(run_date) AS first, max(run_date) - min(run_date) + 1 AS length FROM fetch_requests),
due AS (
    SELECT source,
           (SELECT first FROM calendar) + unnest(range((SELECT length FROM calendar)))::INT
               AS run_date
    FROM (SELECT DISTINCT source FROM fetch_requests)),
days AS (
    SELECT source, run_date, request_id, coalesce(asked, 0) AS asked,
           count(request_id) OVER (PARTITION BY source ORDER BY run_date) AS landed_so_far
    FROM due LEFT JOIN payloads USING (source, run_date)
    LEFT JOIN (SELECT source, run_date, count(*) AS asked FROM fetch_requests GROUP BY ALL)
        USING (source, run_date))
SELECT source, min(run_date) AS first_day, max(run_date) AS last_day, count(*)::INT AS days,
       sum(asked)::BIGINT AS requests
FROM days WHERE request_id IS NULL GROUP BY source, landed_so_far"""


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes and response latency per feed."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return feeds.compute_feed_reliability(
        requests, read_table(spark, data_dir, "feed_responses")
    )


FEED_RELIABILITY_SQL = f"""
WITH {sql.RESPONSES_CTE},
calls AS (
    SELECT q.source, status, accepted, (epoch_us(fetched_at) - epoch_us(requested_at)) / 1e6 AS wait
    FROM fetch_requests q LEFT JOIN responses USING (request_id))
SELECT source, count(*) AS requests, count(*) FILTER (status IS NULL) AS timed_out,
       count(*) FILTER (status >= 400) AS http_errors, count(*) FILTER (accepted) AS accepted,
       count(*) FILTER (status < 400 AND NOT accepted) AS bad_bodies,
       list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_wait,
       list(wait ORDER BY wait)[(95 * count(wait) + 99) // 100] AS p95_wait
FROM calls GROUP BY source"""


def reseller_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily feeds that duplicate another feed's snapshots and count the matching runs."""
    return feeds.find_duplicate_feeds(
        filter_accepted_payloads(read_table(spark, data_dir, "feed_responses"))
    )


REPEATED_FEEDS_SQL = f"""
WITH {sql.PAYLOADS_CTE}, {sql.build_entries_cte("payloads")},
contents AS (
    SELECT run_date, source, date, base, list((currency, rate) ORDER BY currency) AS rates
    FROM entries GROUP BY ALL),
compared AS (
    SELECT source, min(source) OVER (PARTITION BY run_date, date, base, rates) AS same_as,
           count(*) OVER (PARTITION BY source) AS usable_runs
    FROM contents)
SELECT source, same_as, count(*) AS shared_runs, usable_runs
FROM compared WHERE same_as <> source GROUP BY ALL"""


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which one intraday feed reported different rates for the same pair."""
    return intraday.find_conflicting_quotes(read_table(spark, data_dir, "raw_quotes"))


CONFLICTING_QUOTES_SQL = f"""
WITH {sql.VALID_QUOTES_CTE}
SELECT source, quoted_at, base, currency,
       count(DISTINCT rate) AS rates, min(rate) AS low, max(rate) AS high
FROM valid GROUP BY ALL HAVING rates > 1"""


def consensus_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median closing rate and its dispersion across feeds, per date and pair."""
    return intraday.compute_consensus_rates(read_table(spark, data_dir, "raw_quotes"))


_CLOSING_RATES_CTE = f"""{sql.VALID_QUOTES_CTE},
last_quotes AS (
    SELECT quoted_at::DATE AS date, base, currency, source, rate AS close FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY source, quoted_at::DATE, base, currency
        ORDER BY quoted_at DESC, received_at DESC, rate DESC) = 1),
closes AS (
    SELECT *, median(close) OVER (PARTITION BY date, base, currency) AS middle FROM last_quotes)"""

CONSENSUS_RATES_SQL = f"""
WITH {_CLOSING_RATES_CTE}
SELECT date, base, currency, count(*) AS sources, middle AS rate,
       min(close) AS low, max(close) AS high,
       count(*) FILTER (close / middle NOT BETWEEN 0.99 AND 1.01) AS dissenters
FROM closes GROUP BY ALL"""


def feed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday feed's median ratio of closing rate to consensus rate."""
    return intraday.feed_bias(read_table(spark, data_dir, "raw_quotes"))


FEED_BIAS_SQL = f"""
WITH {_CLOSING_RATES_CTE}
SELECT source, count(*) AS closes, median(close / middle) AS usual_ratio
FROM (SELECT * FROM closes QUALIFY count(*) OVER (PARTITION BY date, base, currency) >= 3)
GROUP BY source"""


def time_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average intraday rate per date and pair."""
    return intraday.compute_time_weighted_rates(
        read_table(spark, data_dir, "raw_quotes")
    )


TIME_WEIGHTED_RATES_SQL = f"""
WITH {sql.VALID_QUOTES_CTE},
points AS (
    SELECT quoted_at::DATE AS date, base, currency, quoted_at, max(rate) AS rate
    FROM valid GROUP BY ALL),
spans AS (
    SELECT *, lead(epoch_us(quoted_at), 1, epoch_us(date + 1))
                  OVER (PARTITION BY date, base, currency ORDER BY quoted_at)
              - epoch_us(quoted_at) AS stood
    FROM points)
SELECT date, base, currency, count(*) AS quotes, min(quoted_at) AS first_quote,
       sum(rate * stood) / sum(stood) AS rate
FROM spans GROUP BY ALL"""


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pair and feed counts per run date, per week and overall."""
    return intraday.estimate_coverage(read_table(spark, data_dir, "raw_quotes"))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quote arrival delay per run date."""
    return intraday.compute_arrival_delays(read_table(spark, data_dir, "raw_quotes"))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently quoted pairs, with approximate counts."""
    return intraday.find_frequent_pairs(read_table(spark, data_dir, "raw_quotes"))
