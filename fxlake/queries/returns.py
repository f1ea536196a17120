"""Queries for exchange rate return statistics and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxlake.analytics import returns
from fxlake.models import anomalies, blocs, factors, forecast
from fxlake.operators import series
from fxlake.queries import sql
from fxlake.sources.datasets import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's log return between consecutive quote dates."""
    return series.compute_daily_returns(read_table(spark, data_dir, "stored_rates"))


DAILY_RETURNS_SQL = f"WITH {sql.RETURNS_CTE} SELECT * FROM returns"


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return returns.find_top_movers(read_table(spark, data_dir, "stored_rates"))


TOP_MOVERS_SQL = f"""
WITH {sql.RETURNS_CTE}
SELECT date, CASE WHEN ratio > 1 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY date, ratio > 1
                           ORDER BY ratio * sign(1 - ratio), base, currency))::INT AS place,
       base, currency, ratio
FROM (SELECT *, rate / previous_rate AS ratio FROM returns)
WHERE ratio <> 1 QUALIFY place <= 10"""


def rolling_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's 30-day moving average, range and volatility."""
    return returns.compute_rolling_stats(read_table(spark, data_dir, "stored_rates"))


ROLLING_STATS_SQL = f"""
WITH {sql.RETURNS_CTE}
SELECT d.date, base, currency, count(*) AS days, avg(r.rate) AS average_rate,
       min(r.rate) AS low, max(r.rate) AS high, stddev_samp(log_return) AS volatility
FROM daily d JOIN returns r USING (base, currency)
WHERE r.date BETWEEN d.date - 29 AND d.date
GROUP BY ALL"""


def rate_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown and its recovery date."""
    return returns.compute_max_drawdowns(read_table(spark, data_dir, "stored_rates"))


DRAWDOWNS_SQL = f"""
WITH {sql.DAILY_RATES_CTE},
worst AS (
    SELECT base, currency, p.date AS peak_date, t.date AS trough_date, p.rate AS peak,
           1 - t.rate / p.rate AS fall
    FROM daily p JOIN daily t USING (base, currency)
    WHERE p.date < t.date AND t.rate < p.rate
    QUALIFY row_number() OVER (
        PARTITION BY base, currency ORDER BY t.rate / p.rate, t.date, p.date DESC) = 1)
SELECT base, currency, peak_date, trough_date, fall,
       min(date) FILTER (date > trough_date AND rate >= peak) AS recovered_date
FROM worst JOIN daily USING (base, currency) GROUP BY ALL"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations between national currencies for each base."""
    rates_df = read_table(spark, data_dir, "stored_rates")
    return returns.compute_return_correlations(
        rates_df, read_table(spark, data_dir, "currencies")
    )


RETURN_CORRELATIONS_SQL = f"""
WITH {sql.RETURNS_CTE},
listed AS (SELECT * FROM returns WHERE currency IN (SELECT code FROM currencies))
SELECT base, a.currency AS currency_a, b.currency AS currency_b, count(*) AS matches,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM listed a JOIN listed b USING (base, date, previous_date)
WHERE a.currency < b.currency
GROUP BY ALL HAVING matches >= 20"""


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exponentially weighted moving average (EWMA) and volatility."""
    return returns.compute_smoothed_rates(read_table(spark, data_dir, "stored_rates"))


SMOOTHED_RATES_SQL = f"""
WITH {sql.RETURNS_CTE},
histories AS (
    SELECT date, base, currency, list(rate) OVER so_far AS rates,
           (list(log_return * log_return) OVER so_far)[2:] AS squares
    FROM returns
    WINDOW so_far AS (PARTITION BY base, currency ORDER BY date))
SELECT date, base, currency,
       list_reduce(rates, lambda old, new: 0.94 * old + 0.06 * new) AS smoothed_rate,
       sqrt(list_reduce(nullif(squares, []), lambda old, new: 0.94 * old + 0.06 * new))
           AS volatility
FROM histories"""


def fit_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend for each pair to distinguish steady depreciation from noise."""
    return returns.rate_trends(read_table(spark, data_dir, "stored_rates"))


RATE_TRENDS_SQL = f"""
WITH {sql.DAILY_RATES_CTE}
SELECT base, currency, count(*) AS days,
       CASE WHEN min(rate) = max(rate) THEN 0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN min(rate) = max(rate) THEN max(rate)
            ELSE exp(regr_intercept(y, x)) END AS trend_rate,
       CASE WHEN min(rate) < max(rate) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT *, ln(rate) AS y, date - max(date) OVER (PARTITION BY base, currency) AS x FROM daily)
GROUP BY base, currency HAVING days >= 10"""


def forecast_rates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Backtest a next-rate forecast: train on dates before ``cutoff`` and predict the rest."""
    return forecast.backtest(read_table(spark, data_dir, "stored_rates"), cutoff)


def cluster_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs with similar rate movements into eight clusters."""
    return blocs.cluster_pairs(read_table(spark, data_dir, "stored_rates"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most variance in daily returns."""
    return factors.compute_return_factors(read_table(spark, data_dir, "stored_rates"))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid intraday quote for anomalies against its feed and pair baselines."""
    quotes_df = read_table(spark, data_dir, "raw_quotes")
    return anomalies.score_quotes(
        quotes_df, read_table(spark, data_dir, "stored_rates")
    )
