"""Queries for exchange rate reporting and payment conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fxlake.analytics import payments, rates
from fxlake.operators.loading import replace_dates, select_winning_run_quotes
from fxlake.queries import sql
from fxlake.schemas import RESERVE_CURRENCY
from fxlake.sources.datasets import read_table

REPORT_CURRENCIES = ("ZNQ", "BDJ", "HHQ", "PNZ", "VWJ", "FDQ")


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rate for each pair, with its age in days."""
    return rates.latest_rates(read_table(spark, data_dir, "stored_rates"))


LATEST_RATES_SQL = f"""
WITH {sql.DAILY_RATES_CTE}
SELECT base, currency, date, rate, (max(date) OVER () - date)::INT AS age_days
FROM daily QUALIFY date = max(date) OVER (PARTITION BY base, currency)"""


def fill_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each pair's rate for every calendar day from its first quote to its last."""
    return rates.forward_fill_daily_rates(read_table(spark, data_dir, "stored_rates"))


FILLED_RATES_SQL = f"""
WITH {sql.DAILY_RATES_CTE},
days AS (
    SELECT base, currency, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM daily GROUP BY base, currency)
SELECT days.date, base, currency, rate, daily.date AS rate_date, daily.date < days.date AS filled
FROM days ASOF JOIN daily USING (base, currency, date)"""


def pivot_rates_wide(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = REPORT_CURRENCIES
) -> DataFrame:
    """Pivot rates to one row per date and base, with a column for each selected currency."""
    return rates.pivot_rates(read_table(spark, data_dir, "stored_rates"), currencies)


WIDE_RATES_SQL = f"""
WITH {sql.DAILY_RATES_CTE}
PIVOT (SELECT date, base, 'rate_' || lower(currency) AS name, rate
       FROM daily WHERE currency IN {REPORT_CURRENCIES})
ON name IN {tuple(f"rate_{code.lower()}" for code in REPORT_CURRENCIES)} USING max(rate)"""


def rebase_rates(
    spark: SparkSession, data_dir: str, reporting_currency: str = RESERVE_CURRENCY
) -> DataFrame:
    """Rebase every snapshot to a single reporting currency."""
    return rates.rebase_rates(
        read_table(spark, data_dir, "stored_rates"), reporting_currency
    )


REBASED_RATES_SQL = f"""
WITH {sql.DAILY_RATES_CTE},
quoted AS (
    SELECT * FROM daily WHERE base <> currency
    UNION SELECT date, base, base, 1 FROM daily)
SELECT date, base AS quoted_base, q.currency, q.rate / anchor.rate AS rate
FROM quoted q JOIN quoted anchor USING (date, base)
WHERE anchor.currency = 'ZNQ' AND q.currency <> 'ZNQ'"""


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average, opening and closing rates for accounting."""
    return rates.aggregate_monthly_rates(read_table(spark, data_dir, "stored_rates"))


MONTHLY_RATES_SQL = f"""
WITH {sql.DAILY_RATES_CTE}
SELECT date_trunc('month', date)::DATE AS month, base, currency, count(*) AS days,
       avg(rate) AS average_rate, arg_min(rate, date) AS opening_rate,
       arg_max(rate, date) AS closing_rate, min(rate) AS low, max(rate) AS high
FROM daily GROUP BY ALL"""


def convert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to its book currency at the daily rate as of its booking date."""
    rates_df = read_table(spark, data_dir, "stored_rates")
    return payments.convert_payments(read_table(spark, data_dir, "payments"), rates_df)


CONVERTED_PAYMENTS_SQL = f"""
WITH {sql.CONVERTED_PAYMENTS_CTE}
SELECT payment_id, rate_date, rate, amount / rate AS base_amount FROM converted"""


def unpriced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with payments that cannot be converted because no rate is available."""
    rates_df = read_table(spark, data_dir, "stored_rates")
    return payments.find_unpriced_pairs(
        read_table(spark, data_dir, "payments"), rates_df
    )


UNPRICED_PAIRS_SQL = f"""
WITH {sql.CONVERTED_PAYMENTS_CTE}
SELECT base, currency,
       (SELECT min(date) FROM daily d WHERE d.base = c.base AND d.currency = c.currency)
           AS first_rate_date,
       count(*) AS payments, min(booked_at)::DATE AS first_booked,
       max(booked_at)::DATE AS last_booked
FROM converted c WHERE rate IS NULL AND currency IS NOT NULL AND booked_at IS NOT NULL
GROUP BY base, currency"""


def convert_payments_cross(
    spark: SparkSession, data_dir: str, reserve_currency: str = RESERVE_CURRENCY
) -> DataFrame:
    """Convert each payment to its book currency at a cross rate via the reserve currency."""
    rates_df = read_table(spark, data_dir, "stored_rates")
    payments_df = read_table(spark, data_dir, "payments")
    return payments.convert_through_reserve(payments_df, rates_df, reserve_currency)


CROSS_CONVERTED_PAYMENTS_SQL = f"""
WITH {sql.DAILY_RATES_CTE},
legs AS (
    SELECT date, code, arg_min(leg, preference) AS leg
    FROM (SELECT date, currency AS code, rate AS leg, 1 AS preference FROM daily WHERE base = 'ZNQ'
          UNION ALL SELECT date, base, 1 / rate, 2 FROM daily WHERE currency = 'ZNQ')
    GROUP BY ALL)
SELECT payment_id,
       CASE WHEN base = 'ZNQ' THEN 1 ELSE b.leg END AS base_leg,
       CASE WHEN currency = 'ZNQ' THEN 1 ELSE c.leg END AS currency_leg,
       CASE WHEN currency = base THEN amount::DOUBLE
            ELSE amount * base_leg / currency_leg END AS base_amount
FROM (SELECT DISTINCT *, booked_at::DATE AS day FROM payments) p
ASOF LEFT JOIN legs b ON b.code = base AND p.day >= b.date
ASOF LEFT JOIN legs c ON c.code = currency AND p.day >= c.date"""


def convert_payments_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to its book currency at the intraday quote as of its booking time."""
    quotes_df = read_table(spark, data_dir, "raw_quotes")
    return payments.convert_intraday(read_table(spark, data_dir, "payments"), quotes_df)


INTRADAY_CONVERTED_PAYMENTS_SQL = f"""
WITH {sql.VALID_QUOTES_CTE},
priced AS (
    SELECT payment_id, amount, quoted_at,
           CASE WHEN p.currency = p.base THEN 1 ELSE q.rate END AS rate
    FROM payments p LEFT JOIN (SELECT * FROM valid WHERE base <> currency) q
      ON q.base = p.base AND q.currency = p.currency
     AND quoted_at BETWEEN booked_at - INTERVAL 24 HOURS AND booked_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY quoted_at DESC, received_at DESC, q.rate DESC) = 1)
SELECT payment_id, quoted_at, rate, amount / rate AS base_amount FROM priced"""


def revalue_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue every account's foreign-currency balances at each month's closing rate."""
    rates_df = read_table(spark, data_dir, "stored_rates")
    return payments.revalue_balances(read_table(spark, data_dir, "payments"), rates_df)


REVALUED_BALANCES_SQL = f"""
WITH {sql.DAILY_RATES_CTE},
used AS (
    SELECT DISTINCT *, date_trunc('month', booked_at::DATE) AS month FROM payments
    WHERE booked_at IS NOT NULL AND amount IS NOT NULL AND currency <> base),
balances AS (
    SELECT account_id, base, currency, last_day(held) AS month_end, sum(amount) AS balance
    FROM (SELECT *, unnest(generate_series(month, max(month) OVER (), INTERVAL 1 MONTH)) AS held
          FROM used)
    GROUP BY ALL)
SELECT b.*, rate, balance / rate AS base_value
FROM balances b
ASOF LEFT JOIN daily d ON d.base = b.base AND d.currency = b.currency AND month_end >= d.date"""


def exchange_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each holding's monthly change in book value into payments and exchange gain."""
    rates_df = read_table(spark, data_dir, "stored_rates")
    return payments.compute_exchange_gains(
        read_table(spark, data_dir, "payments"), rates_df
    )


EXCHANGE_GAINS_SQL = f"""
WITH {sql.CONVERTED_PAYMENTS_CTE},
months AS (
    SELECT *, if(balance = 0, 0, base_value) AS closing_value,
           lag(if(balance = 0, 0, base_value), 1, 0) OVER holding AS opening_value,
           lag(balance, 1, 0) OVER holding AS opening
    FROM ({REVALUED_BALANCES_SQL})
    WINDOW holding AS (PARTITION BY account_id, base, currency ORDER BY month_end)),
paid AS (SELECT *, last_day(booked_at::DATE) AS month_end FROM converted WHERE amount <> 0)
SELECT account_id, base, currency, month_end, opening_value,
       if(count(p.rate) = count(amount), coalesce(sum(amount / p.rate), 0), NULL) AS payments_value,
       if(opening = 0, 0, opening / m.rate - opening_value) + 0 * payments_value
           + coalesce(sum(amount / m.rate - amount / p.rate), 0) AS exchange_gain,
       closing_value
FROM months m LEFT JOIN paid p USING (account_id, base, currency, month_end)
GROUP BY account_id, base, currency, month_end, opening, opening_value, closing_value, m.rate"""


def restate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose converted amount changes after the batch quotes are loaded."""
    old_rates_df = read_table(spark, data_dir, "stored_rates")
    new_rates_df = replace_dates(
        old_rates_df,
        select_winning_run_quotes(read_table(spark, data_dir, "batch_quotes")),
    )
    return payments.restate_payments(
        read_table(spark, data_dir, "payments"), old_rates_df, new_rates_df
    )


PAYMENT_ADJUSTMENTS_SQL = f"""
WITH {sql.CONVERTED_PAYMENTS_CTE}, {sql.build_batch_cte("batch_quotes")},
new AS (
    SELECT date, base, currency, max(rate)::DOUBLE AS rate FROM ({sql.loaded("stored_rates")})
    WHERE isfinite(rate) AND rate > 0 GROUP BY ALL)
SELECT payment_id, account_id, p.base, p.rate AS old_rate, n.rate AS new_rate,
       coalesce(amount / new_rate, 0) - coalesce(amount / old_rate, 0) AS adjustment
FROM converted p
ASOF LEFT JOIN new n ON n.base = p.base AND n.currency = p.currency AND booked_at::DATE >= n.date
WHERE booked_at IS NOT NULL AND amount IS NOT NULL AND p.currency <> p.base
  AND old_rate IS DISTINCT FROM new_rate"""
