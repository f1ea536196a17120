"""Convert payments and balances to their account's base currency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.as_of import (
    join_as_of_date,
    join_as_of_timestamp,
    get_values_as_of_days,
)
from fxlake.operators.cleaning import filter_valid_quotes
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.series import compute_daily_rates, filter_usable_rates
from fxlake.schemas import DAILY_KEY, PAIR_KEY
from fxlake.workspace import materialize

_HOLDING_KEY = ("account_id", *PAIR_KEY)


def with_booking_day(payments: DataFrame) -> DataFrame:
    return payments.withColumn("date", F.to_date("booked_at"))


def _with_base_amount(payments: DataFrame, rate_time_col: str) -> DataFrame:
    """Add ``base_amount``. Base-currency payments get a rate of 1 and a null ``rate_time_col``."""
    is_base_currency = F.col("currency").eqNullSafe(F.col("base"))
    with_rates = payments.withColumns(
        {
            "rate": F.when(is_base_currency, 1.0).otherwise(F.col("rate")),
            rate_time_col: F.when(~is_base_currency, F.col(rate_time_col)),
        }
    )
    return with_rates.withColumn("base_amount", F.col("amount") / F.col("rate"))


def join_daily_rates(payments: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Add the daily ``rate`` as of the booking date, its ``rate_date`` and the ``base_amount``."""
    history = daily_rates.withColumn("rate_date", F.col("date"))
    return _with_base_amount(
        join_as_of_date(with_booking_day(payments), history, PAIR_KEY), "rate_date"
    )


def convert_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Deduplicate payments and convert them at the daily rate as of the booking date."""
    converted = join_daily_rates(
        payments.drop("account_id").distinct(), compute_daily_rates(rates)
    )
    return converted.select("payment_id", "rate_date", "rate", "base_amount")


def find_unpriced_pairs(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Find pairs with payments booked before any rate was available, as backfill candidates."""
    first_rate_dates = (
        filter_usable_rates(rates)
        .groupBy(*PAIR_KEY)
        .agg(F.min("date").alias("first_rate_date"))
    )
    foreign_payments = with_booking_day(payments).filter(
        F.col("currency") != F.col("base")
    )
    booked = foreign_payments.select("payment_id", "date", *PAIR_KEY).dropna()
    is_unpriced = F.col("first_rate_date").isNull() | (
        F.col("date") < F.col("first_rate_date")
    )
    unpriced = (
        null_safe_join(booked, first_rate_dates, PAIR_KEY)
        .filter(is_unpriced)
        .distinct()
    )
    return unpriced.groupBy(*PAIR_KEY, "first_rate_date").agg(
        F.count("*").alias("payments"),
        F.min("date").alias("first_booked"),
        F.max("date").alias("last_booked"),
    )


def compute_reserve_legs(rates: DataFrame, reserve_currency: str) -> DataFrame:
    """Compute the daily rate of each ``code`` in units per unit of the reserve currency.

    Uses the direct quote if there is one, and otherwise the reciprocal of the inverse quote.
    """
    is_direct = F.col("base") == reserve_currency
    is_inverse = F.col("currency") == reserve_currency
    code = F.when(is_direct, F.col("currency")).otherwise(F.col("base"))
    direct_rate, inverse_rate = (
        F.max(F.when(cond, F.col("rate"))) for cond in (is_direct, is_inverse)
    )
    leg = F.coalesce(direct_rate, 1 / inverse_rate)
    quotes = filter_usable_rates(rates).filter(
        (is_direct | is_inverse) & ~(is_direct & is_inverse)
    )
    return quotes.groupBy("date", code.alias("code")).agg(leg.alias("leg"))


def convert_through_reserve(
    payments: DataFrame, rates: DataFrame, reserve_currency: str
) -> DataFrame:
    """Deduplicate payments and convert them at the cross rate through the reserve currency.

    Each leg uses its latest rate on or before the booking date.
    """
    enriched = with_booking_day(payments.drop("account_id").distinct())
    lookup_keys = with_booking_day(payments).select(
        "date", F.explode(F.array(*PAIR_KEY)).alias("code")
    )
    legs = get_values_as_of_days(
        lookup_keys, compute_reserve_legs(rates, reserve_currency), ["code"]
    )
    for side in PAIR_KEY:
        leg = F.when(F.col(side) == reserve_currency, 1.0).otherwise(F.col("leg"))
        enriched = null_safe_join(
            enriched, legs.withColumnRenamed("code", side), [side, "date"]
        )
        enriched = enriched.withColumn(f"{side}_leg", leg).drop("leg")
    amount = F.col("amount").cast("double")
    converted_amount = amount * F.col("base_leg") / F.col("currency_leg")
    base_amount = F.when(F.col("currency") == F.col("base"), amount).otherwise(
        converted_amount
    )
    return enriched.select(
        "payment_id", "base_leg", "currency_leg", base_amount.alias("base_amount")
    )


def convert_intraday(
    payments: DataFrame, quotes: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Deduplicate payments and convert them at the latest valid quote as of the booking time.

    Quotes older than ``max_age`` at booking are ignored. Ties on quote timestamp are broken by
    latest arrival, then by highest rate.
    """
    history = filter_valid_quotes(quotes).select(
        *PAIR_KEY,
        F.col("quoted_at").alias("booked_at"),
        "received_at",
        "rate",
        "quoted_at",
    )
    matched = join_as_of_timestamp(
        payments.drop("account_id").distinct(), history, PAIR_KEY, "booked_at"
    )
    is_fresh = F.col("quoted_at") >= F.col("booked_at") - F.lit(max_age)
    matched = matched.withColumns(
        {c: F.when(is_fresh, F.col(c)) for c in ("quoted_at", "rate")}
    )
    return _with_base_amount(matched, "quoted_at").select(
        "payment_id", "quoted_at", "rate", "base_amount"
    )


def _filter_foreign_payments(payments: DataFrame) -> DataFrame:
    """Return foreign-currency payments with a non-null booking time and amount."""
    return payments.dropna(subset=["booked_at", "amount"]).filter(
        F.col("currency") != F.col("base")
    )


def compute_month_end_balances(payments: DataFrame) -> DataFrame:
    """Compute each foreign-currency holding's exact month-end balances since its first payment."""
    foreign_payments = _filter_foreign_payments(payments).withColumn(
        "month", F.trunc("booked_at", "month")
    )
    flows = (
        foreign_payments.distinct()
        .groupBy(*_HOLDING_KEY, "month")
        .agg(F.sum("amount").alias("flow"))
    )
    holding_window = Window.partitionBy(*_HOLDING_KEY).orderBy("month")
    changes = flows.select(
        "*",
        F.sum("flow").over(holding_window).alias("balance"),
        F.add_months(F.lead("month").over(holding_window), -1).alias("until"),
    )
    changes = changes.withColumn(
        "until", F.coalesce("until", foreign_payments.agg(F.max("month")).scalar())
    )
    exploded_months = F.explode(
        F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    )
    balances = changes.select(*_HOLDING_KEY, exploded_months.alias("month"), "balance")
    return balances.select(
        *_HOLDING_KEY, F.last_day("month").alias("month_end"), "balance"
    )


def revalue_balances(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalue month-end balances at the latest daily rate on or before the month end."""
    balances = compute_month_end_balances(payments).withColumnRenamed(
        "month_end", "date"
    )
    with_rates = join_as_of_date(
        balances, compute_daily_rates(rates), PAIR_KEY
    ).withColumnRenamed("date", "month_end")
    return with_rates.withColumn("base_value", F.col("balance") / F.col("rate"))


def compute_exchange_gains(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Split each holding's monthly change in book value into payments and exchange gain.

    A missing rate makes all dependent values null, except that a zero amount is always valued at 0.
    The gain is the sum of each amount's individual change in value, so a constant rate gives
    exactly 0 and large balances leave no residual rounding error.
    """
    amount = F.col("amount")
    is_closing = F.col("closes")
    by_day = with_booking_day(_filter_foreign_payments(payments).distinct()).groupBy(
        *_HOLDING_KEY, "date"
    )
    daily_flows = by_day.agg(
        F.sum(amount).alias("amount"), F.bool_or(amount != 0).alias("needs_rate")
    )
    balances = compute_month_end_balances(payments).select(
        "*", F.col("balance") != 0, F.lit(True)
    )
    amounts = materialize(
        daily_flows.withColumn("closes", F.lit(False)).union(balances)
    )

    def sum_or_null(value: Column, condition: Column) -> Column:
        all_non_null = F.bool_and(~condition | value.isNotNull())
        return F.when(all_non_null, F.sum(F.when(condition, value).otherwise(0.0)))

    def convert_to_base(rate: Column) -> Column:
        return F.when(F.col("needs_rate"), amount / rate).otherwise(0.0)

    # Revalue each amount at the next closing rate. For a closing balance, that is next month's.
    descending_window = Window.partitionBy(*_HOLDING_KEY).orderBy(
        F.desc("date"), F.desc("closes")
    )
    closing_rate = F.last(F.when(is_closing, F.col("rate")), ignorenulls=True)
    next_closing_rate = closing_rate.over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    valued = join_as_of_date(amounts, compute_daily_rates(rates), PAIR_KEY).withColumn(
        "value", convert_to_base(F.col("rate"))
    )
    valued = valued.withColumn(
        "gain", convert_to_base(next_closing_rate) - F.col("value")
    )
    monthly_totals = valued.groupBy(
        *_HOLDING_KEY, F.last_day("date").alias("month_end")
    ).agg(
        *(
            sum_or_null(F.col(name), ~is_closing).alias(f"payments_{name}")
            for name in ("value", "gain")
        ),
        *(
            sum_or_null(F.col(name), is_closing).alias(f"closing_{name}")
            for name in ("value", "gain")
        ),
    )
    holding_window = Window.partitionBy(*_HOLDING_KEY).orderBy("month_end")
    opening_value, opening_gain = (
        F.lag(f"closing_{name}", 1, 0.0).over(holding_window)
        for name in ("value", "gain")
    )
    return monthly_totals.select(
        *_HOLDING_KEY,
        "month_end",
        opening_value.alias("opening_value"),
        "payments_value",
        (opening_gain + F.col("payments_gain")).alias("exchange_gain"),
        "closing_value",
    )


def restate_payments(
    payments: DataFrame, old_rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Return payments whose rate changed between two warehouse versions, with an ``adjustment``.

    Rates are compared per pair and booking date, so only affected payments are processed further.
    """

    def convert_to_base(rate_col: str) -> Column:
        return F.coalesce(F.col("amount") / F.col(rate_col), F.lit(0.0))

    foreign_payments = with_booking_day(_filter_foreign_payments(payments))
    lookup_keys = materialize(foreign_payments.select(*DAILY_KEY).distinct())
    before, after = (
        get_values_as_of_days(
            lookup_keys, compute_daily_rates(rates), PAIR_KEY
        ).withColumnRenamed("rate", name)
        for rates, name in ((old_rates, "old_rate"), (new_rates, "new_rate"))
    )
    changed_rates = before.join(after, list(DAILY_KEY)).filter(
        "old_rate IS DISTINCT FROM new_rate"
    )
    adjustment = (convert_to_base("new_rate") - convert_to_base("old_rate")).alias(
        "adjustment"
    )
    affected = null_safe_join(
        foreign_payments, changed_rates, DAILY_KEY, "inner"
    ).distinct()
    return affected.select(
        "payment_id", "account_id", "base", "old_rate", "new_rate", adjustment
    )
