"""Reshape and aggregate the warehouse's daily rates for reporting and accounting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.text import is_usable_rate
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.loading import quote_day
from fxlake.operators.series import (
    compute_daily_rates,
    pair_history_window,
    filter_usable_rates,
)
from fxlake.schemas import DAILY_KEY, PAIR_KEY


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return each pair's latest daily rate and its age relative to the latest rate in the table."""
    usable_rates = filter_usable_rates(rates)
    max_date = usable_rates.agg(F.max("date")).scalar()
    by_pair = compute_daily_rates(rates).groupBy(*PAIR_KEY)
    return by_pair.agg(
        F.max("date").alias("date"), F.max_by("rate", "date").alias("rate")
    ).select("*", F.datediff(max_date, "date").alias("age_days"))


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each pair's rate to every calendar day between its first and last date."""
    valid_until = F.coalesce(
        F.date_sub(F.lead("date").over(pair_history_window()), 1), "date"
    )
    intervals = compute_daily_rates(rates).withColumns(
        {"rate_date": F.col("date"), "until": valid_until}
    )
    filled_rates = intervals.withColumn(
        "date", F.explode(F.sequence("rate_date", "until"))
    )
    return filled_rates.drop("until").withColumn(
        "filled", F.col("rate_date") < F.col("date")
    )


def pivot_rates(rates: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and base, with a ``rate_<code>`` column per requested currency."""
    selected_rates = filter_usable_rates(rates).filter(
        F.col("currency").isin(list(currencies))
    )
    return selected_rates.groupBy("date", "base").agg(
        *(
            F.max(F.when(F.col("currency") == code, F.col("rate"))).alias(
                f"rate_{code.lower()}"
            )
            for code in currencies
        )
    )


def rebase_rates(rates: DataFrame, reporting_currency: str) -> DataFrame:
    """Rebase snapshots to the reporting currency, dropping those that do not quote it.

    A snapshot is the set of rates for one date and base. It implicitly quotes its own base at 1.
    """
    quotes = compute_daily_rates(rates.filter(F.col("base") != F.col("currency")))
    is_reporting = F.col("currency") == reporting_currency
    reporting_quotes = quotes.filter(is_reporting).select(
        "date", "base", F.col("rate").alias("anchor")
    )
    reporting_rate = F.when(F.col("base") == reporting_currency, 1.0).otherwise(
        F.col("anchor")
    )
    # The reporting currency's row becomes the row for the snapshot's original base.
    return (
        null_safe_join(quotes, reporting_quotes, ["date", "base"])
        .filter(reporting_rate.isNotNull())
        .select(
            "date",
            F.col("base").alias("quoted_base"),
            F.when(is_reporting, F.col("base"))
            .otherwise(F.col("currency"))
            .alias("currency"),
            (F.when(is_reporting, 1.0).otherwise(F.col("rate")) / reporting_rate).alias(
                "rate"
            ),
        )
    )


def aggregate_monthly_rates(rates: DataFrame) -> DataFrame:
    """Aggregate each pair's daily rates into a monthly average, open, close, low and high."""
    by_month = compute_daily_rates(rates).groupBy(
        F.trunc("date", "month").alias("month"), *PAIR_KEY
    )
    return by_month.agg(
        F.count("*").alias("days"),
        F.avg("rate").alias("average_rate"),
        F.min_by("rate", "date").alias("opening_rate"),
        F.max_by("rate", "date").alias("closing_rate"),
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
    )


def build_revision_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each daily rate, with validity ranges based on run date."""
    usable_quotes = (
        quote_day(quotes).dropna(subset=DAILY_KEY).filter(is_usable_rate(F.col("rate")))
    )
    run_rates = usable_quotes.groupBy(*DAILY_KEY, "run_date").agg(
        F.max("rate").alias("rate")
    )
    run_window = Window.partitionBy(*DAILY_KEY).orderBy("run_date")
    is_revised = ~F.col("rate").eqNullSafe(F.lag("rate").over(run_window))
    versions = run_rates.withColumn("revised", is_revised).filter("revised")
    return versions.select(
        *DAILY_KEY,
        F.row_number().over(run_window).alias("version"),
        "rate",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(run_window).alias("valid_to"),
    )
