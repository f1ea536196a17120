"""Time series of warehouse rates for each currency pair.

:func:`compute_daily_rates` deduplicates to at most one rate per pair and date. Window partitions
by pair are therefore bounded by the number of dates, which prevents skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxlake.schemas import DAILY_KEY, PAIR_KEY


def filter_usable_rates(stored: DataFrame) -> DataFrame:
    """Keep rows with a date, both currency codes and a finite positive rate, cast to double."""
    usable = stored.filter((F.col("rate") > 0) & (F.col("rate") < float("inf")))
    for name in DAILY_KEY:
        usable = usable.filter(F.col(name).isNotNull())
    return usable.select(*DAILY_KEY, F.col("rate").cast("double"))


def compute_daily_rates(stored: DataFrame) -> DataFrame:
    """Return the maximum usable rate for each date and pair."""
    return (
        filter_usable_rates(stored).groupBy(*DAILY_KEY).agg(F.max("rate").alias("rate"))
    )


def pair_history_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return Window.partitionBy(*PAIR_KEY).orderBy("date")


def compute_daily_returns(stored: DataFrame) -> DataFrame:
    """Return daily rates with each pair's previous available date and rate, and the log return."""
    lagged = compute_daily_rates(stored).withColumns(
        {
            f"previous_{name}": F.lag(name).over(pair_history_window())
            for name in ("date", "rate")
        }
    )
    return lagged.withColumn(
        "log_return", F.log(F.col("rate") / F.col("previous_rate"))
    )
