"""Data quality checks on stored rates that go beyond row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.arrays import array_median
from fxlake.functions.dates import weekdays_between
from fxlake.functions.text import canonical_code, is_usable_rate
from fxlake.operators.series import (
    compute_daily_rates,
    compute_daily_returns,
    pair_history_window,
    filter_usable_rates,
)
from fxlake.schemas import PAIR_KEY
from fxlake.session import estimate_task_count


def find_coverage_gaps(rates: DataFrame) -> DataFrame:
    """Find ranges of weekdays with no usable rate between each pair's first and last rate."""
    missing_weekdays = weekdays_between(F.col("previous_date"), F.col("date"))
    gaps = compute_daily_returns(rates).filter(missing_weekdays > 0)
    return gaps.select(
        *PAIR_KEY,
        F.col("previous_date").alias("last_before"),
        F.col("date").alias("first_after"),
        missing_weekdays.alias("missing_weekdays"),
    )


def detect_rate_spikes(
    rates: DataFrame, window_radius: int = 5, band: tuple[float, float] = (0.8, 1.25)
) -> DataFrame:
    """Find daily rates whose ratio to the centred rolling median is outside ``band``."""
    window_rates = F.collect_list("rate").over(
        pair_history_window().rowsBetween(-window_radius, window_radius)
    )
    return (
        compute_daily_rates(rates)
        .withColumn("around", window_rates)
        .withColumn("typical", array_median(F.col("around")))
        .withColumn("ratio", F.col("rate") / F.col("typical"))
        .filter(~F.col("ratio").between(*band))
        .drop("around")
    )


def detect_stale_rates(rates: DataFrame, min_days: int = 5) -> DataFrame:
    """Find streaks of at least ``min_days`` equal daily rates, indicating a stale feed or a peg.

    Most rates differ from the previous one, so grouping by streak would create nearly one group
    per row. Instead, window functions summarize each streak on its last row.
    """
    pair_window = pair_history_window()
    rate = F.col("rate")
    num_partitions = estimate_task_count(rates.sparkSession, rates.count())
    daily_rates = compute_daily_rates(rates.filter(F.col("base") != F.col("currency")))
    flagged = daily_rates.repartition(num_partitions, *PAIR_KEY).withColumns(
        {
            "nth": F.row_number().over(pair_window).cast("bigint"),
            "opens": ~rate.eqNullSafe(F.lag(rate).over(pair_window)),
            "next_rate": F.lead(rate).over(pair_window),
        }
    )
    first_date, first_row_number = (
        F.max(F.when(F.col("opens"), F.col(name))) for name in ("date", "nth")
    )
    streaks = flagged.select(
        *PAIR_KEY,
        first_date.over(pair_window).alias("first_date"),
        F.col("date").alias("last_date"),
        (F.col("nth") - first_row_number.over(pair_window) + 1).alias("days"),
        rate,
        F.col("next_rate").isNull().alias("ongoing"),
        "next_rate",
    )
    is_streak_end = ~rate.eqNullSafe(F.col("next_rate"))
    return streaks.filter(is_streak_end & (F.col("days") >= min_days)).drop("next_rate")


def get_bidirectional_rates(rates: DataFrame) -> DataFrame:
    """Return the direct and inverse daily rates per date and pair, with ``base < currency``."""
    is_direct = F.col("base") < F.col("currency")
    return (
        filter_usable_rates(rates)
        .filter(F.col("base") != F.col("currency"))
        .groupBy(
            "date",
            F.least(*PAIR_KEY).alias("base"),
            F.greatest(*PAIR_KEY).alias("currency"),
        )
        .agg(
            F.max(F.when(is_direct, F.col("rate"))).alias("rate"),
            F.max(F.when(~is_direct, F.col("rate"))).alias("inverse_rate"),
        )
    )


def find_inverse_mismatches(
    rates: DataFrame, band: tuple[float, float] = (0.995, 1.005)
) -> DataFrame:
    """Find dates and pairs where the product of direct and inverse rates is outside ``band``."""
    round_trips = get_bidirectional_rates(rates).withColumn(
        "round_trip", F.col("rate") * F.col("inverse_rate")
    )
    return round_trips.filter(~F.col("round_trip").between(*band))


def measure_float_precision_loss(quotes: DataFrame) -> DataFrame:
    """Measure the precision lost by storing double rates as 32-bit floats, per base currency."""
    rate = F.col("rate")
    float_rate = F.col("rate").cast("float").cast("double")
    by_base = quotes.filter(is_usable_rate(rate)).groupBy("base")
    return by_base.agg(
        F.count("*").alias("quotes"),
        F.count_if(float_rate != rate).alias("changed"),
        F.count_if(float_rate == float("inf")).alias("overflowed"),
        F.count_if(float_rate == 0).alias("underflowed"),
        F.max(
            F.when(is_usable_rate(float_rate), F.abs(float_rate - rate) / rate)
        ).alias("max_relative_error"),
    )


def build_currency_catalog(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """List each stored currency code with its name, spelling count, usage counts and date range."""
    occurrences = rates.select(
        "date", F.posexplode(F.array(*PAIR_KEY)).alias("role", "spelling")
    )
    spelling_stats = occurrences.groupBy("spelling").agg(
        F.count_if(F.col("role") == 0).alias("as_base"),
        F.count_if(F.col("role") == 1).alias("as_currency"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    code_stats = spelling_stats.groupBy(
        canonical_code(F.col("spelling")).alias("code")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("as_base").alias("as_base"),
        F.sum("as_currency").alias("as_currency"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    names = currencies.select("code", "currency_name")
    return names.join(code_stats.filter(F.col("code") != ""), "code", "right")
