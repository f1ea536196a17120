"""Intraday quote analytics: derived rates, feed discrepancies, volume and arrival delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.dates import seconds_between
from fxlake.functions.text import to_instant
from fxlake.operators.cleaning import filter_valid_quotes
from fxlake.operators.grouping import (
    compute_exact_median,
    null_safe_join,
    with_next_value,
)
from fxlake.schemas import DAILY_KEY, PAIR_KEY
from fxlake.workspace import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
_SKETCH_BITS = 14

# Pre-aggregate sketches into this many buckets so no single task has to merge them all.
_MERGE_BUCKETS = 64


def find_conflicting_quotes(quotes: DataFrame) -> DataFrame:
    """Find timestamps at which a feed quoted multiple distinct rates for the same pair."""
    keys = ["source", "quoted_at", *PAIR_KEY]
    distinct_rates = filter_valid_quotes(quotes).select(*keys, "rate").distinct()
    rate_stats = distinct_rates.groupBy(*keys).agg(
        F.count("*").alias("rates"), *_low_high_aggregates()
    )
    return rate_stats.filter(F.col("rates") > 1)


def rate_jumps(valid: DataFrame, band: tuple[float, float]) -> DataFrame:
    """Find valid quotes whose ratio to the feed's previous quote for the pair is outside ``band``.

    If several quotes share a timestamp, the highest rate is used.
    """
    series_key = ("source", *PAIR_KEY)
    deduplicated = valid.groupBy(*series_key, "quoted_at").agg(
        F.max("rate").alias("rate")
    )
    with_next = with_next_value(
        deduplicated, series_key, "quoted_at", F.struct("quoted_at", "rate")
    )
    jumps = with_next.filter(~(F.col("next.rate") / F.col("rate")).between(*band))
    previous_cols = F.col("quoted_at").alias("previous_at"), F.col("rate").alias(
        "previous_rate"
    )
    return jumps.select(*series_key, "next.*", *previous_cols)


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the last valid rate for each quote date, pair and feed."""
    latest_quote = F.max(F.struct("quoted_at", "received_at", "rate"))
    by_feed = filter_valid_quotes(quotes).groupBy(
        F.to_date("quoted_at").alias("date"), *PAIR_KEY, "source"
    )
    return by_feed.agg(latest_quote["rate"].alias("rate"))


def get_closing_quotes_with_median(quotes: DataFrame) -> DataFrame:
    """Return closing quotes with the ``count`` and ``median`` across feeds per date and pair."""
    closes = materialize(get_closing_quotes(quotes))
    return null_safe_join(
        closes, compute_exact_median(closes, DAILY_KEY, "rate"), DAILY_KEY, "inner"
    )


def compute_consensus_rates(
    quotes: DataFrame, band: tuple[float, float] = (0.99, 1.01)
) -> DataFrame:
    """Compute the median close across feeds per date and pair, and count the outliers.

    A close is an outlier if its ratio to the median is outside ``band``.
    """
    by_day = get_closing_quotes_with_median(quotes).groupBy(*DAILY_KEY)
    return by_day.agg(
        F.count("*").alias("sources"),
        F.max("median").alias("rate"),
        *_low_high_aggregates(),
        F.count_if(~(F.col("rate") / F.col("median")).between(*band)).alias(
            "dissenters"
        ),
    )


def feed_bias(quotes: DataFrame, min_feeds: int = 3) -> DataFrame:
    """Compute each feed's median ratio of closing rate to consensus rate.

    Only dates and pairs quoted by at least ``min_feeds`` feeds are included.
    """
    eligible_closes = get_closing_quotes_with_median(quotes).filter(
        F.col("count") >= min_feeds
    )
    ratio = F.col("rate") / F.col("median")
    ratios = materialize(eligible_closes.select("source", ratio.alias("ratio")))
    return compute_exact_median(ratios, ["source"], "ratio").toDF(
        "source", "closes", "usual_ratio"
    )


def compute_time_weighted_rates(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted average rate per date and pair.

    Each quote is weighted by the time until the pair's next quote from any feed, or until the end
    of the day, so bursts of quotes get no extra weight. If several quotes share a timestamp, the
    highest rate is used.
    """
    dated_quotes = filter_valid_quotes(quotes).withColumn(
        "date", F.to_date("quoted_at")
    )
    by_timestamp = dated_quotes.groupBy(*DAILY_KEY, "quoted_at")
    deduplicated = by_timestamp.agg(F.max("rate").alias("rate"))
    valid_until = F.coalesce("next", F.date_add("date", 1).cast("timestamp"))
    duration_seconds = seconds_between(F.col("quoted_at"), valid_until)
    by_day = with_next_value(
        deduplicated, DAILY_KEY, "quoted_at", F.col("quoted_at")
    ).groupBy(*DAILY_KEY)
    return by_day.agg(
        F.count("*").alias("quotes"),
        F.min("quoted_at").alias("first_quote"),
        (F.sum(F.col("rate") * duration_seconds) / F.sum(duration_seconds)).alias(
            "rate"
        ),
    )


def estimate_coverage(quotes: DataFrame) -> DataFrame:
    """Count quotes and estimate distinct pairs and feeds per run date, per week and overall.

    The quotes are scanned once to build daily HyperLogLog sketches, which are then merged for the
    longer periods.
    """
    hashed_keys = {
        "pairs": F.xxhash64(F.length("base"), *PAIR_KEY),
        "sources": F.xxhash64("source"),
    }
    daily_sketches = (
        quotes.dropna(subset=PAIR_KEY)
        .withColumn("lane", _merge_bucket())
        .groupBy("run_date", "lane")
        .agg(
            F.count("*").alias("quotes"),
            *(
                F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    periods = F.map_from_arrays(
        F.lit(["day", "week", "all"]),
        F.array("run_date", F.trunc("run_date", "week"), F.lit(None)),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("run_date")).alias("period_start"),
            F.sum("quotes").alias("quotes"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
        .drop("period")
    )


def compute_arrival_delays(quotes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the maximum and approximate quantiles of arrival delay per run date, in seconds.

    The quantiles have a relative rank error of at most ``1 / accuracy``.
    """
    delay = seconds_between(to_instant(F.col("date")), F.col("received_at"))
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    delay_stats = (
        quotes.select("run_date", delay.alias("delay"))
        .groupBy("run_date")
        .agg(
            F.count("delay").alias("quotes"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx("delay", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    with_quantiles = delay_stats.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(quantiles)}
    )
    return with_quantiles.filter(F.col("quotes") > 0).drop("estimates")


def find_frequent_pairs(quotes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the pairs that account for at least ``min_share`` of all quotes.

    The result may include false positives, but none with a share below ``min_share / 2``.

    Each task builds a fixed-size frequent-items sketch, so shuffle size does not grow with the
    number of pairs. The sketch never undercounts, and overcounts by less than ``min_share / 4``.
    """
    max_items_tracked = F.lit(int(16 / min_share))
    encoded_pair = F.concat(F.length("base").cast("string"), F.lit(":"), *PAIR_KEY)
    bucket_sketches = (
        quotes.dropna(subset=PAIR_KEY)
        .select(_merge_bucket().alias("lane"), encoded_pair.alias("pair"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("total"),
            F.call_function(
                "approx_top_k_accumulate", F.col("pair"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so tasks with no input emit nothing; Spark fails on an empty sketch.
    merged = bucket_sketches.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_pairs = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    base_length = F.substring_index("item", ":", 1).cast("int")
    codes = F.substr("item", F.instr("item", ":") + 1)
    return (
        merged.select("total", F.inline(top_pairs))
        .filter(F.col("count") >= F.col("total") * min_share)
        .select(
            F.left(codes, base_length).alias("base"),
            F.substr(codes, base_length + 1).alias("currency"),
            F.col("count").alias("quotes"),
            "total",
        )
    )


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), _MERGE_BUCKETS)


def _low_high_aggregates() -> tuple[Column, Column]:
    return F.min("rate").alias("low"), F.max("rate").alias("high")
