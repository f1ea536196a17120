"""Anomaly scores for intraday quotes, relative to the usual behaviour of their pair and feed.

In log space, a quote is modelled as its pair's hourly level plus its feed's bias plus noise. The
noise combines the pair's volatility and the feed's dispersion. All terms are estimated with
medians and quartiles, so the model is robust to the outliers it is meant to detect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.arrays import array_median
from fxlake.operators.as_of import join_as_of_date
from fxlake.operators.cleaning import filter_valid_quotes
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.series import compute_daily_rates
from fxlake.schemas import PAIR_KEY
from fxlake.workspace import materialize

_PAIR_HOUR_KEY = (*PAIR_KEY, "hour")
# Minimum feeds per hour, or hours per window, for the median to tolerate one outlier.
_QUORUM = 3
# Converts an interquartile range to a standard deviation.
_IQR_TO_STDDEV = 0.7413
# Lower bound on a quote's expected deviation from its level.
_MIN_NOISE = 0.0005
# Fallback volatility for pairs quoted too rarely to estimate their own.
_DEFAULT_MOVE = 0.05
_PERCENTILE_ACCURACY = 1000


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, _PERCENTILE_ACCURACY)


def _centre_and_spread(value: Column) -> tuple[Column, Column]:
    """Return the median and a robust standard deviation (null for fewer than four values)."""
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
    return quartiles[1], F.when(
        F.count(value) >= 4, _IQR_TO_STDDEV * (quartiles[2] - quartiles[0])
    )


def compute_feed_votes(quotes: DataFrame) -> DataFrame:
    """Aggregate log rates to one ``centre`` and ``spread`` per feed, pair and hour."""
    centre, spread = _centre_and_spread(F.log("rate"))
    return quotes.groupBy("source", *_PAIR_HOUR_KEY).agg(
        centre.alias("centre"), spread.alias("spread")
    )


def fit_pair_baselines(feed_stats: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """Estimate each pair's hourly ``level`` and its typical ``move`` between quoted hours.

    Hours with too few feeds fall back to a centred rolling median. If that window also has too
    few values, the latest warehouse rate is added as an extra sample.
    """
    hourly = feed_stats.groupBy(*_PAIR_HOUR_KEY, F.to_date("hour").alias("date")).agg(
        _median("centre").alias("voted"), F.count("*").alias("feeds")
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("hour")
    hourly = (
        join_as_of_date(hourly, compute_daily_rates(stored_rates), PAIR_KEY)
        .withColumn("step", F.abs(F.col("voted") - F.lag("voted").over(pair_window)))
        .withColumns(
            {
                "around": F.collect_list("voted").over(pair_window.rowsBetween(-2, 2)),
                "steps": F.collect_list("step").over(pair_window.rowsBetween(-3, 4)),
            }
        )
    )
    use_stored_rate = (F.size("around") < _QUORUM) & F.col("rate").isNotNull()
    samples = F.when(
        use_stored_rate, F.array_append("around", F.log("rate"))
    ).otherwise(F.col("around"))
    level = F.when(F.col("feeds") >= _QUORUM, F.col("voted")).otherwise(
        array_median(samples)
    )
    # One outlier hour distorts two differences, so the median needs at least five to be robust.
    move = F.when(F.size("steps") >= 5, array_median(F.col("steps"))).otherwise(
        _DEFAULT_MOVE
    )
    return hourly.select(
        *_PAIR_HOUR_KEY, level.alias("level"), move.alias("move"), "feeds"
    )


def fit_feed_biases(feed_stats: DataFrame, baselines: DataFrame) -> DataFrame:
    """Estimate each feed's ``bias`` over hours with a quorum, and its dispersion (``scatter``)."""
    residual = F.when(F.col("feeds") >= _QUORUM, F.col("centre") - F.col("level"))
    bias, residual_spread = _centre_and_spread(residual)
    scatter = F.greatest(residual_spread, _median("spread"), F.lit(_MIN_NOISE))
    per_feed = null_safe_join(feed_stats, baselines, _PAIR_HOUR_KEY).groupBy("source")
    return per_feed.agg(
        F.coalesce(bias, F.lit(0.0)).alias("bias"), scatter.alias("scatter")
    )


def score_quotes(
    raw_quotes: DataFrame, stored_rates: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Return each valid quote with its ``expected_rate`` and an absolute robust z-score.

    ``feed_bias`` is the estimated relative amount by which the feed quotes high or low.
    """
    quotes = filter_valid_quotes(raw_quotes).withColumn(
        "hour", F.date_trunc("hour", "quoted_at")
    )
    feed_stats = materialize(compute_feed_votes(quotes))
    baselines = materialize(fit_pair_baselines(feed_stats, stored_rates))
    enriched = null_safe_join(
        null_safe_join(quotes, baselines, _PAIR_HOUR_KEY),
        fit_feed_biases(feed_stats, baselines),
        ["source"],
    )
    expected = F.col("level") + F.col("bias")
    score = F.abs(F.log("rate") - expected) / F.hypot("move", "scatter")
    return enriched.select(
        "run_date",
        "source",
        "received_at",
        "quoted_at",
        *PAIR_KEY,
        "rate",
        F.exp(expected).alias("expected_rate"),
        F.expm1("bias").alias("feed_bias"),
        score.alias("score"),
        (score > threshold).alias("suspicious"),
    )
