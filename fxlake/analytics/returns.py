"""Return analytics: top movers, rolling and smoothed statistics, trends and correlations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.series import (
    compute_daily_rates,
    compute_daily_returns,
    pair_history_window,
)
from fxlake.schemas import DAILY_KEY, PAIR_KEY


def find_top_movers(rates: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` gainers and losers for each date.

    Each task shuffles only its local top rows for the final ranking.
    """
    ratio = F.col("ratio")
    moves = (
        compute_daily_returns(rates)
        .withColumn("ratio", F.col("rate") / F.col("previous_rate"))
        .where(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
        .withColumn("rank_by", F.when(ratio > 1, -ratio).otherwise(ratio))
    )
    rank_window = Window.partitionBy("date", "direction").orderBy("rank_by", *PAIR_KEY)
    ranked = moves.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= places).select(
        "date", "direction", "place", *PAIR_KEY, ratio
    )


def compute_rolling_stats(rates: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each pair's average, range and volatility over a trailing window of calendar days."""
    rolling_window = (
        Window.partitionBy(*PAIR_KEY).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    returns = compute_daily_returns(rates).withColumn("day", F.unix_date("date"))
    return returns.select(
        *DAILY_KEY,
        F.count("*").over(rolling_window).alias("days"),
        F.avg("rate").over(rolling_window).alias("average_rate"),
        F.min("rate").over(rolling_window).alias("low"),
        F.max("rate").over(rolling_window).alias("high"),
        F.stddev_samp("log_return").over(rolling_window).alias("volatility"),
    )


def compute_max_drawdowns(rates: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown (``fall``) with its peak, trough and recovery dates."""
    running_window = pair_history_window()
    unbounded_window = Window.partitionBy(*PAIR_KEY)
    drawdowns = (
        compute_daily_rates(rates)
        .withColumn("peak", F.max(F.struct("rate", "date")).over(running_window))
        .withColumn("left", F.col("rate") / F.col("peak.rate"))
        .withColumn(
            "worst", F.min(F.struct("left", "date", "peak")).over(unbounded_window)
        )
        .where(F.col("worst.left") < 1)
    )
    is_recovered = (F.col("date") > F.col("worst.date")) & (
        F.col("rate") >= F.col("worst.peak.rate")
    )
    return drawdowns.groupBy(
        *PAIR_KEY,
        F.col("worst.peak.date").alias("peak_date"),
        F.col("worst.date").alias("trough_date"),
        (1 - F.col("worst.left")).alias("fall"),
    ).agg(F.min(F.when(is_recovered, F.col("date"))).alias("recovered_date"))


def _exponential_moving_average(series: Column, decay: float) -> Column:
    """Compute the exponential moving average of an array column, seeded with its first value.

    Window functions cannot reference their own previous result, so this uses a prefix scan that
    doubles its stride on each pass, vectorized across all arrays in a batch.
    """

    @F.arrow_udf("array<double>")
    def ema_udf(arrays: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(arrays).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        values = pc.list_flatten(arrays).to_numpy()
        positions = np.arange(len(values)) - np.repeat(offsets[:-1], lengths)
        sums = np.where(positions == 0, values, (1 - decay) * values)
        stride = 1
        while stride < lengths.max(initial=0):
            sums[stride:] += np.where(
                positions[stride:] >= stride, decay**stride * sums[:-stride], 0
            )
            stride *= 2
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sums)

    return ema_udf(series)


def compute_smoothed_rates(rates: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each pair's exponentially weighted rate and volatility over its full history."""
    points = F.sort_array(F.collect_list(F.struct("date", "rate", "log_return")))
    series = compute_daily_returns(rates).groupBy(*PAIR_KEY).agg(points.alias("points"))
    squared_returns = F.transform(F.array_compact("points.log_return"), lambda x: x * x)
    smoothed = series.select(
        *PAIR_KEY,
        F.col("points.date").alias("date"),
        _exponential_moving_average(F.col("points.rate"), decay).alias("smoothed_rate"),
        F.array_prepend(
            _exponential_moving_average(squared_returns, decay),
            F.lit(None).cast("double"),
        ).alias("variance"),
    )
    exploded = smoothed.select(
        *PAIR_KEY, F.inline(F.arrays_zip("date", "smoothed_rate", "variance"))
    )
    return exploded.select(
        *DAILY_KEY, "smoothed_rate", F.sqrt("variance").alias("volatility")
    )


def rate_trends(rates: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of log rate on time for each pair.

    Returns the slope per day, the fitted rate on the last date and R-squared.
    """
    log_rate, day = F.log("rate"), F.unix_date("date")
    is_constant = F.min("rate") == F.max("rate")
    slope = F.regr_slope(log_rate, day)
    last_fitted_rate = F.exp(F.avg(log_rate) + slope * (F.max(day) - F.avg(day)))
    by_pair = compute_daily_rates(rates).groupBy(*PAIR_KEY)
    return by_pair.agg(
        F.count("*").alias("days"),
        F.when(is_constant, 0.0).otherwise(slope).alias("slope"),
        F.when(is_constant, F.max("rate"))
        .otherwise(last_fitted_rate)
        .alias("trend_rate"),
        F.when(~is_constant, F.regr_r2(log_rate, day)).alias("r_squared"),
    ).where(F.col("days") >= min_days)


def compute_return_correlations(
    rates: DataFrame, currencies: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Compute pairwise return correlations of listed currencies per base, over matching intervals.

    Each base's returns are collected into one matrix, bounded in size by the currency list and the
    calendar. This avoids generating a row for every combination of two currencies on every date.
    """
    listed_rates = rates.join(
        currencies, F.col("currency") == F.col("code"), "left_semi"
    )
    returns = compute_daily_returns(listed_rates).where(
        F.col("previous_date").isNotNull()
    )
    interval_days = F.datediff("date", "previous_date")
    interval_key = F.shiftleft(F.unix_date("date").cast("bigint"), 32) + interval_days

    def correlate(group: pa.Table) -> pa.Table:
        codes = pc.unique(group["currency"]).sort()
        intervals, col_indices = np.unique(
            group["interval"].to_numpy(), return_inverse=True
        )
        matrix = np.full((len(codes), len(intervals)), np.nan)
        matrix[pc.index_in(group["currency"], codes).to_numpy(), col_indices] = group[
            "log_return"
        ]
        results = [_pearson(matrix[i], matrix[i + 1 :]) for i in range(len(codes))]
        counts, correlation = map(np.concatenate, zip(*results))
        indices_a, indices_b = np.triu_indices(len(codes), 1)
        columns = {
            "base": pa.repeat(group["base"][0], len(indices_a)),
            "currency_a": codes.take(indices_a),
            "currency_b": codes.take(indices_b),
            "matches": counts,
            "correlation": pa.array(correlation, from_pandas=True),
        }
        return pa.table(columns).filter(counts >= min_observations)

    schema = "base string, currency_a string, currency_b string, matches bigint, correlation double"
    by_base = returns.select(
        *PAIR_KEY, interval_key.alias("interval"), "log_return"
    ).groupBy("base")
    return by_base.applyInArrow(correlate, schema)


def _pearson(row: np.ndarray, other_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return observation counts and Pearson correlations of ``row`` with each of ``other_rows``.

    Positions where either value is NaN are excluded.
    """
    paired = np.stack(np.broadcast_arrays(row, other_rows))
    valid_mask = ~np.isnan(paired).any(axis=0)
    counts = valid_mask.sum(axis=1)
    # Subtract each series' minimum so a constant series is exactly zero and yields NaN (0 / 0).
    paired = np.where(
        valid_mask,
        paired - paired.min(2, where=valid_mask, initial=np.inf, keepdims=True),
        0,
    )
    with np.errstate(invalid="ignore"):
        x, y = valid_mask * (paired - paired.sum(2, keepdims=True) / counts[:, None])
        correlation = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
    return counts, correlation.clip(-1, 1)
