"""Forecast each pair's next daily rate, as an expected value for validating new quotes.

A single linear model of the next log return is shared by all pairs, so it also covers new ones.
Its features come from the pair's own past returns: the latest for momentum, the average for drift,
and the size of any spike that is likely to revert.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.arrays import array_median
from fxlake.operators.series import compute_daily_returns, pair_history_window
from fxlake.schemas import DAILY_KEY
from fxlake.workspace import materialize

# The features and jump thresholds were tuned on the last month before the backtest period.
FEATURES = ("spike", "last_move", "lifetime_drift")

# A return is a jump if it exceeds both this magnitude and this multiple of the pair's typical move.
_MIN_JUMP = 0.25
_JUMP_MOVES = 8
# Errors between these bounds are weighted to approximate L1 loss. Larger ones are ignored.
_SMALL_ERROR, _LARGE_ERROR = 0.002, 0.1
# Shrinks a pair's drift as if it had this many extra days of zero returns.
_DRIFT_PRIOR = 28
# Regularises the weights towards the "no change" baseline when training data is scarce.
_RIDGE_PENALTY = 5.0


def build_forecast_features(stored_rates: DataFrame) -> DataFrame:
    """Build features for each daily rate that has a previous rate, using only past returns."""
    pair_window = pair_history_window()
    log_return = F.col("log_return")
    past_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = pair_window.rowsBetween(-10, -1)
    median_move = array_median(F.col("recent_sizes"))
    is_jump = F.when(
        F.abs(log_return) > _MIN_JUMP, F.abs(log_return) > _JUMP_MOVES * median_move
    )
    decomposed = (
        compute_daily_returns(stored_rates)
        .withColumn(
            "recent_sizes", F.collect_list(F.abs(log_return)).over(recent_window)
        )
        .withColumn("jump", F.when(is_jump, log_return).otherwise(0.0))
        .withColumns(
            {
                "move": log_return - F.col("jump"),
                "days": F.datediff("date", "previous_date"),
            }
        )
    )
    jump_lag1, jump_lag2 = (
        F.lag("jump", offset, 0.0).over(pair_window) for offset in (1, 2)
    )
    move_per_day = F.col("move") / F.col("days")
    drift_per_day = F.sum("move").over(past_window) / (
        F.sum("days").over(past_window) + _DRIFT_PRIOR
    )
    feature_cols = {
        "spike": F.when(jump_lag1 * jump_lag2 >= 0, jump_lag1),
        "last_move": F.lag(move_per_day, 1).over(pair_window) * F.sqrt("days"),
        "lifetime_drift": drift_per_day * F.col("days"),
    }
    features = (
        decomposed.withColumns(feature_cols)
        .filter(log_return.isNotNull())
        .fillna(0.0, list(FEATURES))
    )
    return features.select(*DAILY_KEY, "rate", "previous_rate", "log_return", *FEATURES)


@dataclass(frozen=True)
class RateForecaster:
    """A linear model over ``FEATURES``. The default weights predict only that spikes revert."""

    weights: tuple[float, ...] = (-1.0, 0.0, 0.0)

    def fit(self, features: DataFrame, num_iterations: int = 3) -> RateForecaster:
        """Minimise absolute error by reweighted least squares, with one aggregation per iteration."""
        model, num_features = self, len(FEATURES)
        for _ in range(num_iterations):
            error = F.abs(F.col("log_return") - model.expected_return())
            sample_weight = F.when(
                error < _LARGE_ERROR, 1 / F.greatest(error, F.lit(_SMALL_ERROR))
            )
            columns = (*FEATURES, "log_return")
            products = [f"sum(trust * {a} * {b})" for a in FEATURES for b in columns]
            sums = (
                features.withColumn("trust", sample_weight)
                .selectExpr(*products)
                .first()
            )
            moments = np.array([total or 0.0 for total in sums]).reshape(
                num_features, num_features + 1
            )
            weights = np.linalg.solve(
                moments[:, :num_features] + _RIDGE_PENALTY * np.eye(num_features),
                moments[:, num_features] + _RIDGE_PENALTY * np.array(self.weights),
            )
            # Floating-point sums vary with task order, so round to keep the model deterministic.
            model = RateForecaster(tuple(weights.round(6).tolist()))
        return model

    def expected_return(self) -> Column:
        return sum(F.col(name) * weight for name, weight in zip(FEATURES, self.weights))

    def predict(self, features: DataFrame) -> DataFrame:
        predicted = F.col("previous_rate") * F.exp(self.expected_return())
        passthrough_cols = (*DAILY_KEY, "rate", "previous_rate")
        return features.select(*passthrough_cols, predicted.alias("predicted_rate"))


def backtest(stored_rates: DataFrame, cutoff: date) -> DataFrame:
    """Train on daily rates before ``cutoff`` and predict those on or after it."""
    features = materialize(build_forecast_features(stored_rates))
    model = RateForecaster().fit(features.filter(F.col("date") < cutoff))
    return model.predict(features.filter(F.col("date") >= cutoff))
