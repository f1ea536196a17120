"""Models fitted to the rate history: forecasts, pair clusters, common factors and anomaly scores."""
