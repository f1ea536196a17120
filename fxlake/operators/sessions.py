"""Sessionize each source's quote arrivals by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.dates import time_bucket


def bucket_arrivals(arrivals: DataFrame, session_gap: timedelta) -> DataFrame:
    """Aggregate arrivals to one row per source and time bucket.

    Buckets are ``session_gap`` wide, so all arrivals in a bucket share a session. The row count
    per source is then bounded by the time range, regardless of event volume.
    """
    bucket = time_bucket(F.col("received_at"), int(session_gap.total_seconds()))
    return (
        arrivals.groupBy("source", bucket.alias("slice"))
        .agg(
            *_session_bounds("received_at", "received_at"), F.count("*").alias("quotes")
        )
        .drop("slice")
    )


def merge_sessions(intervals: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge a source's buckets or sessions that overlap or are at most ``session_gap`` apart."""
    source_window = Window.partitionBy("source").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("started_at") > max_previous_end + F.lit(session_gap)
        )
        .withColumn("session", F.count_if("opens").over(source_window))
        .groupBy("source", "session")
        .agg(
            *_session_bounds("started_at", "ended_at"), F.sum("quotes").alias("quotes")
        )
        .drop("session")
    )


def _session_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")
