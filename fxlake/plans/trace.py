"""Trace the lineage of raw entries to explain why a rate is or is not in the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.text import to_instant, to_number
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.loading import run_days
from fxlake.operators.payloads import explode_rates, parse_payloads
from fxlake.plans.validate import export_unfiltered
from fxlake.sources.lake import Lake, read_run_dates


def _parse_dated_snapshots(raw_payloads: DataFrame) -> DataFrame:
    return parse_payloads(raw_payloads).withColumn(
        "date", F.to_date(to_instant(F.col("date")))
    )


def trace_entries(lake: Lake, first: date, last: date | None = None) -> DataFrame:
    """Export a run date or date range unfiltered, and return each entry's outcome as ``fate``.

    An entry is ``dropped`` by cleaning, ``refused`` with its run, ``superseded`` by a later run,
    or ``loaded``. Precedence is resolved across all landed runs, including those outside the range.
    """
    selected_payloads = read_run_dates(lake.raw, first, last)
    export_unfiltered(selected_payloads, lake.unfiltered)

    has_valid_rate = F.exists(F.map_values("rates"), lambda rate: to_number(rate) > 0)
    winning_run = F.max(F.when(F.col("wins"), F.col("run_date"))).over(
        Window.partitionBy("date")
    )
    run_status = run_days(
        _parse_dated_snapshots(lake.raw.read()).filter(has_valid_rate)
    )
    status_by_run_and_date = F.broadcast(run_status.withColumn("winner", winning_run))
    entries = explode_rates(_parse_dated_snapshots(selected_payloads))
    outcome = (
        F.when(~(to_number(F.col("rate")) > 0).eqNullSafe(True), "dropped")
        .when(F.col("refused"), "refused")
        .when(F.col("wins"), "loaded")
        .otherwise("superseded")
    )
    return null_safe_join(entries, status_by_run_and_date, ["run_date", "date"]).select(
        *("run_date", "source", "request_id", "currency", "rate"),
        F.col("date").alias("quote_day"),
        outcome.alias("fate"),
        F.when(outcome == "superseded", F.col("winner")).alias("superseded_by"),
    )
