"""Warehouse loads that can be rolled back."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.loading import quote_day, select_winning_run_quotes
from fxlake.plans.load import RunReport, plan_load
from fxlake.schemas import WAREHOUSE_SCHEMA
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.workspace import create_local_df

_RUN_DAY_SCHEMA = "run_date date, date date"


class RevocableWarehouse:
    """A warehouse ``table`` that tracks each row's ``run_date`` and archives overwritten rows.

    Each date partition holds the rows of the latest non-withdrawn run that covers it. If there is
    no such run, it falls back to the original rows, whose ``run_date`` is null. An interrupted
    call can be completed by retrying it.
    """

    def __init__(self, folder: Folder):
        schema = f"{WAREHOUSE_SCHEMA}, run_date date"
        self.table = PartitionedTable(folder / "rates", schema, "date")
        self._originals = PartitionedTable(folder / "originals", schema, "date")
        self._runs = PartitionedTable(
            folder / "runs", schema, "run_date", sort_by=["date"]
        )
        self._run_days = PartitionedTable(
            folder / "run_days", _RUN_DAY_SCHEMA, "run_date"
        )
        self._withdrawn = folder / "withdrawn"

    def load(self, quotes: DataFrame) -> list[RunReport]:
        """Load runs, rejecting any with a null quote date. Withdrawn runs stay withdrawn."""
        reports = plan_load(quotes)
        accepted_runs = [report.run_date for report in reports if not report.refused]
        self.table.ensure()
        self._runs.replace(
            quote_day(quotes).filter(F.col("run_date").isin(accepted_runs))
        )
        self._run_days.append(
            self._runs.read(accepted_runs).select("run_date", "date").distinct()
        )
        dates = self._days_of(accepted_runs)
        self._originals.replace(
            self.table.read(dates).filter(F.col("run_date").isNull())
        )
        self._refill(dates)
        return reports

    def withdraw(self, run_dates: Collection[date]) -> None:
        """Permanently roll back runs, rewriting only the partitions that still hold their rows."""
        loaded_runs = sorted(self._run_days.partitions() & set(run_dates))
        for run_date in loaded_runs:
            (self._withdrawn / run_date.isoformat()).create()
        quote_dates = self._days_of(loaded_runs)
        live_rows = self.table.read(quote_dates).filter(
            F.col("run_date").isin(loaded_runs)
        )
        # A missing partition means an earlier call was interrupted while overwriting it.
        if dates := self.table.partitions_of(live_rows) | (
            set(quote_dates) - self.table.partitions()
        ):
            self._refill(sorted(dates))

    def _days_of(self, run_dates: Collection[date]) -> list[date]:
        """Return every quote date covered by any load of the given runs."""
        return sorted(self.table.partitions_of(self._run_days.read(run_dates)))

    def _refill(self, dates: list[date]) -> None:
        date_filter = F.col("date").isin(dates)
        withdrawn_runs = set(map(date.fromisoformat, self._withdrawn.names()))
        candidate_runs = (
            self._runs.partitions_of(self._run_days.read().filter(date_filter))
            - withdrawn_runs
        )
        quotes = self._runs.read(candidate_runs).filter(date_filter)
        latest_runs = quotes.groupBy("date").agg(F.max("run_date").alias("run_date"))
        latest_runs = latest_runs.select("run_date", "date").collect()
        latest_quotes = select_winning_run_quotes(
            quotes, create_local_df(quotes.sparkSession, latest_runs, _RUN_DAY_SCHEMA)
        )
        original_rows = self._originals.read(
            set(dates) - {row.date for row in latest_runs}
        )
        self.table.replace(latest_quotes.unionByName(original_rows), also=dates)
