"""End-to-end jobs: daily runs and backfills."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.plans.ingest import fetch, land, land_payloads
from fxlake.plans.load import RunReport, load_csv
from fxlake.plans.validate import SnapshotCount, validate
from fxlake.sources.csv_files import read_zone_lines
from fxlake.sources.lake import Lake
from fxlake.sources.providers import Provider
from fxlake.sources.tables import PartitionedTable
from fxlake.sources.warehouse import Warehouse
from fxlake.workspace import create_local_df

log = logging.getLogger(__name__)


def fetch_and_land(
    run_date: date, requests: DataFrame, provider: Provider, lake: Lake
) -> None:
    """Send one run date's requests to the provider and land the accepted responses."""
    fetch(requests.filter(F.col("run_date") == run_date), provider, lake.staging)
    staged = lake.staging.read([run_date])
    for outcome, count in staged.groupBy("outcome").count().collect():
        level = logging.INFO if outcome == "saved" else logging.WARNING
        log.log(level, "run %s: %d requests ended as %s", run_date, count, outcome)
    land_payloads(
        staged.filter("outcome = 'saved'").drop("status", "outcome", "error"), lake.raw
    )


def validate_landed(run_dates: Collection[date], lake: Lake) -> list[SnapshotCount]:
    """Validate the given run dates from the raw zone and write the results as CSV."""
    return validate(lake.raw.read(run_dates), lake.validated)


def load_validated(
    run_dates: Collection[date],
    lake: Lake,
    targets: Mapping[str, Warehouse],
    completed_runs: Collection[RunReport] = (),
) -> list[RunReport]:
    """Load the given run dates from the validated zone into each target in turn."""
    return load_csv(
        read_zone_lines(lake.validated.folder, run_dates),
        targets,
        run_dates,
        completed_runs,
    )


def daily_run(
    run_date: date,
    requests: DataFrame,
    provider: Provider,
    lake: Lake,
    targets: Mapping[str, Warehouse],
) -> RunReport:
    """Fetch, land and validate one run date, then load it into each target in turn."""
    fetch_and_land(run_date, requests, provider, lake)
    validate_landed([run_date], lake)
    return load_validated([run_date], lake, targets)[0]


def backfill(
    responses: DataFrame,
    lake: Lake,
    targets: Mapping[str, Warehouse],
    first: date = date.min,
    last: date = date.max,
) -> list[RunReport]:
    """Replay a range of recorded runs in one pass. The result matches running them in order."""
    run_dates = [
        day for day in lake.raw.partitions_of(responses) if first <= day <= last
    ]
    _land_and_validate(run_dates, responses, lake)
    return load_validated(run_dates, lake, targets)


def resumable_backfill(
    responses: DataFrame,
    lake: Lake,
    targets: Mapping[str, Warehouse],
    runs_per_step: int = 31,
    hold_after: date = date.max,
) -> list[RunReport]:
    """Backfill the runs not yet marked complete in the lake's progress table, oldest first.

    Each batch is checkpointed only after it loads, so a restart retries the interrupted batch and
    skips completed ones. With ``hold_after``, the job stops after validating the first run past
    that date, so that run's files can be inspected before they are loaded.
    """
    progress = progress_table(lake)
    completed_runs = [
        RunReport(row.run_date, days=tuple(row.days))
        for row in progress.read().collect()
    ]
    pending_dates = sorted(
        lake.raw.partitions_of(responses) - {run.run_date for run in completed_runs}
    )
    attempt = max(progress.partitions(), default=0) + 1
    (progress.folder / f"attempt={attempt}").create()

    dates_to_load = [day for day in pending_dates if day <= hold_after]
    dates_to_validate = pending_dates[: len(dates_to_load) + 1]
    reports = []
    for start in range(0, len(dates_to_validate), runs_per_step):
        batch = dates_to_validate[start : start + runs_per_step]
        _land_and_validate(batch, responses, lake)
        runs = load_validated(
            [day for day in batch if day <= hold_after], lake, targets, completed_runs
        )
        records = [
            (run.run_date, attempt, run.quotes, run.outcome, run.days) for run in runs
        ]
        progress.append(
            create_local_df(responses.sparkSession, records, progress.schema)
        )
        reports += runs
    return reports


def progress_table(lake: Lake) -> PartitionedTable:
    """Return the backfill checkpoint table: one row per completed run, with its loaded dates."""
    schema = (
        "run_date date, attempt int, quotes bigint, outcome string, days array<date>"
    )
    return PartitionedTable(lake.root / "progress", schema, "attempt")


def summarize_backfill(lake: Lake, target: Warehouse) -> DataFrame:
    """Return the completed runs, with ``surviving`` counting their rows still in the target."""
    runs = progress_table(lake).read()
    loaded_dates = runs.select("run_date", F.explode("days").alias("date"))
    latest_runs = loaded_dates.groupBy("date").agg(F.max("run_date").alias("run_date"))
    date_counts = target.read().groupBy("date").count().join(latest_runs, "date")
    run_counts = date_counts.groupBy("run_date").agg(F.sum("count").alias("surviving"))
    return (
        runs.drop("days").join(run_counts, "run_date", "left").fillna(0, ["surviving"])
    )


def _land_and_validate(run_dates: list[date], responses: DataFrame, lake: Lake) -> None:
    land(responses.filter(F.col("run_date").isin(run_dates)), lake.raw)
    validate_landed(run_dates, lake)
