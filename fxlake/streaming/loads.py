"""Streaming jobs that update the daily feeds and the warehouse as responses and runs arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fxlake import schemas
from fxlake.operators import payloads
from fxlake.operators.grouping import upsert
from fxlake.operators.loading import quote_day
from fxlake.plans.ingest import land
from fxlake.plans.validate import FeedZone
from fxlake.sources.folders import Folder
from fxlake.sources.lake import Lake
from fxlake.sources.tables import PartitionedTable
from fxlake.sources.warehouse import ParquetWarehouse
from fxlake.streaming.runner import for_each_batch, for_each_update
from fxlake.workspace import cached


class PayloadValidator:
    """Lands and validates responses. A feed's later usable attempt replaces its earlier quotes."""

    def __init__(self, lake: Lake):
        self.raw = lake.raw
        self.zone = FeedZone(lake.root / "validated_feeds", file_format="parquet")
        self.intake = PartitionedTable(
            lake.root / "intake",
            "batch string, responses bigint, skipped bigint",
            "batch",
        )

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(responses_df, self._apply)

    def read(self) -> DataFrame:
        return self.zone.quotes()

    def _apply(self, responses_df: DataFrame, change_id: str) -> None:
        land(responses_df, self.raw)
        with cached(payloads.parse_responses(responses_df)) as snapshots_df:
            self.zone.apply(snapshots_df)
            counts_df = snapshots_df.agg(
                F.count("*").alias("responses"),
                F.count_if(~payloads.is_usable_snapshot()).alias("skipped"),
            )
            self.intake.replace_partition(change_id, counts_df)


class DateReplacer:
    """Keeps only the latest run's rows for each quote date in a warehouse table.

    A run may span multiple micro-batches. Its run date is stored alongside the four warehouse
    columns. Other readers ignore it, and it is null for rows that were not loaded by a stream.
    """

    def __init__(self, warehouse: ParquetWarehouse, quarantine: Folder):
        self.warehouse = warehouse
        self._table = replace(
            warehouse.table, schema=f"{warehouse.table.schema}, run_date date"
        )
        quarantine_schema = f"batch string, {schemas.BATCH_QUOTE_SCHEMA}"
        self.quarantine = PartitionedTable(quarantine, quarantine_schema, "batch")

    def writer(self, quotes_df: DataFrame) -> DataStreamWriter:
        self.warehouse.ensure()
        return for_each_batch(quotes_df, self._apply)

    def read(self) -> DataFrame:
        return self.warehouse.read()

    def _apply(self, quotes_df: DataFrame, change_id: str) -> None:
        has_null_date = F.col("date").isNull()
        quote_dates = self._table.partitions_of(quote_day(quotes_df))
        if None in quote_dates:
            self.quarantine.replace_partition(
                change_id, quotes_df.filter(has_null_date)
            )

        def keep_latest_runs(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                quote_day(quotes_df.filter(~has_null_date))
            )
            latest_runs_df = combined_df.groupBy("date").agg(
                F.max("run_date").alias("run_date")
            )
            return combined_df.join(
                F.broadcast(latest_runs_df), ["date", "run_date"], "left_semi"
            )

        self._table.rewrite(quote_dates - {None}, keep_latest_runs, change_id)


class OverdueRequests:
    """Matches requests to responses and tracks those with no response within ``deadline``.

    Each request ID has one request and at most one response, matched by a stateful aggregation.
    Overdue requests are partitioned by request date, and each micro-batch rewrites only the
    affected partitions.
    """

    def __init__(self, folder: Folder, deadline: timedelta = timedelta(seconds=30)):
        self.deadline = deadline
        schema = (
            "request_id bigint, source string, requested_at timestamp, state string, "
            "fetched_at timestamp, day date"
        )
        self.table = PartitionedTable(folder, schema, "day")

    def writer(
        self, requests_df: DataFrame, responses_df: DataFrame
    ) -> DataStreamWriter:
        events_df = requests_df.select(
            "request_id", "source", "requested_at"
        ).unionByName(
            responses_df.select("request_id", "fetched_at"), allowMissingColumns=True
        )
        calls_df = events_df.groupBy("request_id").agg(
            *(F.max(name).alias(name) for name in events_df.columns[1:])
        )
        return for_each_update(calls_df.dropna(subset="requested_at"), self._apply)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _apply(self, calls_df: DataFrame, change_id: str) -> None:
        is_late = F.col("fetched_at") > F.col("requested_at") + F.lit(self.deadline)
        state = F.when(is_late.isNull(), "unanswered").when(is_late, "late")
        calls_df = calls_df.withColumns(
            {"state": state, "day": F.to_date("requested_at")}
        )

        def upsert_overdue_requests(existing_df: DataFrame) -> DataFrame:
            return upsert(existing_df, calls_df, ["request_id"]).dropna(subset="state")

        self.table.rewrite(
            self.table.partitions_of(calls_df), upsert_overdue_requests, change_id
        )
