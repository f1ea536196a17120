"""Warehouse table maintenance: corrections, mirror repair and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators.grouping import null_safe_join, upsert
from fxlake.operators.loading import get_latest_corrections
from fxlake.operators.reconcile import plan_repair_actions
from fxlake.schemas import DAILY_KEY
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.sources.warehouse import ParquetWarehouse, Warehouse
from fxlake.workspace import create_local_df, materialize


def merge_corrections(
    quotes: DataFrame, warehouse: ParquetWarehouse, quarantine: PartitionedTable
) -> DataFrame:
    """Upsert quotes by date and pair, so that restating some currencies preserves the others.

    Quotes with a null key column are quarantined. Only the affected date partitions are read and
    rewritten. Returns the merged rows with their ``action``: ``updated`` or ``inserted``.
    """
    has_null_key = (
        F.col("date").isNull() | F.col("base").isNull() | F.col("currency").isNull()
    )
    quarantine.replace(
        quotes.filter(has_null_key), also=quarantine.partitions_shared_with(quotes)
    )

    table = warehouse.table
    table.recover()
    corrections = get_latest_corrections(quotes, warehouse.rate_type)
    partitions = table.partitions_of(corrections)
    existing_keys = (
        table.read(partitions)
        .select(*DAILY_KEY, F.lit("updated").alias("action"))
        .distinct()
    )
    changes = materialize(
        null_safe_join(corrections, existing_keys, DAILY_KEY).fillna(
            "inserted", ["action"]
        )
    )
    table.rewrite(
        partitions, lambda stored: upsert(stored, changes.drop("action"), DAILY_KEY)
    )
    return changes


def repair_mirror(primary: DataFrame, mirror: Warehouse) -> DataFrame:
    """Rewrite the mirror's dates that differ from the primary, then verify that all dates match.

    Undated rows are left unchanged. Returns each date's ``action`` and row counts before and after.
    """
    plan = plan_repair_actions(primary, mirror.read()).collect()
    verification = plan
    if mismatched_dates := [row.date for row in plan if row.action != "untouched"]:
        mirror.replace_dates(
            primary.filter(F.col("date").isin(mismatched_dates)), also=mismatched_dates
        )
        verification = plan_repair_actions(primary, mirror.read()).collect()
    if unresolved_dates := sorted(
        str(row.date) for row in verification if row.action != "untouched"
    ):
        raise RuntimeError(f"the mirror still differs on {', '.join(unresolved_dates)}")
    rows_after = {row.date: row.mirror_rows for row in verification}
    return create_local_df(
        primary.sparkSession,
        [(*row, rows_after.get(row.date, 0)) for row in plan],
        "date date, action string, rows_before bigint, rows_after bigint",
    )


def compact(stored: DataFrame, folder: Folder) -> DataFrame:
    """Write deduplicated rows to a table partitioned by month, and report the number ``removed``.

    The source is only read, so it stays available until its readers switch to the new table.
    """
    table = PartitionedTable(
        folder, f"month date, {schemas.WAREHOUSE_SCHEMA}", "month", DAILY_KEY
    )
    original = stored.withColumn("month", F.trunc("date", "month"))
    table.replace(original.distinct(), also=table.partitions())
    combined = original.select("month", F.lit(True).alias("old")).unionByName(
        table.read().select("month", F.lit(False).alias("old"))
    )
    counts = combined.groupBy("month").agg(
        F.count_if("old").alias("rows_before"),
        F.count_if(~F.col("old")).alias("rows_after"),
    )
    return counts.withColumn("removed", F.col("rows_before") - F.col("rows_after"))
