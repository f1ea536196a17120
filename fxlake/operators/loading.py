"""DataFrame transformations for loading a warehouse table.

A load overwrites whole quote dates, across all bases and currencies. Loading many runs at once
gives the same table as loading them one by one in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.grouping import keep_last
from fxlake.schemas import DAILY_KEY


def quote_day(quotes: DataFrame) -> DataFrame:
    """Truncate ``date`` to a calendar date."""
    return quotes.withColumn("date", F.to_date("date"))


def conform_to_warehouse_schema(
    quotes: DataFrame, rate_type: str = "float"
) -> DataFrame:
    """Conform typed quotes to the warehouse's four columns, by name."""
    return quote_day(quotes).select(*DAILY_KEY, F.col("rate").cast(rate_type))


def get_batch_dates(batch: DataFrame) -> DataFrame:
    """Return the distinct non-null quote dates in a batch."""
    return quote_day(batch).select("date").dropna().distinct()


def retain_other_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep stored rows whose date is not in the batch. The broadcast has one row per date."""
    return stored.join(F.broadcast(get_batch_dates(batch)), "date", "left_anti")


def append_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the conformed batch to the stored rows without deduplicating."""
    return stored.unionByName(conform_to_warehouse_schema(batch))


def replace_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored rows with every date in the batch replaced by the batch's rows."""
    return append_batch(retain_other_dates(stored, batch), batch)


def run_days(quotes: DataFrame) -> DataFrame:
    """Count ``quotes`` per run and quote date, and flag the run to load for each date.

    A run with any undated quote is ``refused`` entirely. For each date, ``wins`` marks the latest
    eligible run and ``rivals`` counts all eligible runs. The output has one row per run and date.
    """
    counts = (
        quote_day(quotes).groupBy("run_date", "date").agg(F.count("*").alias("quotes"))
    )
    is_rejected = F.bool_or(F.col("date").isNull()).over(Window.partitionBy("run_date"))
    counts = counts.withColumn("refused", is_rejected)
    eligible_run = F.when(~F.col("refused"), F.col("run_date"))
    date_window = Window.partitionBy("date")
    return counts.withColumns(
        {
            "wins": F.col("run_date").eqNullSafe(F.max(eligible_run).over(date_window)),
            "rivals": F.count(eligible_run).over(date_window),
        }
    )


def select_winning_run_quotes(
    quotes: DataFrame, winning_runs: DataFrame | None = None
) -> DataFrame:
    """Return the quotes from each date's latest eligible run, with ``date`` truncated to the day.

    ``winning_runs`` optionally supplies the precomputed ``(run_date, date)`` rows. There is
    one per calendar day, which makes them safe to broadcast.
    """
    if winning_runs is None:
        winning_runs = run_days(quotes).filter("wins")
    join_keys = ["run_date", "date"]
    return quote_day(quotes).join(
        F.broadcast(winning_runs.select(*join_keys)), join_keys, "left_semi"
    )


def compute_load_impact(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the rows and pairs that a load would delete and insert for each date it replaces."""
    winning_runs = run_days(quotes).filter("wins")
    affected_dates = winning_runs.select(
        "date", F.col("run_date").alias("winner"), "rivals"
    )
    existing = stored.select(*DAILY_KEY, F.lit(None).cast("date").alias("run_date"))
    incoming = quote_day(quotes).select(*DAILY_KEY, "run_date")
    pair_counts = (
        existing.unionByName(incoming)
        .join(F.broadcast(affected_dates), "date")
        .groupBy(*DAILY_KEY, "winner", "rivals")
        .agg(
            F.count_if(F.col("run_date").isNull()).alias("deleted"),
            F.count_if(F.col("run_date") == F.col("winner")).alias("inserted"),
        )
    )
    has_deletes = F.col("deleted") > 0
    has_inserts = F.col("inserted") > 0
    return pair_counts.groupBy(
        "date",
        F.col("winner").alias("run_date"),
        (F.col("rivals") - 1).alias("superseded_runs"),
    ).agg(
        F.sum("deleted").alias("deleted_rows"),
        F.sum("inserted").alias("inserted_rows"),
        F.count_if(has_deletes & ~has_inserts).alias("lost_pairs"),
        F.count_if(has_inserts & ~has_deletes).alias("new_pairs"),
    )


def get_latest_corrections(quotes: DataFrame, rate_type: str = "float") -> DataFrame:
    """Keep one warehouse row per date and pair, by latest run, latest quote, then highest rate."""
    keyed = quote_day(
        quotes.dropna(subset=DAILY_KEY).withColumn("quoted_at", F.col("date"))
    )
    latest = keep_last(keyed, DAILY_KEY, ["run_date", "quoted_at", "rate"])
    return conform_to_warehouse_schema(latest, rate_type)
