"""Maintenance jobs for the warehouse and its mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.analytics.rates import build_revision_history
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.reconcile import find_pair_differences
from fxlake.plans import maintenance
from fxlake.queries import sql
from fxlake.queries.loads import warehouse_copy
from fxlake.schemas import BATCH_QUOTE_SCHEMA, DAILY_KEY, RATE_VERSION_SCHEMA
from fxlake.sources.datasets import read_table
from fxlake.sources.tables import PartitionedTable
from fxlake.workspace import create_scratch_folder


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch quotes by date and pair; return the table with each row's merge action."""
    warehouse = warehouse_copy(spark, data_dir, "stored_rates")
    quarantine = PartitionedTable(
        create_scratch_folder(spark, "quarantine"), BATCH_QUOTE_SCHEMA, "run_date"
    )
    quotes = read_table(spark, data_dir, "batch_quotes")
    changes = maintenance.merge_corrections(quotes, warehouse, quarantine)
    return null_safe_join(warehouse.read(), changes.drop("rate"), DAILY_KEY).fillna(
        "kept", ["action"]
    )


MERGED_TABLE_SQL = f"""
WITH winners AS (
    SELECT date::DATE AS date, base, currency, {sql.as_float("rate")} AS rate
    FROM batch_quotes q
    WHERE q.date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY q.date::DATE, base, currency
        ORDER BY run_date DESC, q.date DESC, q.rate DESC) = 1)
SELECT *, 'kept' AS action FROM stored_rates ANTI JOIN winners USING (date, base, currency)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored_rates USING (date, base, currency)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored_rates USING (date, base, currency)"""


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of daily rates, partitioned by the ``valid_from`` run date."""
    versions = build_revision_history(read_table(spark, data_dir, "batch_quotes"))
    folder = create_scratch_folder(spark, "revisions")
    table = PartitionedTable(
        folder, RATE_VERSION_SCHEMA, "valid_from", sort_by=DAILY_KEY
    )
    table.replace(versions)
    return table.read()


RATE_VERSIONS_SQL = """
WITH run_values AS (
    SELECT date::DATE AS date, base, currency, run_date, max(rate) AS rate
    FROM batch_quotes
    WHERE date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL
      AND isfinite(rate) AND rate > 0
    GROUP BY ALL),
openings AS (
    SELECT * FROM run_values
    QUALIFY rate IS DISTINCT FROM
        lag(rate) OVER (PARTITION BY date, base, currency ORDER BY run_date))
SELECT date, base, currency, (row_number() OVER runs)::INT AS version, rate,
       run_date AS valid_from, lead(run_date) OVER runs AS valid_to
FROM openings
WINDOW runs AS (PARTITION BY date, base, currency ORDER BY run_date)"""


def reconcile_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates and pairs that differ between the primary table and its mirror."""
    primary_rates = read_table(spark, data_dir, "stored_rates")
    return find_pair_differences(
        primary_rates, read_table(spark, data_dir, "mirror_rates")
    )


MIRROR_DIFFERENCES_SQL = """
WITH sides AS (
    SELECT date, base, currency,
           list([rate] ORDER BY rate) FILTER (side = 1) AS ours,
           list([rate] ORDER BY rate) FILTER (side = 2) AS theirs
    FROM (SELECT *, 1 AS side FROM stored_rates UNION ALL SELECT *, 2 FROM mirror_rates)
    GROUP BY ALL)
SELECT date, base, currency,
       coalesce(len(ours), 0) AS primary_rows, coalesce(len(theirs), 0) AS mirror_rows,
       CASE WHEN theirs IS NULL THEN 'missing_in_mirror'
            WHEN ours IS NULL THEN 'only_in_mirror'
            WHEN list_sort(list_distinct(ours)) IS DISTINCT FROM list_sort(list_distinct(theirs))
                THEN 'rates_differ'
            ELSE 'copies_differ' END AS difference
FROM sides WHERE ours IS DISTINCT FROM theirs"""


def repair_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync mirror partitions that differ from the primary and report the action per date."""
    mirror = warehouse_copy(spark, data_dir, "mirror_rates")
    return maintenance.repair_mirror(
        read_table(spark, data_dir, "stored_rates"), mirror
    )


MIRROR_REPAIRS_SQL = """
WITH differing AS (
    (SELECT * FROM stored_rates EXCEPT ALL SELECT * FROM mirror_rates)
    UNION ALL
    (SELECT * FROM mirror_rates EXCEPT ALL SELECT * FROM stored_rates))
SELECT date,
       CASE WHEN m.n IS NULL THEN 'copied' WHEN p.n IS NULL THEN 'deleted'
            WHEN date IN (SELECT date FROM differing) THEN 'replaced'
            ELSE 'untouched' END AS action,
       coalesce(m.n, 0) AS rows_before, coalesce(p.n, 0) AS rows_after
FROM (SELECT date, count(*) AS n FROM stored_rates GROUP BY ALL) p
FULL JOIN (SELECT date, count(*) AS n FROM mirror_rates GROUP BY ALL) m USING (date)
WHERE date IS NOT NULL"""


def compact_stored_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the warehouse by month, dropping exact duplicates, and count the removed rows."""
    stored_rates = read_table(spark, data_dir, "stored_rates")
    return maintenance.compact(stored_rates, create_scratch_folder(spark, "compacted"))


COMPACTION_COUNTS_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS rows_before,
       count(DISTINCT (date, base, currency, rate)) AS rows_after,
       rows_before - rows_after AS removed
FROM stored_rates GROUP BY month"""
