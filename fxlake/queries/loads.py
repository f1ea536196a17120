"""Warehouse load queries: individual steps, single loads and end-to-end pipeline runs."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import loading
from fxlake.plans import load, publish, runs
from fxlake.plans.withdraw import RevocableWarehouse
from fxlake.queries import sql
from fxlake.queries.files import write_rate_files
from fxlake.session import run_in_parallel
from fxlake.sources.csv_files import read_zone_lines
from fxlake.sources.database import DatabaseWarehouse
from fxlake.sources.datasets import read_table
from fxlake.sources.folders import Folder
from fxlake.sources.lake import Lake
from fxlake.sources.providers import RecordedProvider
from fxlake.sources.warehouse import ParquetWarehouse
from fxlake.workspace import create_scratch_folder

BAD_RUNS = (date(2024, 3, 15), date(2024, 3, 21), date(2024, 3, 28))


def warehouse_copy(spark: SparkSession, data_dir: str, table: str) -> ParquetWarehouse:
    """Create a warehouse table seeded with the rows of the given dataset table."""
    warehouse = ParquetWarehouse(create_scratch_folder(spark, table))
    warehouse.ensure()
    warehouse.append(read_table(spark, data_dir, table))
    return warehouse


def _create_targets(spark: SparkSession, data_dir: str) -> dict[str, ParquetWarehouse]:
    tables = {"primary": "stored_rates", "mirror": "mirror_rates"}
    copy_tasks = [
        partial(warehouse_copy, spark, data_dir, table) for table in tables.values()
    ]
    return dict(zip(tables, run_in_parallel(spark, copy_tasks)))


def _read_targets(targets: dict[str, ParquetWarehouse]) -> DataFrame:
    target_dfs = [
        t.read().select(F.lit(name).alias("target"), "*") for name, t in targets.items()
    ]
    return reduce(DataFrame.unionByName, target_dfs)


def quote_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each batch quote's timestamp to a date."""
    return loading.quote_day(read_table(spark, data_dir, "batch_quotes"))


QUOTE_DAYS_SQL = "SELECT * REPLACE (date::DATE AS date) FROM batch_quotes"


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the batch quotes to the warehouse schema."""
    return loading.conform_to_warehouse_schema(
        read_table(spark, data_dir, "batch_quotes")
    )


WAREHOUSE_ROWS_SQL = f"SELECT date::DATE AS date, base, currency, {sql.as_float('rate')} AS rate FROM batch_quotes"


def batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null quote dates in the batch."""
    return loading.get_batch_dates(read_table(spark, data_dir, "batch_quotes"))


BATCH_DATES_SQL = (
    "SELECT DISTINCT date::DATE AS date FROM batch_quotes WHERE date IS NOT NULL"
)


def retain_other_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose dates do not appear in the batch."""
    stored_rates = read_table(spark, data_dir, "stored_rates")
    return loading.retain_other_dates(
        stored_rates, read_table(spark, data_dir, "batch_quotes")
    )


RETAINED_ROWS_SQL = (
    f"SELECT * FROM stored_rates ANTI JOIN ({BATCH_DATES_SQL}) USING (date)"
)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the warehouse table; calling ``ensure`` again preserves its rows."""
    warehouse = warehouse_copy(spark, data_dir, "stored_rates")
    warehouse.ensure()
    return warehouse.read()


STORED_ROWS_SQL = "SELECT * FROM stored_rates"


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all batch quotes to the warehouse table without deleting existing rows."""
    warehouse = warehouse_copy(spark, data_dir, "stored_rates")
    warehouse.ensure()
    warehouse.append(read_table(spark, data_dir, "batch_quotes"))
    return warehouse.read()


APPENDED_TABLE_SQL = f"{STORED_ROWS_SQL} UNION ALL {WAREHOUSE_ROWS_SQL}"


def load_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the batch load, reporting what it would delete and insert per date."""
    stored_rates = read_table(spark, data_dir, "stored_rates")
    return loading.compute_load_impact(
        stored_rates, read_table(spark, data_dir, "batch_quotes")
    )


LOAD_IMPACT_SQL = f"""
WITH {sql.build_batch_cte("batch_quotes")},
lost AS (
    SELECT date, base, currency FROM stored_rates EXCEPT SELECT date, base, currency FROM batch),
new AS (
    SELECT date, base, currency FROM batch EXCEPT SELECT date, base, currency FROM stored_rates)
SELECT date, run_date,
       (SELECT count(DISTINCT q.run_date) - 1 FROM batch_quotes q
        WHERE q.date::DATE = d.date
          AND q.run_date NOT IN (SELECT run_date FROM batch_quotes WHERE date IS NULL)
       ) AS superseded_runs,
       (SELECT count(*) FROM stored_rates s WHERE s.date = d.date) AS deleted_rows,
       inserted_rows,
       (SELECT count(*) FROM lost WHERE lost.date = d.date) AS lost_pairs,
       (SELECT count(*) FROM new WHERE new.date = d.date) AS new_pairs
FROM (SELECT date, run_date, count(*) AS inserted_rows FROM batch GROUP BY ALL) d"""


def replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch quotes into a Parquet warehouse, overwriting the affected date partitions."""
    warehouse = warehouse_copy(spark, data_dir, "stored_rates")
    load.load_runs(read_table(spark, data_dir, "batch_quotes"), {"primary": warehouse})
    return warehouse.read()


LOADED_TABLE_SQL = (
    f"WITH {sql.build_batch_cte('batch_quotes')} {sql.loaded('stored_rates')}"
)


def replace_dates_in_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "rates",
    rejects: str | None = None,
) -> DataFrame:
    """Atomically load the batch into a database. A new table is first seeded with the stored rows.

    If ``url`` is omitted, an embedded in-memory Derby database is used, which requires local mode.
    """
    url = url or f"jdbc:derby:memory:fxlake{uuid.uuid4().hex};create=true"
    rejects_folder = (
        Folder(spark, rejects) if rejects else create_scratch_folder(spark, "rejects")
    )
    warehouse = DatabaseWarehouse(spark, url, table, rejects_folder)
    if not warehouse.exists():
        warehouse.ensure()
        warehouse.append(read_table(spark, data_dir, "stored_rates"))
    load.load_runs(read_table(spark, data_dir, "batch_quotes"), {"database": warehouse})
    return warehouse.read()


LOADED_DATABASE_SQL = (
    f"SELECT * FROM ({LOADED_TABLE_SQL}) WHERE isfinite(rate) IS NOT FALSE"
)


def load_validated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the warehouse table, rejecting runs with an invalid line."""
    warehouse = warehouse_copy(spark, data_dir, "stored_rates")
    load.load_csv(
        read_zone_lines(write_rate_files(spark, data_dir)), {"primary": warehouse}
    )
    return warehouse.read()


TABLE_LOADED_FROM_CSV_SQL = f"WITH {sql.CSV_LINES_CTE}, {sql.build_batch_cte('csv_lines')} {sql.loaded('stored_rates')}"


def load_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one merged CSV file per run and load them into the warehouse and a new mirror."""
    published_folder = create_scratch_folder(spark, "published")
    publish.publish_csv_contents(
        read_table(spark, data_dir, "rate_files"), published_folder
    )
    targets = {
        "primary": warehouse_copy(spark, data_dir, "stored_rates"),
        "mirror": ParquetWarehouse(create_scratch_folder(spark, "mirror")),
    }
    load.load_published(published_folder, targets)
    return _read_targets(targets)


TABLES_LOADED_FROM_PUBLISHED_FILES_SQL = f"""
WITH {sql.CSV_LINES_CTE}, {sql.build_batch_cte("csv_lines")}
SELECT 'primary' AS target, * FROM ({sql.loaded("stored_rates")})
UNION ALL
SELECT 'mirror', * EXCLUDE run_date FROM batch"""


def withdraw_runs(
    spark: SparkSession, data_dir: str, run_dates: Collection[date] = BAD_RUNS
) -> DataFrame:
    """Load all batch quotes, then roll back the given runs as if they had never been loaded."""
    warehouse = RevocableWarehouse(create_scratch_folder(spark, "revocable"))
    stored_rates = read_table(spark, data_dir, "stored_rates")
    warehouse.table.append(stored_rates.withColumn("run_date", F.lit(None)))
    warehouse.load(read_table(spark, data_dir, "batch_quotes"))
    warehouse.withdraw(run_dates)
    return warehouse.table.read()


TABLE_WITHOUT_BAD_RUNS_SQL = f"""
WITH good AS (FROM batch_quotes WHERE run_date NOT IN {tuple(map(str, BAD_RUNS))}),
{sql.build_batch_cte("good")}
SELECT *, NULL::DATE AS run_date FROM stored_rates ANTI JOIN batch USING (date)
UNION ALL
SELECT * FROM batch"""


def mirror_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch quotes into the primary table and then into its mirror."""
    targets = _create_targets(spark, data_dir)
    load.load_runs(read_table(spark, data_dir, "batch_quotes"), targets)
    return _read_targets(targets)


MIRRORED_TABLES_SQL = (
    f"WITH {sql.build_batch_cte('batch_quotes')} {sql.BOTH_TARGETS_SQL}"
)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 16)
) -> DataFrame:
    """Run the daily pipeline against the recorded provider and return both warehouse tables."""
    targets = _create_targets(spark, data_dir)
    requests = read_table(spark, data_dir, "fetch_requests")
    provider = RecordedProvider(read_table(spark, data_dir, "feed_responses"))
    runs.daily_run(
        run_date,
        requests,
        provider,
        Lake(create_scratch_folder(spark, "lake")),
        targets,
    )
    return _read_targets(targets)


TABLES_AFTER_DAILY_RUN_SQL = f"""
WITH {sql.RESPONSES_CTE},
answers AS (
    SELECT q.run_date, q.source, r.* EXCLUDE (run_date, source)
    FROM fetch_requests q JOIN responses r ON r.request_id = q.request_id
    WHERE q.run_date = '2024-03-16'),
payloads AS (SELECT * FROM answers WHERE accepted QUALIFY {sql.LATEST_ARRIVAL_PREDICATE}),
{sql.VALIDATED_CTE}, {sql.build_batch_cte("validated")} {sql.BOTH_TARGETS_SQL}"""


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run in one job and return both warehouse tables."""
    targets = _create_targets(spark, data_dir)
    responses = read_table(spark, data_dir, "feed_responses")
    runs.backfill(responses, Lake(create_scratch_folder(spark, "lake")), targets)
    return _read_targets(targets)


TABLES_AFTER_BACKFILL_SQL = f"WITH {sql.PAYLOADS_CTE}, {sql.VALIDATED_CTE}, {sql.build_batch_cte('validated')} {sql.BOTH_TARGETS_SQL}"


def resume_backfill(
    spark: SparkSession, data_dir: str, hold_after: date = date(2024, 3, 20)
) -> DataFrame:
    """Pause a backfill between a run's validation and load, resume it, and summarize its runs."""
    responses = read_table(spark, data_dir, "feed_responses")
    lake = Lake(create_scratch_folder(spark, "lake"))
    targets = {"primary": ParquetWarehouse(lake.root / "warehouse")}
    runs.resumable_backfill(responses, lake, targets, hold_after=hold_after)
    runs.resumable_backfill(responses, lake, targets)
    return runs.summarize_backfill(lake, targets["primary"])


BACKFILL_SUMMARY_SQL = f"""
WITH {sql.PAYLOADS_CTE}, {sql.VALIDATED_CTE}, {sql.build_batch_cte("validated")}
SELECT run_date, CASE WHEN run_date <= '2024-03-20' THEN 1 ELSE 2 END AS attempt,
       count(rate) AS quotes,
       CASE WHEN count(rate) = 0 THEN 'empty'
            WHEN count(date) < count(rate) THEN 'refused' ELSE 'loaded' END AS outcome,
       (SELECT count(*) FROM batch WHERE batch.run_date = r.run_date) AS surviving
FROM (SELECT DISTINCT run_date FROM feed_responses) r LEFT JOIN validated USING (run_date)
GROUP BY r.run_date"""
