import uuid

import pytest

from fxlake import schemas
from fxlake.operators.loading import replace_dates
from fxlake.plans import maintenance
from fxlake.plans.withdraw import RevocableWarehouse
from fxlake.queries.loads import replace_dates_in_database
from tests.support import NAN, assert_rows, at, get_file_mtimes, march, table

EXISTING_ROWS = [
    (march(11), "USD", "EUR", 1.0),
    (None, None, "", None),
    (march(12), "USD", "EUR", 1.25),
    (march(12), "GBP", "JPY", 144.0),
]
BATCH_ROWS = [
    (at(12, 23), "USD", "EUR ", 1.5),
    (at(13), None, "EUR", 1.75),
    (at(13), None, "EUR", 1.75),
]
EXPECTED_ROWS = EXISTING_ROWS[:2] + [
    (quoted_at.date(), *rest) for quoted_at, *rest in BATCH_ROWS
]


def filled(warehouse):
    warehouse.ensure()
    warehouse.append(table(schemas.WAREHOUSE_SCHEMA, EXISTING_ROWS))
    return warehouse


@pytest.fixture(params=["parquet", "database"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_replace_dates_matches_expected_load_result(spark):
    existing_df = table(schemas.WAREHOUSE_SCHEMA, EXISTING_ROWS)
    batch_df = table(schemas.TYPED_QUOTE_SCHEMA, BATCH_ROWS)
    assert_rows(
        replace_dates(existing_df, batch_df.select("rate", "currency", "base", "date")),
        EXPECTED_ROWS,
    )


def test_database_load_is_idempotent_for_rows_and_rejects(spark, awkward_data, folder):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    loaded_rows = replace_dates_in_database(
        spark, awkward_data, url, rejects=folder.path
    ).collect()
    rejected_rows = spark.read.parquet(folder.path).collect()
    assert_rows(
        replace_dates_in_database(spark, awkward_data, url, rejects=folder.path),
        loaded_rows,
    )
    assert_rows(spark.read.parquet(folder.path), rejected_rows)


def test_compaction_deduplicates_and_is_idempotent(spark, folder):
    rows = [*EXISTING_ROWS, (march(12), "A", "B", NAN)]
    maintenance.compact(table(schemas.WAREHOUSE_SCHEMA, rows * 2), folder / "once")
    compacted_df = spark.read.parquet((folder / "once").path).drop("month")
    assert_rows(compacted_df, rows)
    assert_rows(
        maintenance.compact(compacted_df, folder / "twice").select("removed"),
        [(0,), (0,)],
    )


def test_withdrawing_runs_restores_overwritten_rows(folder):
    warehouse = RevocableWarehouse(folder)
    original_rows = [(*row, None) for row in EXISTING_ROWS]
    warehouse.table.append(table(warehouse.table.schema, original_rows))
    run_and_quote_days = [(21, 11), (21, 12), (22, 12), (23, 12), (23, 13)]
    runs_df = table(
        schemas.BATCH_QUOTE_SCHEMA,
        [(march(run), at(day), "A", "B", 1.0) for run, day in run_and_quote_days],
    )
    warehouse.load(runs_df)

    mtimes_before = get_file_mtimes(warehouse.table.folder.path)
    warehouse.withdraw([march(22), march(30)])
    assert get_file_mtimes(warehouse.table.folder.path) == mtimes_before
    RevocableWarehouse(folder).withdraw([march(23)])
    first_run_rows = [(march(day), "A", "B", 1.0, march(21)) for day in (11, 12)]
    assert_rows(warehouse.table.read(), [original_rows[1], *first_run_rows])
    warehouse.withdraw([march(21)])
    assert_rows(warehouse.table.read(), original_rows)
    warehouse.load(runs_df)
    assert_rows(warehouse.table.read(), original_rows)
