"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fxlake.sources.datasets import DECLARED_SCHEMAS
from fxlake.workspace import create_local_df

TABLES = (*DECLARED_SCHEMAS, "wide_snapshots")
NAN, INF = float("nan"), float("inf")


def march(day: int) -> date:
    """Return a date in March 2024 (day 1 is a Friday). Out-of-range days roll into other months."""
    return date(2024, 3, 1) + timedelta(days=day - 1)


def at(day: int, hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp for the given day and time, where day 1 is 2024-03-01."""
    return datetime(2024, 3, 1) + timedelta(
        day - 1, seconds, hours=hours, minutes=minutes
    )


def make_snapshot_json(quote_date: object, rates: object, base: str = "USD") -> str:
    return json.dumps({"date": str(quote_date), "base": base, "rates": rates}, indent=2)


def table(schema: str, rows: Iterable) -> DataFrame:
    return create_local_df(SparkSession.active(), rows, schema)


def assert_rows(actual: DataFrame, expected: Iterable) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. NaNs compare equal."""

    def count_rows(rows: Iterable) -> Counter:
        return Counter(
            tuple(NAN if value != value else value for value in row) for row in rows
        )

    actual_counts = count_rows(actual.collect())
    expected_counts = count_rows(expected)
    unexpected = (actual_counts - expected_counts).most_common(5)
    missing = (expected_counts - actual_counts).most_common(5)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}, missing: {missing}"


def get_file_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL query against a dataset's tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _cast_maps_to_strings(arrow_table: pa.Table) -> pa.Table:
    for index, field in enumerate(arrow_table.schema):
        if pa.types.is_map(field.type):
            json_values = [
                json.dumps(entries and sorted(entries))
                for entries in arrow_table[index].to_pylist()
            ]
            arrow_table = arrow_table.set_column(
                index, field.name, pa.array(json_values, pa.string())
            )
    return arrow_table


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Tolerance applies only to doubles."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _cast_maps_to_strings(actual), _cast_maps_to_strings(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    columns = [
        name for name in actual.column_names if name not in double_columns
    ] + double_columns
    sort_keys = [(name, "ascending") for name in columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in columns:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(actual_col.type):
            rtol = tolerance if name in double_columns else 0
            is_equal &= np.isclose(
                actual_col, expected_col, rtol=rtol, atol=rtol / 1000, equal_nan=True
            )
        else:
            is_equal &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(~is_equal)[:3]
        assert not mismatch_indices.size, (
            name,
            [
                arrow_table.take(mismatch_indices).to_pylist()
                for arrow_table in (actual, expected)
            ],
        )
