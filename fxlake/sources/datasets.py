"""Readers for a dataset's input tables, each stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake import schemas
from fxlake.session import configure

# wide_snapshots is intentionally omitted: its currency fields are inferred from its files.
DECLARED_SCHEMAS = {
    "fetch_requests": schemas.REQUEST_SCHEMA,
    "feed_responses": schemas.RESPONSE_SCHEMA,
    "raw_quotes": schemas.RAW_QUOTE_SCHEMA,
    "batch_quotes": schemas.BATCH_QUOTE_SCHEMA,
    "rate_files": schemas.RATE_FILE_SCHEMA,
    "stored_rates": schemas.WAREHOUSE_SCHEMA,
    "mirror_rates": schemas.WAREHOUSE_SCHEMA,
    "payments": schemas.PAYMENT_SCHEMA,
    "currencies": schemas.CURRENCY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, after configuring the session for the library."""
    reader = configure(spark).read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")
