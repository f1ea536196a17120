"""Helpers for storing intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxlake.session import is_single_machine
from fxlake.sources.folders import Folder, ManagedFolder


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under the shared one that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fxlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return ManagedFolder(Folder(spark, checkpoint_dir), label)


def create_temp_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a scratch folder for lazily read data. It is removed when the application exits."""
    folder = create_scratch_folder(spark, label)
    folder.create()
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to a new shared folder and read it back to truncate its lineage.

    This also gives Spark accurate size statistics for choosing a join strategy.
    """
    folder = folder or create_temp_folder(rows.sparkSession, "rows")
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationCheckpoint:
    """Checkpoints the state of an iterative job. Each save deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._current: ManagedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        folder = create_temp_folder(rows.sparkSession, "state")
        saved = materialize(rows, folder)
        if self._current:
            self._current.remove()
        self._current = folder
        return saved


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a calendar, that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
    )
