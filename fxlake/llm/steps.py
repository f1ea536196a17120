"""Intermediate operator results, checkpointed to storage that survives executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.sources.folders import Folder, ManagedFolder
from fxlake.workspace import create_scratch_folder, create_temp_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows contain full texts, so use small row groups to limit writer memory and split well.
    "parquet.block.size": str(16 << 20),
}


def write_table(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Write a new Parquet table, clean up the upstream shuffle files, and read the table back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        writer = df.write.options(**_PARQUET_OPTIONS)
        writer.parquet(folder.path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder.path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on, until the application ends."""
    return write_table(df, create_temp_folder(df.sparkSession, "kept") / "rows")


class CheckpointManager:
    """Intermediate tables under ``spark.checkpoint.dir`` that go when the block ends."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "steps")

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        return write_table(df, ManagedFolder(self._folder, "step"), *partition_by)

    def __enter__(self) -> CheckpointManager:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()
