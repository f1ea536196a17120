"""Spark session settings that the library relies on."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    # Capturing the call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort, aggregate and broadcast zeroes a whole memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Iterative jobs and streams repeat stages, so cache generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Quotes compress well, so even a small shuffle block contains many rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Snapshots arrive as many small files; the default would pack only 32 into each task.
    "spark.sql.files.openCostInBytes": "128k",
    # Streams deduplicate arbitrarily late records, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
TASK_ROWS = 1_000_000


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session and return it.

    All date and time logic assumes UTC, so the time zone is always set. The other settings
    only affect performance and do not override values already set on the session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    settings = dict(PREFERRED_SETTINGS)
    if is_single_machine(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        settings["spark.sql.shuffle.partitions"] = cores
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "fxlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a configured session. The master comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    builder = builder.config(map=dict(settings or {}))
    return configure(builder.getOrCreate())


def object_store_settings(
    endpoint: str, access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Return settings that point ``s3a://`` paths at an S3-compatible object store.

    If no keys are given, credentials come from AWS environment variables or instance roles.
    """
    settings = {
        "endpoint": endpoint,
        "path.style.access": "true",
        "connection.ssl.enabled": str(not endpoint.startswith("http://")).lower(),
        "access.key": access_key,
        "secret.key": secret_key,
    }
    return {
        f"spark.hadoop.fs.s3a.{key}": value for key, value in settings.items() if value
    }


def estimate_task_count(spark: SparkSession, rows: int = 0) -> int:
    """Estimate the task count for work whose cost is not reflected in its input size.

    Narrow rows take many times their stored size when sorted or grouped. If the row count
    ``rows`` is given, return enough tasks to average at most ``TASK_ROWS`` rows each.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        ceil(rows / TASK_ROWS),
    )


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
