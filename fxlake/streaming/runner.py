"""Helpers for building, running and replaying streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fxlake.sources.folders import Folder
from fxlake.workspace import materialize, create_scratch_folder


class StreamJob(Protocol):
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's writer. The caller sets the checkpoint and trigger, then starts it."""

    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would send every copy of a row to one task, whereas an aggregate combines
    them before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    This is replay-safe because a replayed batch keeps its original timestamp.
    """
    grouped = stream.withColumn("_seen", F.current_timestamp()).groupBy(*stream.columns)
    flagged = grouped.agg((F.min("_seen") == F.max("_seen")).alias("_new"))
    return flagged.filter("_new").drop("_new")


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handler(batch_df, change_id)`` for each micro-batch.

    The change id is unique to the batch and stays the same if it is replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def for_each_update(
    stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, for the rows that a stateful stream inserts or updates.

    Each batch is materialized first, so the state is updated once however often the batch is read.
    Those reads also use adaptive query execution, which a stateful query disables in its session.
    """

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        with create_scratch_folder(stream.sparkSession, "updates") as scratch:
            handler(materialize(batch_df, scratch), change_id)

    return for_each_batch(stream, process_batch).outputMode("update")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Resume a query from its checkpoint, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def split_into_batches(
    df: DataFrame, time_col: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split a DataFrame by time into similarly sized batches. Null times go in the first batch."""
    quantiles = [i / n_batches for i in range(n_batches)]
    bounds = df.agg(
        F.percentile_approx(time_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    bounds_reached = [
        F.when(F.col(time_col) >= bound, 1).otherwise(0) for bound in (bounds or [])[1:]
    ]
    return [df.filter(sum(bounds_reached, F.lit(0)) == i) for i in range(n_batches)]


def replay(
    job: StreamJob, folder: Folder, *batch_sequences: Sequence[DataFrame]
) -> None:
    """Replay batches through a streaming job, with one input stream per batch sequence.

    Each batch is written as Parquet files. The job stops once it has processed them and restarts
    from its checkpoint for the next batch, as it would under a scheduler.
    """
    for batches in zip(*batch_sequences, strict=True):
        streams = []
        for i, batch_df in enumerate(batches):
            input_folder = folder / f"inbox-{i}"
            batch_df.write.mode("append").parquet(input_folder.path)
            streams.append(
                folder.spark.readStream.schema(batch_df.schema).parquet(
                    input_folder.path
                )
            )
        run_until_caught_up(job.writer(*streams), folder / "checkpoint")
