"""Read and write files with custom names on the executors.

Spark's writers generate their own file names, so these are written through Arrow's file systems.
A file becomes visible only once it is complete, and task retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.text import safe_file_name
from fxlake.session import estimate_task_count
from fxlake.sources.folders import Folder
from fxlake.sources.task_folder import SerializableFolder
from fxlake.workspace import create_empty_df

_COPY_BUFFER_BYTES = 8 << 20
_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, run_date date"


def _for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(**row)
            yield pa.record_batch({"done": [batch.num_rows]})

    repartitioned_df = df.repartition(estimate_task_count(df.sparkSession), "name")
    repartitioned_df.mapInArrow(process_batches, "done bigint").write.format(
        "noop"
    ).mode("append").save()


def write_documents(documents_df: DataFrame, folder: Folder) -> None:
    """Write each ``(run_date, name, content)`` row to ``run_date=<date>/<name>``, byte for byte.

    A name that would create a hidden file or escape the folder is replaced with its digest.
    """
    target = SerializableFolder.created(folder)

    def write_file(name: str, content: bytes) -> None:
        with target.open_new(name) as stream:
            stream.write(content)

    run_date = F.col("run_date").cast("string")
    file_name = safe_file_name(F.col("name"))
    relative_path = F.format_string("run_date=%s/%s", run_date, file_name)
    _for_each_row(
        documents_df.select(
            relative_path.alias("name"), F.col("content").cast("binary")
        ),
        write_file,
    )


def read_documents(folder: Folder) -> DataFrame:
    """Read each file in the folder's run date partitions as a ``(run_date, name, content)`` row."""
    if not any(folder.names("run_date=")):
        return create_empty_df(
            folder.spark, "run_date date, name string, content string"
        )
    files_df = (
        folder.spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder.path)
    )
    return files_df.select(
        "run_date",
        F.substring_index("path", "/", -1).alias("name"),
        F.col("content").cast("string"),
    )


def _copy_lines(source: pa.NativeFile, target: pa.NativeFile, header: bytes) -> None:
    last_chunk = source.read(_COPY_BUFFER_BYTES)
    first_line, _, rest = last_chunk.partition(b"\n")
    last_chunk = rest if first_line.removesuffix(b"\r") == header else last_chunk
    target.write(last_chunk)
    while chunk := source.read(_COPY_BUFFER_BYTES):
        target.write(last_chunk := chunk)
    if last_chunk and not last_chunk.endswith(b"\n"):
        target.write(b"\n")


def concatenate_parts(
    files_df: DataFrame, parts_folder: Folder, output_folder: Folder, header: str
) -> None:
    """For each ``(name, subfolder)`` row, concatenate the subfolder's part files into ``name``.

    The header is written once, whether or not the parts include it. Writing a single file cannot
    be parallelized, so the task that writes it only copies bytes.
    """
    source = SerializableFolder.created(parts_folder)
    target = SerializableFolder.created(output_folder)

    def concatenate(name: str, subfolder: str) -> None:
        with target.open_new(name) as stream:
            stream.write(f"{header}\n".encode())
            for path in source.data_files(subfolder):
                with source.store.open_input_stream(path) as part:
                    _copy_lines(part, stream, header.encode())

    _for_each_row(files_df.select("name", "subfolder"), concatenate)
