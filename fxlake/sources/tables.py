"""Partitioned file-based tables that are updated by overwriting entire partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from io import BytesIO
from itertools import islice

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, IntegralType, StructType

from fxlake.sources.folders import Folder, ManagedFolder
from fxlake.workspace import create_empty_df

Partition = date | int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table of files with Hive-style partitioning: ``<folder>/<partition column>=<value>/``.

    Any Spark job can read it without this class. The partition column has low cardinality, such
    as calendar days, so partition lists stay small. Concurrent writers are not supported.
    """

    folder: Folder
    schema: str
    partition_by: str
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def ensure(self) -> None:
        """Create an empty table if it does not exist. An existing table is unchanged."""
        self.folder.create()
        if self.file_format == "parquet" and not any(self.folder.names()):
            # The Parquet summary file lets readers infer the schema while the table is empty.
            summary = BytesIO()
            pq.write_metadata(to_arrow_schema(self._fields), summary)
            self.folder.write("_common_metadata", summary.getvalue())

    def partitions(self) -> set[Partition]:
        """Return all partitions that have a folder, including empty ones."""
        return self._partitions_named_in(self.folder)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def partitions_shared_with(self, df: DataFrame) -> set[Partition]:
        """Return the partitions present in both the table and ``df``.

        If the table has no partitions yet, ``df`` is not evaluated.
        """
        existing_partitions = self.partitions()
        return existing_partitions and existing_partitions & self.partitions_of(df)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        spark = self.folder.spark
        if partitions is None:
            folders = (
                [self.folder] if any(self.folder.names(f"{self.partition_by}=")) else []
            )
        else:
            folders = [self.folder / self._name(p) for p in self._held(partitions)]
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = (
            spark.read.format(self.file_format)
            .schema(self._fields)
            .options(**self.options)
        )
        df = reader.option("basePath", self.folder.path).load([f.path for f in folders])
        return df.select(*self._fields.names)

    def append(self, df: DataFrame) -> None:
        """Append rows without deleting existing data."""
        self.recover()
        self._writer(self._balanced(df)).mode("append").save(self.folder.path)

    def replace(self, df: DataFrame, also: Collection[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Partitions listed in ``also`` are overwritten even if that leaves them empty.
        """
        self.recover()
        self._overwrite(self._balanced(df), also)

    def replace_partition(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, which may be empty or omit the partition column."""
        data_columns = [
            name for name in self._fields.names if name != self.partition_by
        ]
        writer = (
            df.select(*data_columns)
            .write.format(self.file_format)
            .options(**self.options)
        )
        writer.mode("overwrite").save((self.folder / self._name(partition)).path)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``.

        ``merge_fn`` must be idempotent: merging the same rows again must not change the table.
        """
        self.recover()
        if affected_partitions := self.partitions_shared_with(df):
            self.rewrite(
                affected_partitions, lambda existing_df: merge_fn(existing_df, df)
            )
        else:
            self.replace(merge_fn(self.read(()), df))

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Overwrite partitions with ``transform(existing_df)``, at most once per ``change_id``.

        The new rows are fully staged in a hidden folder before any existing data is deleted. If
        the job fails while publishing them, the next write to the table finishes publishing.
        """
        self.recover()
        change_id = change_id or uuid.uuid4().hex
        if self._receipt(change_id).exists():
            return
        existing_partitions = self._held(partitions)
        staging_folder = ManagedFolder(self.folder / "_drafts", change_id)
        self._balanced(transform(self.read(existing_partitions))).write.parquet(
            (staging_folder / "rows").path
        )
        for partition in existing_partitions:
            (staging_folder / self._name(partition)).create()
        (staging_folder / "complete").create()
        self._publish(staging_folder, change_id)
        staging_folder.remove()

    def recover(self) -> None:
        """Finish publishing any fully staged rewrite left by a failed job."""
        staging_root = self.folder / "_drafts"
        for name in staging_root.names():
            change_id = name.rpartition(".")[0]
            if (staging_root / name / "complete").exists() and not self._receipt(
                change_id
            ).exists():
                self._publish(staging_root / name, change_id)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _name(self, partition: Partition) -> str:
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else partition}"
        )

    def _held(self, partitions: Collection[Partition]) -> set[Partition]:
        return {p for p in partitions if (self.folder / self._name(p)).exists()}

    def _partitions_named_in(self, folder: Folder) -> set[Partition]:
        data_type = self._fields[self.partition_by].dataType
        if isinstance(data_type, DateType):
            parse = date.fromisoformat
        else:
            parse = int if isinstance(data_type, IntegralType) else str
        prefix = f"{self.partition_by}="
        raw_values = (name.removeprefix(prefix) for name in folder.names(prefix))
        return {
            None if value == _NULL_PARTITION else parse(value) for value in raw_values
        }

    def _receipt(self, change_id: str) -> Folder:
        return self.folder / "_applied" / change_id

    def _publish(self, staging_folder: Folder, change_id: str) -> None:
        staged_df = self.folder.spark.read.schema(self._fields).parquet(
            (staging_folder / "rows").path
        )
        self._overwrite(staged_df, self._partitions_named_in(staging_folder))
        self._receipt(change_id).create()

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema and rebalance by the partition column.

        Spark splits large partitions and coalesces small ones.
        """
        typed_df = df.select(*(F.col(f.name).cast(f.dataType) for f in self._fields))
        return typed_df.hint("rebalance", self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.sortWithinPartitions(self.partition_by, *self.sort_by).write
        writer = writer.format(self.file_format).options(**self.options)
        return writer.partitionBy(self.partition_by)

    def _overwrite(self, df: DataFrame, also: Collection[Partition]) -> None:
        folders = {partition: self.folder / self._name(partition) for partition in also}
        old_files = {
            p: folders[p] / name for p in also for name in islice(folders[p].names(), 1)
        }
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.save(self.folder.path)
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale files.
        for partition, old_file in old_files.items():
            if old_file.exists():
                self.replace_partition(partition, self.read(()))
