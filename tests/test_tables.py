from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fxlake.sources.tables import PartitionedTable
from tests.support import assert_rows, get_file_mtimes, march, table

SCHEMA = "value int, day date"
ROWS = [(1, march(1)), (2, march(2)), (3, None)]


@pytest.fixture
def filled(folder) -> PartitionedTable:
    partitioned_table = PartitionedTable(folder, SCHEMA, "day")
    partitioned_table.append(table(SCHEMA, ROWS))
    return partitioned_table


def add_ten(rows):
    return rows.withColumn("value", F.col("value") + 10)


def test_missing_or_new_table_is_empty(folder):
    partitioned_table = PartitionedTable(folder, SCHEMA, "day")
    assert partitioned_table.read().isEmpty()
    partitioned_table.ensure()
    assert partitioned_table.read().isEmpty()
    assert partitioned_table.read().dtypes == [("value", "int"), ("day", "date")]
    assert (
        folder.spark.read.parquet(folder.path).dtypes == partitioned_table.read().dtypes
    )
    partitioned_table.append(table(SCHEMA, ROWS))
    assert_rows(folder.spark.read.parquet(folder.path), ROWS)


def test_read_lists_only_requested_partitions(filled):
    result_df = filled.read([march(2), None, march(9)])
    assert_rows(result_df, ROWS[1:])
    assert len(result_df.inputFiles()) == 2


def test_replace_leaves_other_partitions_untouched(filled):
    mtimes_before = get_file_mtimes(f"{filled.folder.path}/day={march(1)}")
    filled.replace(table(SCHEMA, [(5, march(2))]), also=[march(2), None])
    assert_rows(filled.read(), [ROWS[0], (5, march(2))])
    assert get_file_mtimes(f"{filled.folder.path}/day={march(1)}") == mtimes_before


def test_rewrite_is_idempotent_per_change_id(filled):
    for change_id in ("first", "first", "second"):
        filled.rewrite([march(1)], add_ten, change_id)
    assert_rows(filled.read(), [(21, march(1)), *ROWS[1:]])
    assert not any((filled.folder / "_drafts").names())


def test_rewrite_can_move_rows_and_empty_a_partition(filled):
    filled.rewrite([march(1)], lambda rows: rows.withColumn("day", F.lit(march(7))))
    assert_rows(filled.read(), [(1, march(7)), *ROWS[1:]])


def test_failed_rewrite_leaves_table_unchanged(filled):
    with pytest.raises(Exception, match="no good"):
        filled.rewrite(
            [march(1)], lambda rows: rows.withColumn("value", F.raise_error("no good"))
        )
    filled.recover()
    assert_rows(filled.read(), ROWS)


def test_crash_during_publish_loses_no_rows(filled, monkeypatch):
    def fail_mid_overwrite(self, rows, also):
        for file in Path(self.folder.path, f"day={march(1)}").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_overwrite", fail_mid_overwrite)
        filled.rewrite([march(1), march(2)], add_ten, "change")
    filled.rewrite([march(1), march(2)], add_ten, "change")
    assert_rows(filled.read(), [(11, march(1)), (12, march(2)), ROWS[2]])
    filled.replace(table(SCHEMA, ROWS))
    filled.recover()
    assert_rows(filled.read(), ROWS)
