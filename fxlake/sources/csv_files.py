"""The CSV dialect used to exchange quotes, and strict readers for it.

The readers load files as lines of text, so a large file can be split across tasks and a
malformed line cannot corrupt adjacent records.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions.text import to_instant, to_number
from fxlake.operators.grouping import null_safe_join
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.workspace import materialize, create_empty_df

COLUMNS = ("date", "base", "currency", "rate")
HEADER = ",".join(COLUMNS)

_QUOTING_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Round-trips losslessly, except that empty strings and nulls are indistinguishable.
DIALECT = {
    **_QUOTING_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # The parser's default buffer takes longer to allocate than a small file takes to read.
    "inputBufferSize": "16384",
}

# A quoted field spanning more lines than this is treated as corrupt, not as a multiline value.
_MAX_RECORD_LENGTH = 1000
_FILE_KEY = ("run_date", "file")


def csv_zone(
    folder: Folder, data_schema: str = schemas.TYPED_QUOTE_SCHEMA
) -> PartitionedTable:
    """Return a table of CSV files with headers, partitioned by run date."""
    schema = f"run_date date, {data_schema}"
    return PartitionedTable(
        folder, schema, "run_date", file_format="csv", options=DIALECT
    )


def read_lines(folder: Folder, names: Sequence[str], run_date: Column) -> DataFrame:
    """Read the named files or subfolders as one row per ``line``, with ``file`` and ``split``."""
    if not names:
        return create_empty_df(
            folder.spark, "run_date date, file string, split bigint, line string"
        )
    reader = folder.spark.read.option("basePath", folder.path)
    return reader.text([(folder / name).path for name in names], lineSep="\n").select(
        run_date.alias("run_date"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def read_zone_lines(
    folder: Folder, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Read the lines of a zone's files, optionally limited to the given run dates."""
    partitions = csv_zone(folder).partitions() if run_dates is None else run_dates
    names = [
        name
        for day in partitions
        if any((folder / (name := f"run_date={day}")).names())
    ]
    return read_lines(folder, names, F.col("run_date").cast("date"))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into typed columns. Malformed lines and headers go to ``bad_line``."""
    line = F.col("line")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    fields = F.from_csv(
        line,
        f"{schemas.TEXT_QUOTE_SCHEMA}, misshapen string",
        {**_QUOTING_OPTIONS, "columnNameOfCorruptRecord": "misshapen"},
    )
    parsed_df = (
        lines_df.withColumn("line", stripped_line)
        .filter(line != "")
        .select("*", F.inline(F.array(fields)))
    )
    typed_df = parsed_df.withColumns(
        {"at": to_instant(F.col("date")), "value": to_number(F.col("rate"))}
    )
    is_valid = (
        F.col("misshapen").isNull()
        & (F.col("date").isNull() | F.col("at").isNotNull())
        & (F.col("rate").isNull() | F.col("value").isNotNull())
    )
    return typed_df.select(
        "run_date",
        F.when(is_valid, F.col("at")).alias("date"),
        F.when(is_valid, F.col("base")).alias("base"),
        F.when(is_valid, F.col("currency")).alias("currency"),
        F.when(is_valid, F.col("value")).alias("rate"),
        F.when(~is_valid, line).alias("bad_line"),
        "file",
    )


def parse_quote_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line from ``read_lines`` into a row, skipping one header per file.

    A valid line has four fields, with a date and rate that are parseable or empty.
    A malformed line keeps its text in ``bad_line`` and has nulls in the four typed columns.
    """
    is_header = F.col("line").isin(HEADER, f"{HEADER}\r")
    header_counts_df = lines_df.filter(is_header).groupBy(*_FILE_KEY).count()
    extra_header = F.explode(
        F.array_repeat(F.lit(HEADER), F.col("count").cast("int") - 1)
    )
    extra_headers_df = header_counts_df.select(
        *_FILE_KEY, extra_header.alias("bad_line")
    )
    return _parse_lines(lines_df.filter(~is_header)).unionByName(
        extra_headers_df, allowMissingColumns=True
    )


def parse_multiline_quotes(
    lines_df: DataFrame, scratch: Folder | None = None
) -> DataFrame:
    """Parse lines like :func:`parse_quote_lines`, but allow line breaks in quoted fields.

    The lines are parsed once and materialized in ``scratch``. Only run dates with unbalanced
    quotation marks or a duplicate header are read again.
    """
    bad_line = F.col("bad_line")
    parsed_df = materialize(_parse_lines(lines_df), scratch)
    files = parsed_df.filter(bad_line.isNotNull()).groupBy(*_FILE_KEY)
    files = files.agg(
        (
            F.bool_or(_toggles_quoting(bad_line)) | (F.count_if(bad_line == HEADER) > 1)
        ).alias("irregular")
    )
    reparse_dates = [
        day
        for (day,) in files.filter("irregular").select("run_date").distinct().collect()
    ]
    parsed_df = parsed_df.filter(~bad_line.eqNullSafe(HEADER))
    if not reparse_dates:
        return parsed_df
    needs_reparse = F.col("run_date").isin(reparse_dates)
    return parsed_df.filter(~needs_reparse).union(
        parse_quote_lines(_merge_multiline_records(lines_df.filter(needs_reparse)))
    )


def _toggles_quoting(line: Column) -> Column:
    """Check whether a line leaves a quoted field open or closes one from an earlier line."""
    return F.regexp_count(line, F.lit('"')) % 2 == 1


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record.

    The per-file window processes only one count per split, rather than every line.
    """
    marker_columns = {
        "nth": F.monotonically_increasing_id(),
        "turns": _toggles_quoting(F.col("line")),
    }
    lines_df = lines_df.withColumns(marker_columns)
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("split")
    splits_df = lines_df.groupBy(*_FILE_KEY, "split").agg(
        F.count_if("turns").alias("own")
    )
    splits_df = splits_df.withColumn(
        "earlier", F.sum("own").over(file_window) - F.col("own")
    )
    split_window = Window.partitionBy(*_FILE_KEY, "split").orderBy("nth")
    cumulative_toggles = F.col("earlier") + F.count_if("turns").over(split_window)
    record_id = F.when(
        F.col("turns") | (cumulative_toggles % 2 == 1), F.ceil(cumulative_toggles / 2)
    )
    numbered_df = materialize(
        lines_df.join(splits_df, [*_FILE_KEY, "split"]).withColumn("record", record_id)
    )

    line_counts_df = (
        numbered_df.dropna(subset="record").groupBy(*_FILE_KEY, "record").count()
    )
    numbered_df = null_safe_join(
        numbered_df,
        line_counts_df.filter(F.col("count") <= _MAX_RECORD_LENGTH),
        [*_FILE_KEY, "record"],
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "nth", "line"))).line, "\n"
    )
    multiline_df = (
        numbered_df.dropna(subset="count")
        .groupBy(*_FILE_KEY, "record")
        .agg(record_text)
    )
    single_line_df = numbered_df.filter(F.col("count").isNull()).select(
        *_FILE_KEY, "line"
    )
    return single_line_df.union(multiline_df.drop("record"))
