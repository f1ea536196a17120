"""Streaming jobs that maintain tables derived from intraday quotes."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fxlake import schemas
from fxlake.analytics.intraday import rate_jumps
from fxlake.operators.cleaning import (
    filter_positive_rates,
    cast_quote_types,
    filter_valid_quotes,
)
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.sessions import bucket_arrivals, merge_sessions
from fxlake.schemas import PAIR_KEY
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.streaming.runner import deduplicate_stream, for_each_batch, for_each_update
from fxlake.workspace import materialize, create_scratch_folder


class CleanQuotes:
    """Appends cleaned quotes, dropping duplicates regardless of how late they arrive.

    The table is partitioned by batch, so a replayed batch overwrites its own partition.
    """

    def __init__(self, folder: Folder):
        schema = f"source string, {schemas.TYPED_QUOTE_SCHEMA}, batch string"
        self.table = PartitionedTable(folder, schema, "batch")

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        raw_quotes = filter_positive_rates(quotes).select(
            "source", "date", *PAIR_KEY, "rate"
        )
        return for_each_batch(
            cast_quote_types(deduplicate_stream(raw_quotes)), self._apply
        ).outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def _apply(self, quotes: DataFrame, change_id: str) -> None:
        self.table.replace_partition(change_id, quotes)


class LatestQuotes:
    """Maintains the latest valid quote per currency pair. The table is the job's only state.

    Upserts are merge-on-read: each batch appends its latest quotes and ``read`` selects the latest
    per pair, so duplicates are harmless. The table is compacted after ``compact_after`` files.
    """

    def __init__(self, folder: Folder, compact_after: int = 256):
        self.compact_after = compact_after
        schema = (
            "base string, currency string, quoted_at timestamp, source string, rate double, "
            "received_at timestamp, layer string"
        )
        self.table = PartitionedTable(folder, schema, "layer", sort_by=PAIR_KEY)

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        return for_each_batch(filter_valid_quotes(quotes), self._apply)

    def read(self) -> DataFrame:
        return _get_latest_per_pair(self.table.read()).drop("received_at")

    def _apply(self, quotes: DataFrame, change_id: str) -> None:
        def build_layer(layer: str, df: DataFrame) -> DataFrame:
            return _get_latest_per_pair(df).withColumn("layer", F.lit(layer))

        self.table.append(build_layer("recent", quotes))
        if (
            len(list((self.table.folder / "layer=recent").names("part-")))
            >= self.compact_after
        ):
            self.table.rewrite(
                ["recent", "settled"], partial(build_layer, "settled"), change_id
            )


def _get_latest_per_pair(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each pair.

    Ties are broken by latest arrival, then smallest source, then highest rate.
    """
    sort_key = F.struct(
        -F.unix_micros("quoted_at"),
        -F.unix_micros("received_at"),
        "source",
        -F.col("rate"),
    )
    latest = F.min_by(F.struct("quoted_at", "source", "rate", "received_at"), sort_key)
    return (
        quotes.groupBy(*PAIR_KEY).agg(latest.alias("best")).select(*PAIR_KEY, "best.*")
    )


class HourlyBars:
    """Maintains hourly OHLC bars per pair. Late quotes update the bar for their event time."""

    _KEY = (*PAIR_KEY, "hour_start")

    def __init__(self, folder: Folder):
        schema = (
            "base string, currency string, hour_start timestamp, quotes bigint, "
            "open_rate double, high double, low double, close_rate double, "
            "opened_at timestamp, closed_at timestamp, day date"
        )
        self.table = PartitionedTable(folder, schema, "day", sort_by=self._KEY)

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        deduplicated = deduplicate_stream(
            filter_valid_quotes(quotes).select("source", "quoted_at", *PAIR_KEY, "rate")
        )
        return for_each_update(deduplicated, self._apply)

    def read(self) -> DataFrame:
        return self.table.read().drop("opened_at", "closed_at", "day")

    def _apply(self, quotes: DataFrame, change_id: str) -> None:
        single_quote_bars = quotes.select(
            *PAIR_KEY,
            F.date_trunc("hour", "quoted_at").alias("hour_start"),
            F.lit(1).alias("quotes"),
            *(
                F.col("rate").alias(name)
                for name in ("open_rate", "high", "low", "close_rate")
            ),
            *(F.col("quoted_at").alias(name) for name in ("opened_at", "closed_at")),
            F.to_date("quoted_at").alias("day"),
        )

        def merge_bars(existing: DataFrame) -> DataFrame:
            opening = F.min(F.struct("opened_at", "open_rate"))
            closing = F.max(F.struct("closed_at", "close_rate"))
            per_hour = existing.unionByName(single_quote_bars).groupBy(
                *self._KEY, "day"
            )
            return per_hour.agg(
                F.sum("quotes").alias("quotes"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                *(opening[name].alias(name) for name in ("opened_at", "open_rate")),
                *(closing[name].alias(name) for name in ("closed_at", "close_rate")),
            )

        self.table.rewrite(
            self.table.partitions_of(single_quote_bars), merge_bars, change_id
        )


class RateAlerts:
    """Detects rate jumps between a feed's consecutive quotes of a pair, in event-time order.

    Quotes are appended to a journal that tolerates duplicates, and the streaming state tracks the
    days on which each series has quotes. A new quote triggers recomputation only for its own day
    and the series' next quoted day. Only those days and the previous quoted day are read.
    Overnight jumps are detected from opening and closing quotes. A day is scanned quote by quote
    only if its high-low range is wide enough to contain a jump.
    """

    _SERIES = ("source", *PAIR_KEY)
    _SERIES_DAY = (*_SERIES, "day")

    def __init__(self, folder: Folder, band: tuple[float, float] = (0.95, 1.05)):
        self.band = band
        quote_schema = "source string, base string, currency string, quoted_at timestamp, rate double"
        alert_schema = f"{quote_schema}, previous_at timestamp, previous_rate double"
        self._journal = PartitionedTable(
            folder / "journal", f"{quote_schema}, day date", "day", sort_by=self._SERIES
        )
        self.table = PartitionedTable(
            folder / "alerts", f"{alert_schema}, day date", "day"
        )

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        day = F.to_date("quoted_at").alias("day")
        valid = filter_valid_quotes(quotes).select(
            *self._SERIES, "quoted_at", "rate", day
        )
        days = valid.groupBy(*self._SERIES).agg(
            F.sort_array(F.collect_set("day")).alias("days")
        )
        return for_each_update(
            valid.unionByName(days, allowMissingColumns=True), self._apply
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _apply(self, updates: DataFrame, change_id: str) -> None:
        quotes = updates.filter(F.col("days").isNull())
        series_days = updates.dropna(subset="days").select(*self._SERIES, "days")
        with create_scratch_folder(updates.sparkSession, "alerts") as scratch:
            required_days = materialize(
                self._days_around(quotes, series_days), scratch / "needed"
            )
            is_stale = dict(
                required_days.groupBy("day").agg(F.bool_or("reopened")).collect()
            )
            stale_days = required_days.filter("reopened")

            def refresh(alerts: DataFrame) -> DataFrame:
                recomputed = self._jumps(
                    self._journal.read(is_stale), stale_days, scratch / "eventful"
                )
                return null_safe_join(
                    alerts, stale_days, self._SERIES_DAY, "left_anti"
                ).unionByName(recomputed)

            self._journal.append(quotes)
            self.table.rewrite(
                [day for day in is_stale if is_stale[day]], refresh, change_id
            )

    def _jumps(
        self, journal: DataFrame, stale_days: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Compute alerts for stale days. The journal must include each one's prior quoted day."""
        rate = F.col("rate")
        low = F.min("rate")
        high = F.max("rate")
        opening = F.min(F.struct("quoted_at", -rate, rate))
        daily = journal.groupBy(*self._SERIES_DAY).agg(
            *(opening[name].alias(name) for name in ("quoted_at", "rate")),
            F.max(F.struct("quoted_at", rate)).alias("closing"),
            ((low / high).between(*self.band) & (high / low).between(*self.band)).alias(
                "calm"
            ),
        )
        prev_close = F.lag("closing").over(
            Window.partitionBy(*self._SERIES).orderBy("day")
        )
        daily = daily.withColumns(
            {"previous_at": prev_close.quoted_at, "previous_rate": prev_close.rate}
        )
        is_overnight_jump = ~(rate / F.col("previous_rate")).between(*self.band)
        candidate_days = daily.filter(is_overnight_jump | ~F.col("calm")).drop(
            "closing"
        )
        candidate_days = materialize(
            null_safe_join(candidate_days, stale_days, self._SERIES_DAY, "left_semi"),
            scratch,
        )

        volatile_days = candidate_days.filter(~F.col("calm")).select(*self._SERIES_DAY)
        quotes = null_safe_join(journal, volatile_days, self._SERIES_DAY, "left_semi")
        jumps = rate_jumps(quotes, self.band).withColumn("day", F.to_date("quoted_at"))
        intraday_jumps = jumps.filter(F.to_date("previous_at") == F.col("day"))
        return intraday_jumps.unionByName(
            candidate_days.filter(is_overnight_jump).drop("calm")
        )

    def _days_around(self, quotes: DataFrame, series_days: DataFrame) -> DataFrame:
        """Return the days to read per series, flagging those to recompute as ``reopened``."""
        new_days = quotes.groupBy(*self._SERIES).agg(F.collect_set("day").alias("new"))

        def shift_days(offset: int) -> Column:
            def get_adjacent_day(day: Column) -> Column:
                return F.get(
                    "days", F.array_position("days", day).cast("int") - 1 + offset
                )

            return F.array_compact(F.transform("new", get_adjacent_day))

        series = null_safe_join(new_days, series_days, self._SERIES)
        series = series.withColumn("opened", F.array_union("new", shift_days(1)))
        required_days = series.withColumn(
            "day", F.explode(F.array_union("opened", shift_days(-1)))
        )
        is_stale = F.array_contains("opened", F.col("day")).alias("reopened")
        return required_days.select(*self._SERIES_DAY, is_stale)


class FeedSessions:
    """Sessionizes each feed's arrivals. A late arrival may merge two sessions.

    Sessions are partitioned by end date, and a batch rewrites only the partitions of sessions
    that it creates, extends or merges.
    """

    def __init__(self, folder: Folder, session_gap: timedelta = timedelta(minutes=30)):
        self.silence = session_gap
        schema = "source string, started_at timestamp, ended_at timestamp, quotes bigint, day date"
        self.table = PartitionedTable(folder, schema, "day", sort_by=["source"])

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        return for_each_batch(quotes.select("source", "received_at"), self._apply)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _apply(self, arrivals: DataFrame, change_id: str) -> None:
        def merge_batch(existing: DataFrame) -> DataFrame:
            sessions = existing.drop("day").unionByName(batch_sessions)
            return merge_sessions(sessions, self.silence).withColumn(
                "day", F.to_date("ended_at")
            )

        with create_scratch_folder(arrivals.sparkSession, "bursts") as scratch:
            batch_sessions = materialize(
                bucket_arrivals(arrivals, self.silence), scratch
            )
            candidates = self._sessions_near(batch_sessions)
            # Unaffected sessions are identical before and after the merge, so they appear twice.
            versions = (
                candidates.unionByName(merge_batch(candidates))
                .groupBy(*candidates.columns)
                .count()
            )
            changed_partitions = self.table.partitions_of(
                versions.filter(F.col("count") == 1)
            )
            self.table.rewrite(changed_partitions, merge_batch, change_id)

    def _sessions_near(self, batch_sessions: DataFrame) -> DataFrame:
        """Return stored sessions that overlap the batch's date range, padded by the session gap."""
        self.table.recover()
        bounds = F.min("started_at") - F.lit(self.silence), F.max("ended_at") + F.lit(
            self.silence
        )
        start, end = batch_sessions.agg(*map(F.to_date, bounds)).first()
        candidates = self.table.read(
            [d for d in self.table.partitions() if start and d >= start]
        )
        return candidates.filter(F.to_date("started_at") <= F.lit(end))
