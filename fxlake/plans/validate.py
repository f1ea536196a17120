"""Transform landed payloads and raw quotes into validated quotes."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions.text import strip_to_null, to_number
from fxlake.operators import cleaning, payloads
from fxlake.operators.grouping import null_safe_join
from fxlake.sources import csv_files
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotCount:
    run_date: date
    usable: int
    skipped: int


def extract_validated_quotes(snapshots: DataFrame) -> DataFrame:
    """Extract clean quotes from snapshots, with currency codes trimmed for output."""
    quotes = cleaning.clean_quotes(payloads.explode_rates(snapshots))
    return quotes.withColumns(
        {name: strip_to_null(F.col(name)) for name in schemas.PAIR_KEY}
    )


def validate(raw_payloads: DataFrame, zone: PartitionedTable) -> list[SnapshotCount]:
    """Overwrite the payloads' run date partitions in the zone with their clean quotes.

    Quotes are deduplicated within each run, across sources. Unusable snapshots are skipped and
    counted. A run with no usable snapshots keeps its previous output, whereas a run whose usable
    snapshots contain no valid rate ends up empty.
    """
    is_usable = payloads.is_usable_snapshot()
    with cached(
        payloads.parse_payloads(raw_payloads.select("run_date", "body"))
    ) as snapshots:
        run_counts = snapshots.groupBy("run_date").agg(
            F.count_if(is_usable), F.count_if(~is_usable)
        )
        counts = [SnapshotCount(*row) for row in sorted(run_counts.collect())]
        zone.replace(
            extract_validated_quotes(snapshots),
            [run.run_date for run in counts if run.usable],
        )
    for run in counts:
        log.info(
            "run %s: %d usable snapshots, %d skipped",
            run.run_date,
            run.usable,
            run.skipped,
        )
    return counts


def export_unfiltered(raw_payloads: DataFrame, zone: PartitionedTable) -> None:
    """Overwrite the payloads' run date partitions in the zone with all entries, as strings."""
    entries = payloads.explode_rates(
        payloads.parse_payloads(raw_payloads.select("run_date", "body"))
    )
    stripped = entries.withColumns(
        {name: strip_to_null(F.col(name)) for name in csv_files.COLUMNS}
    )
    zone.replace(stripped, also=zone.partitions_shared_with(raw_payloads))


def clean_with_quarantine(
    quotes: DataFrame, folder: Folder
) -> tuple[PartitionedTable, PartitionedTable]:
    """Split raw quotes into a ``clean`` and a ``quarantine`` table, and return both.

    Every input row ends up in exactly one of them. A rerun overwrites its run dates in both.
    """
    arrival_schema = "run_date date, source string, received_at timestamp"
    clean = PartitionedTable(
        folder / "clean", f"{arrival_schema}, {schemas.TYPED_QUOTE_SCHEMA}", "run_date"
    )
    quarantine_schema = f"{schemas.RAW_QUOTE_SCHEMA}, reason string"
    quarantine = PartitionedTable(folder / "quarantine", quarantine_schema, "run_date")
    with cached(cleaning.classify_quotes(quotes)) as classified:
        clean.replace(
            cleaning.get_accepted_quotes(classified),
            clean.partitions_shared_with(quotes),
        )
        rerun_partitions = quarantine.partitions_shared_with(quotes)
        quarantine.replace(cleaning.get_rejected_quotes(classified), rerun_partitions)
    return clean, quarantine


class FeedZone:
    """Validated quotes stored per feed, so that rerunning one feed does not affect the others.

    Each feed and run date holds the quotes from its latest usable attempt. An attempt with no valid
    rate writes a tombstone row with a null rate, which stops older attempts from being reapplied.
    """

    def __init__(self, folder: Folder, file_format: str = "csv"):
        attempt_schema = (
            "run_date date, source string, request_id bigint, fetched_at timestamp"
        )
        self.table = PartitionedTable(
            folder,
            f"{attempt_schema}, {schemas.TYPED_QUOTE_SCHEMA}",
            "run_date",
            sort_by=["source"],
            file_format=file_format,
            options=csv_files.DIALECT if file_format == "csv" else {},
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Merge parsed attempts into the table. The merge is idempotent and order-independent."""
        latest = payloads.get_latest_per_feed(
            payloads.filter_usable_snapshots(snapshots)
        )
        with cached(latest):
            self.table.merge(latest, self._supersede)

    def quotes(self) -> DataFrame:
        """Return every feed's current quotes."""
        stored = self._with_sources(self.table.read())
        return stored.filter(F.col("rate").isNotNull()).drop(*payloads.ARRIVAL_ORDER)

    def outputs(self) -> DataFrame:
        """Return the ``request_id`` and number of ``quotes`` for each stored feed and run date."""
        by_feed = self._with_sources(self.table.read()).groupBy(
            *schemas.FEED_RUN_KEY, "request_id"
        )
        return by_feed.agg(F.count("rate").alias("quotes"))

    @staticmethod
    def _with_sources(df: DataFrame) -> DataFrame:
        """Restore empty ``source`` strings that CSV reads as null. A source is never truly null."""
        return df.fillna("", ["source"])

    def _supersede(self, stored: DataFrame, snapshots: DataFrame) -> DataFrame:
        stored = self._with_sources(stored)
        version = F.struct(*payloads.ARRIVAL_ORDER)
        stored_versions = stored.select(
            *schemas.FEED_RUN_KEY, version.alias("held")
        ).distinct()
        updates = null_safe_join(snapshots, stored_versions, schemas.FEED_RUN_KEY)
        updates = updates.filter(F.col("held").isNull() | (version > F.col("held")))
        valid_rates = F.map_filter("rates", lambda _, rate: to_number(rate) > 0)
        quotes = updates.select(
            "*", F.explode_outer(valid_rates).alias("currency", "rate")
        )
        unchanged = null_safe_join(
            stored,
            updates.select(*schemas.FEED_RUN_KEY),
            schemas.FEED_RUN_KEY,
            "left_anti",
        )
        return unchanged.unionByName(
            cleaning.cast_quote_types(quotes.drop("rates", "held"))
        )
