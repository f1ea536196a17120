"""The data lake zones for quotes, under a single storage root."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fxlake import schemas
from fxlake.sources.csv_files import csv_zone
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable


@dataclass(frozen=True)
class Lake:
    """Zones partitioned by run date, so each run reads and writes only its own partitions."""

    root: Folder

    @property
    def staging(self) -> PartitionedTable:
        """The outcome of each request in a run's latest fetch, with any retained response body."""
        return PartitionedTable(
            self.root / "staging", schemas.FETCH_LOG_SCHEMA, "run_date"
        )

    @property
    def raw(self) -> PartitionedTable:
        """Each feed's full payload, sorted by source so source filters can skip Parquet pages."""
        return PartitionedTable(
            self.root / "raw", schemas.PAYLOAD_SCHEMA, "run_date", ["source"]
        )

    @property
    def unfiltered(self) -> PartitionedTable:
        """CSV with one line per payload entry, preserving the provider's original text."""
        return csv_zone(self.root / "unfiltered", schemas.TEXT_QUOTE_SCHEMA)

    @property
    def validated(self) -> PartitionedTable:
        """CSV with validated quotes that are ready to load."""
        return csv_zone(self.root / "validated")

    @property
    def batches(self) -> PartitionedTable:
        """Typed quotes in Parquet, which unlike CSV distinguishes empty strings from nulls."""
        return PartitionedTable(
            self.root / "batches", schemas.BATCH_QUOTE_SCHEMA, "run_date"
        )


def list_run_dates(
    zone: PartitionedTable, start_date: date, end_date: date
) -> list[date]:
    """List the zone's run date partitions within an inclusive range. The zone must exist."""
    if not zone.folder.exists():
        raise FileNotFoundError(f"there is no zone at {zone.folder.path}")
    return sorted(
        day for day in zone.partitions() if day and start_date <= day <= end_date
    )


def read_run_dates(
    zone: PartitionedTable, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Read one run date or an inclusive range from a zone, skipping missing partitions."""
    return zone.read(list_run_dates(zone, start_date, end_date or start_date))
