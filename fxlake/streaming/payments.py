"""Streaming aggregation of payment totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fxlake.analytics.payments import join_daily_rates
from fxlake.operators.series import compute_daily_rates, pair_history_window
from fxlake.sources.folders import Folder
from fxlake.sources.tables import PartitionedTable
from fxlake.streaming.runner import deduplicate_stream, for_each_update


class PaymentTotals:
    """Daily inflow and outflow per book currency, counting each payment once however late it is.

    Redelivered payments are assumed to be exact duplicates. A payment keeps the rate applied
    on arrival, even if a later :meth:`use_rates` call corrects that rate.
    """

    _TOTALS = ("payments", "unconverted", "inflow", "outflow")

    def __init__(self, folder: Folder):
        totals_schema = (
            "date date, base string, payments bigint, unconverted bigint, "
            "inflow double, outflow double, month date"
        )
        rates_schema = (
            "date date, base string, currency string, rate double, superseded date"
        )
        self.table = PartitionedTable(
            folder / "totals", totals_schema, "month", sort_by=["date", "base"]
        )
        self._rates = PartitionedTable(folder / "rates", rates_schema, "superseded")

    def use_rates(self, stored_rates_df: DataFrame) -> None:
        """Snapshot the warehouse rates. Call before the first run, and between runs to refresh.

        Rates are partitioned by the month in which the pair's next rate superseded them, so a
        micro-batch can prune partitions whose rates expired before its earliest payment.
        """
        superseded_month = F.trunc(F.lead("date").over(pair_history_window()), "month")
        rates_df = compute_daily_rates(stored_rates_df).withColumn(
            "superseded", F.coalesce(superseded_month, F.lit(date.max))
        )
        self._rates.ensure()
        self._rates.replace(rates_df, also=self._rates.partitions())

    def writer(self, payments_df: DataFrame) -> DataStreamWriter:
        if not self._rates.folder.exists():
            raise RuntimeError("call use_rates before streaming payments")
        deduplicated_df = deduplicate_stream(
            payments_df.dropna(subset=["booked_at", "amount"]).drop("account_id")
        )
        month = F.trunc("booked_at", "month")
        return for_each_update(deduplicated_df.withColumn("month", month), self._apply)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def _apply(self, payments_df: DataFrame, change_id: str) -> None:
        months = self.table.partitions_of(payments_df)
        rates_df = self._rates.read().filter(
            F.col("superseded") >= min(months, default=date.max)
        )
        increments_df = join_daily_rates(
            payments_df, rates_df.drop("superseded")
        ).select(
            "month",
            "date",
            "base",
            F.lit(1).alias("payments"),
            F.col("rate").isNull().cast("int").alias("unconverted"),
            F.greatest(F.col("base_amount"), F.lit(0.0)).alias("inflow"),
            F.greatest(-F.col("base_amount"), F.lit(0.0)).alias("outflow"),
        )

        def update_totals(existing_df: DataFrame) -> DataFrame:
            daily_groups = existing_df.unionByName(increments_df).groupBy(
                "month", "date", "base"
            )
            return daily_groups.agg(*(F.sum(name).alias(name) for name in self._TOTALS))

        self.table.rewrite(months, update_totals, change_id)
