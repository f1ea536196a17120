"""Connected components: groups of currencies that are convertible through any chain of rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.components import connected_components
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.series import filter_usable_rates
from fxlake.schemas import DAILY_KEY, PAIR_KEY
from fxlake.workspace import materialize


def label_currency_components(pairs: DataFrame) -> DataFrame:
    """Label each ``(date, code)`` in ``pairs`` with the smallest code in its component."""
    self_loops = pairs.filter(F.col("base") == F.col("currency")).select(*DAILY_KEY)
    components = connected_components(pairs, PAIR_KEY, ["date"]).union(self_loops)
    codes = components.withColumn("code", F.explode(F.array("node", "component")))
    return materialize(
        codes.groupBy("date", "code").agg(F.min("component").alias("component"))
    )


def find_currency_components(rates: DataFrame) -> DataFrame:
    """Return the component label (``component``) and size (``members``) per date and code."""
    labelled = label_currency_components(filter_usable_rates(rates).select(*DAILY_KEY))
    sizes = labelled.groupBy("date", "component").agg(F.count("*").alias("members"))
    return null_safe_join(labelled, sizes, ["date", "component"])
