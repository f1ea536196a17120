"""Column expressions for arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside loops over arrays."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_median(values: Column) -> Column:
    """Return the interpolated median of an array without nulls, or null if it is empty."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower, upper = (
            F.get(sorted_values, F.shiftright(n, 1)) for n in (size - 1, size)
        )
        return (lower + upper) / 2

    return let(F.sort_array(values), median_of_sorted)
