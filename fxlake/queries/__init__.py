"""Job entry points: functions of ``(spark, data_dir)`` that read a dataset and return a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. Most functions have a matching ``*_SQL`` constant with an equivalent DuckDB query over
the dataset's tables, which the tests use to compute the expected result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover this package's query functions for the CLI, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and function.__annotations__.get("return") == "DataFrame":
                queries[name] = function
    return queries
