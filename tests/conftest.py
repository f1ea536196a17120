from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import SparkSession

from fxlake.session import STARTUP_SETTINGS, configure
from fxlake.sources.folders import Folder
from fxlake.sources.lake import Lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark reads and returns naive datetimes in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch / "derby.log")
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    return configure(session)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "a folder"))


@pytest.fixture
def lake(folder) -> Lake:
    return Lake(folder)


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    from tests.awkward import write_data_set

    return write_data_set(tmp_path_factory.mktemp("awkward"))
