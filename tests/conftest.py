from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import start_session
from playmart.warehouse.store import Warehouse
from tests import samples
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = start_session(
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("scratch"),
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog"),
            # Use a large UTC offset with DST to expose any time zone dependence.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return snapshot paths by name: two realistic, one with edge cases, and one empty."""
    return {
        "realistic": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "awkward": samples.write_edge_case_snapshot(tmp_path_factory.mktemp("awkward")),
        "empty": samples.write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["realistic", "awkward", "empty"])
def folder(request, folders) -> str:
    """Parametrize over snapshots. The edge-case one disables broadcasts to test large-table plans."""
    if request.param == "awkward":
        request.getfixturevalue("large_tables")
    return folders[request.param]


@pytest.fixture
def large_tables(spark) -> Iterator[None]:
    """Make Spark and the jobs treat every table as too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), shards=4)
