"""Shared fixtures for the Spark session and sample tables."""

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketbars.session import build_session
from tests.helpers import InputFolder

# The suite runs hundreds of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps use the process time zone. The session time zone has a deliberately
    # unusual offset, so tests fail if a result depends on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log"
    )
    session = build_session(
        "marketbars tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.marketbars.streaming.interval": "1 second",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path, request: pytest.FixtureRequest) -> str:
    """Return the path to the sample tables used in end-to-end tests."""
    return str(data_dir / request.config.getoption("--sample"))


@pytest.fixture
def inputs(tmp_path: Path) -> InputFolder:
    """Return an empty input folder for the test to populate."""
    return InputFolder(tmp_path / "inputs")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="subfolder of TEST_DATA_DIR to run jobs on"
    )
