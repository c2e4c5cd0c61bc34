from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from basinframe.runtime import build_session, session_settings
from tests.support import LARGE_DATA_SETTINGS

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # One JVM plans and compiles thousands of small queries, so it needs extra memory.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # A time zone with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS, exclusive=False):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with small-table query plans and once with large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("large_data_plans")
