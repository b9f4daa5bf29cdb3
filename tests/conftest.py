"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridload.session import build_session
from tests import awkward
from tests.support import configured, write_tables

# Lower the thresholds so that a few hundred rows exercise the large-scale code paths.
_LARGE_SCALE_CONFIG = {
    "spark.gridload.smallGroupRows": "40",
    "spark.gridload.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        "gridload tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force jobs to split large groups and use salted joins."""
    with configured(spark, _LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and ``at_scale`` configurations."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables (about 50,000 readings)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of each input table and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in awkward.generate_tables()}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
