from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridloom.runtime import create_local_session
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with its own DST transitions to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    overridden_keys = []

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(settings):
    """Force Spark to split small inputs into many partitions, as it would at scale."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")
