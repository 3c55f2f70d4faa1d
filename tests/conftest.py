"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from beatbook.core.session import build_session
from tests import awkward
from tests.helpers import write_warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving, to expose time-zone-dependent casts."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("beatbook tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the warehouses sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_warehouse(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def warehouse(sample_data) -> str:
    """Return the path of a warehouse large enough to train the classifiers."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out" / "put")
