"""Fixtures for the shared Spark session and the sample datasets."""

import os
from pathlib import Path

import pytest

from lakelens.session import build_session
from tests.odd_data import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Seoul",
    }
    session = build_session("lakelens-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(datasets) -> str:
    return str(datasets / "sf0.001")


@pytest.fixture(scope="session")
def small(datasets) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def medium(datasets) -> str:
    return str(datasets / "sf0.1")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> str:
    return write_corrupted_copy(small, tmp_path_factory.mktemp("odd"))
