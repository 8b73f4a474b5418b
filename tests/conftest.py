"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from hoopmart.session import build_session
from hoopmart.sources.warehouse import scratch_warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    rows_by_table = dict.fromkeys(made_up.odd_tables(), [])
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(scope="session")
def sample_tables(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def any_tables(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as empty_warehouse:
        yield empty_warehouse
