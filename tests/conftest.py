import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.store import Store
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root) -> str:
    return str(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    tables = generate_edge_case_tables(seed=int(os.environ.get("TEST_SEED", "1")))
    return write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
