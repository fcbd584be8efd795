from __future__ import annotations

import itertools
import os

import pytest

from takerate.session import build_session
from tests.building import write_source
from tests.messy import generate_messy_rows

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark_settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def large_source(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def messy_source(spark, data_dir, tmp_path_factory) -> str:
    """Write the smallest sample dataset with a thousand edge-case rows mixed in."""
    return write_source(
        tmp_path_factory.mktemp("messy"),
        f"{data_dir}/sf0.001",
        **generate_messy_rows(1),
    )


@pytest.fixture
def make_source(spark, tmp_path):
    """Return a factory that writes rows to a new source directory; omitted tables are empty."""
    counter = itertools.count()
    return lambda **rows: write_source(tmp_path / f"source-{next(counter)}", **rows)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
