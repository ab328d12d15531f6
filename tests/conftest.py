from __future__ import annotations

import os
from pathlib import Path

import pytest

from starsieve.session import build_session
from starsieve.sources.folders import Folder
from tests.helpers import read_arrow, write_tables
from tests.skew import FIXED_TABLES, GROWING_TABLES, make_skewed_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC time zone to catch results that depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(data_root, small) -> str:
    """Return the edge-case dataset path (extra nulls, duplicates, shuffled rows), or `small` if it is missing."""
    return str(data_root / "odd") if (data_root / "odd").exists() else small


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def skewed(small, tmp_path_factory) -> str:
    tables = {name: read_arrow(small, name) for name in FIXED_TABLES}
    tables |= {
        name: make_skewed_table(read_arrow(small, name)) for name in GROWING_TABLES
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)
