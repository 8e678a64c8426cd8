"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from playmart.session import create_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "playmart-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="playmart-tests-"),
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="playmart-catalog-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")
