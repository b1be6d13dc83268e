"""Shared fixtures: one local Spark session and the test lakes."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeaudit.session import build_session


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("lakeaudit-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    })
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def lake_small() -> str:
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def lake_tiny() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def lake_odd() -> str:
    return os.path.join(_data_dir(), "odd")


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
