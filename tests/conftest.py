"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from feedmart.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("feedmart-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="feedmart-test-")
