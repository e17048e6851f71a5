"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live under the folder named by ``TEST_DATA_DIR``, which
holds ``sf0.001``, ``sf0.01`` and ``sf0.1``; the variable has no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from marketlens.session import build_session

# Collected timestamps are rendered in the process time zone; the tables hold
# UTC instants, so the tests run in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marketlens-tests-")
    session = build_session(
        "local[8]", app_name="marketlens-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.sql.warehouse.dir": f"{work}/warehouse",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlens-case-")
