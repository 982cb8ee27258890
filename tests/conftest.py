"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from loanlake.session import build_session
from table_checks import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanlake-test-")
    session = build_session(
        master="local[4]", app_name="loanlake-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "6g",
               "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024)})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="loanlake-scratch-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
