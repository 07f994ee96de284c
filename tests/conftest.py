"""Shared fixtures: one local Spark session and the folders of the landed tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.session import build_session
from table_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "4g", "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
