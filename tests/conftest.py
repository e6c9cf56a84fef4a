"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
    session = build_session(
        "fleetlens-tests", master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
           "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine; a real cluster names a shared folder instead.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
