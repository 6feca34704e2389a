"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from churnlab.session import build_session

TABLES = ["account_snapshots", "run_log", "model_metrics", "metric_points", "backtest_scores"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnlab-test-")
    session = build_session("local[4]", "churnlab-tests", 4, extra={
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()
