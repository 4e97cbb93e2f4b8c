"""Shared fixtures: one local SparkSession and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from taxaflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="taxaflow-tests-")
    session = build_session(
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.checkpoint.dir": scratch,
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return os.path.join(data_root(), "sf0.01")
