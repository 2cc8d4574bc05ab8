"""Shared fixtures: one local Spark session and the test tables' folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from airport_tables import data_dir
from concourse.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="concourse-tests-")
    session = build_session(
        "concourse-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.sql.session.timeZone": "UTC", "spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return data_dir("odd")
