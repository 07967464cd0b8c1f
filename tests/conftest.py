"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shoplake.session import JOB_SETTINGS


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shoplake-test-", dir="/tmp")
    builder = (SparkSession.builder.master("local[8]").appName("shoplake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse")))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
