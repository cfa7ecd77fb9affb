"""Shared fixtures: one local Spark session, the test-data folders, scratch folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy beside them)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("trendlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlens-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="trendlens-test-")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


def odd_dir() -> Path:
    """Copy of the tables with nulls, repeated rows and repeated keys."""
    return data_root() / "odd"
