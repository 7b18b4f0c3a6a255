"""Shared fixtures: one local SparkSession and the test table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

SOURCE_TABLES = ("register_info", "loan_order", "contact_info", "call_detail", "node_store")


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; named by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[8]")
               .appName("relgraph-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
