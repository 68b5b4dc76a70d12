"""Shared Spark session and test-data locations.

The folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("plumbline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("spark.plumbline.outputDir", tempfile.mkdtemp(prefix="plumbline-test-out-"))
    s.conf.set("spark.plumbline.stateDir", tempfile.mkdtemp(prefix="plumbline-test-state-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="plumbline-test-")
