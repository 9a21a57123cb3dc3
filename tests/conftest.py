"""Shared fixtures for the local Spark session and the test data directories."""

import multiprocessing
import os

import pytest
from pyspark.sql import SparkSession

from riskloom.operators import joins, ordered

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use a large UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark():
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    jvm_conf = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    }
    session = SparkSession.builder.config(map=SPARK_CONF | jvm_conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small tables through the large-table code paths: multiple segments and salted joins."""
    monkeypatch.setattr(ordered, "UNCUT_ROWS", 0)
    monkeypatch.setattr(ordered, "SEGMENT_ROWS_PER_ROOT", 1)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SEGMENT", 2)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
