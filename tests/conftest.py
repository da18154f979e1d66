"""Shared pytest fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from statlake.cli import SPARK_SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST, which must not affect naive timestamps.

    Failed tasks are retried, as they would be on a cluster.
    """
    settings = {
        **SPARK_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs exercise slice and partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing generated collections of different sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward():
    """Return small edge-case tables with nulls, duplicates and malformed values, as row lists."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    """Write the edge-case tables and return their directory. Tests must treat it as read-only."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def collection(tmp_path):
    """Return a factory that writes the given tables to a per-test directory and returns its path."""
    return lambda **tables: write_tables(tmp_path / "collection", tables)


@pytest.fixture
def output(tmp_path):
    """Return a per-test output directory for jobs that run against a shared collection."""
    return str(tmp_path / "output")
