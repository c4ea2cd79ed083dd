"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import write_tables

# Without its native library, Hadoop spawns a process for every file it writes; vfork is the cheapest way to do so.
JAVA_OPTIONS = "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m" + (
    " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # The tests run thousands of tiny jobs, so the remaining settings reduce per-job overhead.
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.make_all_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "odd", "empty"])
def tables(request):
    """Parametrize a test over realistic, edge-case and empty tables."""
    return request.getfixturevalue(f"{request.param}_tables")
