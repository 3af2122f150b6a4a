"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import tables

_TEST_SPARK_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local Spark session. The time zone is deliberately not UTC, as results must not depend on it."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **_TEST_SPARK_SETTINGS,
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def like_a_cluster(configured) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(settings):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_folder) -> str:
    """Return the directory of sample tables with the smallest scale factor."""
    return f"{sample_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_folder) -> str:
    """Return a directory of sample tables large enough to evaluate a model or an estimate."""
    return f"{sample_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """Return a directory containing the small tables with edge-case rows added."""
    return tables.copy_with_edge_case_rows(
        small_tables, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory) -> str:
    """Return a directory of empty tables with the same schemas as the sample tables."""
    return tables.copy_as_empty_tables(small_tables, tmp_path_factory.mktemp("empty"))
