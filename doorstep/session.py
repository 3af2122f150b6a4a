"""Spark session setup and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The jobs are tuned for these settings, but their results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_FILE_LISTING_PARALLELISM_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_session(
    app_name: str = "doorstep", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster, memory and ``spark.checkpoint.dir`` settings come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _limit_file_listing_tasks(spark)
    return spark


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism as :func:`build_session` does, unless it is already configured."""
    config_changed = _limit_file_listing_tasks(spark)
    try:
        yield
    finally:
        if config_changed:
            spark.conf.unset(_FILE_LISTING_PARALLELISM_KEY)


def _limit_file_listing_tasks(spark: SparkSession) -> bool:
    """Limit file listing parallelism if it is not configured, and return whether the setting was changed.

    By default Spark launches one listing task per folder, which takes longer than reading small folders.
    """
    is_unset = spark.conf.get(_FILE_LISTING_PARALLELISM_KEY, None) is None
    if is_unset:
        spark.conf.set(
            _FILE_LISTING_PARALLELISM_KEY,
            max(32, 4 * spark.sparkContext.defaultParallelism),
        )
    return is_unset


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs use the cores that a large one leaves idle.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
