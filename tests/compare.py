"""Helpers for comparing query results against their reference SQL definitions."""

import datetime
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from doorstep.queries.definitions import build_query_sql


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def defined_rows(tables_dir: str, query_name: str) -> list[dict]:
    """Run the reference SQL for ``query_name`` against ``tables_dir`` and return its rows."""
    with connect(tables_dir) as connection:
        return connection.sql(build_query_sql(query_name)).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts of Python values, converting timestamps to naive UTC."""
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (tuple(row.values()) for row in collect_dicts(df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on ``df``, it shows the final adaptive plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run within the block."""

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 200, 0), 200)
        return [latest.apply(index) for index in range(latest.size())]

    plans = []
    original_mode = spark.conf.get("spark.sql.ui.explainMode")
    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    spark.conf.set("spark.sql.ui.explainMode", "formatted")
    try:
        yield plans
    finally:
        spark.conf.set("spark.sql.ui.explainMode", original_mode)
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with float tolerance. Duplicate counts and column order must also match."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert _values_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"


def _to_naive_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: dict) -> tuple[str, str]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{value:.6e}" for value in row.values() if isinstance(value, float)]
    )


def _values_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b
