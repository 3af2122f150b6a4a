"""Read and write plain Parquet tables, optionally partitioned by day."""

import datetime
import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.columns import quoted
from doorstep.frames import create_empty_df, get_input_files, merge_schemas
from doorstep.session import few_listing_tasks
from doorstep.sources import files
from doorstep.sources.workspace import codec_for

DELIVERY = "delivery"

_SCHEMA_FILE = "_schema.json"
_WRITE_JOB_ID_PATTERN = re.compile(r".*/part-\d+-([0-9a-f-]{36}).*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TABLE_ENTRY_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_schema\.json|_temporary|spark-staging-)|\w+="
)


class UnfinishedTableError(RuntimeError):
    """Raised when a required table is missing, partially written or stale."""


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the table at ``path``, removing all existing partitions.

    The schema is saved with the data to preserve column types when the table is empty or has only null partitions.
    A directory with non-table entries raises ``FileExistsError``, so a mistyped path cannot destroy other data.
    """
    if unexpected_entries := [
        name
        for name in files.list_names(df.sparkSession, path)
        if not _TABLE_ENTRY_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is no part of a table."
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by, compression=codec_for(df))
    save_schema(df.sparkSession, path, df.schema)


def write_by_day(df: DataFrame, path: str, day: str = "dt") -> None:
    """Overwrite a table partitioned by day, rebalancing to avoid small files and split skewed days across tasks."""
    write_table(df.hint("rebalance", day), path, day)


def add_delivery(df: DataFrame, path: str, delivery_id: int, day: str = "dt") -> None:
    """Add a delivery to a table partitioned by day, leaving the files of other deliveries untouched.

    Each delivery has its own subpartition under every day for which it has rows. The write is idempotent: a retry
    or accidental rerun overwrites those subpartitions instead of adding duplicates.
    """
    delivery_df = df.withColumn(DELIVERY, F.lit(delivery_id).cast("bigint"))
    spark = df.sparkSession
    schema = delivery_df.schema
    if existing_schema := stored_schema(spark, path):
        schema = merge_schemas(existing_schema, schema)
    if schema != existing_schema:
        save_schema(spark, path, schema)
    writer = (
        delivery_df.hint("rebalance", day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, partitionBy=[day, DELIVERY])
    files.mark_finished(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed table, merging schemas across files and filling missing columns with nulls.

    If the file names show that a single job wrote all files, the saved schema is used and no Parquet footers are read.
    """
    if not files.is_finished(spark, path):
        raise UnfinishedTableError(f"{path} is missing or was not written to the end.")
    schema = stored_schema(spark, path)
    if schema is None:
        return spark.read.parquet(path, mergeSchema=True)
    df = spark.read.schema(schema).parquet(path)
    if (
        len({_WRITE_JOB_ID_PATTERN.sub(r"\1", file) for file in get_input_files(df)})
        > 1
    ):
        schema = merge_schemas(
            schema, spark.read.parquet(path, mergeSchema=True).schema
        )
        df = spark.read.schema(schema).parquet(path)
    return df.selectExpr(*map(quoted, schema.names))


def store_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path)


def read_days(
    spark: SparkSession,
    path: str,
    days: Iterable[datetime.date | None],
    day: str = "dt",
) -> DataFrame:
    """Read the given day partitions without listing the others. A ``None`` day selects the null partition."""
    if not files.is_finished(spark, path):
        raise UnfinishedTableError(f"{path} is missing or was not written to the end.")
    schema = stored_schema(spark, path) or read_table(spark, path).schema
    partition_dirs = (f"{path}/{day}={value or _NULL_PARTITION}" for value in set(days))
    existing_dirs = [
        partition_dir
        for partition_dir in partition_dirs
        if files.exists(spark, partition_dir)
    ]
    if not existing_dirs:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_dirs)
        .selectExpr(*map(quoted, schema.names))
    )


def read_parquet_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all ``*.parquet`` directories under ``root`` into one DataFrame, merging their schemas."""
    with few_listing_tasks(spark):
        return spark.read.parquet(f"{root}/*.parquet", mergeSchema=True)


def save_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Save the schema in the table directory, under a file name that scans ignore."""
    files.write_text(spark, f"{path}/{_SCHEMA_FILE}", schema.json())


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved in the table directory, or ``None`` if there is none."""
    schema_json = files.read_text(spark, f"{path}/{_SCHEMA_FILE}")
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None
