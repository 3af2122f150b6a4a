"""Queries that read and convert files from the ``landing_files`` archive and read daily partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.columns import (
    EVENT_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.frames import create_empty_df
from doorstep.operators.audits import profile_columns
from doorstep.queries.inputs import LAST_REPORT_DAY, read_events
from doorstep.sources.csv_files import SOURCE_FILE, Feed
from doorstep.sources.landing import (
    MULTI_LINE_FEEDS,
    archived_file_id,
    convert_to_parquet,
    unpack_archive,
)
from doorstep.sources.tables import (
    read_days,
    read_input,
    read_parquet_folders,
    write_by_day,
)
from doorstep.sources.workspace import result_folder, scratch_folder


def read_listing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read the delivered listing files as string columns. Quoted fields may span multiple lines."""
    return _read_archived_feed(spark, tables, "listings", LISTING_COLUMNS)


def read_event_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read the delivered event files as string columns, one record per line."""
    return _read_archived_feed(spark, tables, "events", EVENT_COLUMNS)


def convert_files_to_parquet(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert each delivered file to a separate Parquet folder and return the manifest."""
    manifest = _convert_archive(spark, tables, output)
    return manifest.select(
        "file_id", "feed", "column_names", "n_records", "n_null_fields"
    )


def scan_merged_schemas(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Read each feed's converted Parquet folders with a merged schema and count non-null values per column."""
    feeds = (
        _convert_archive(spark, tables, output)
        .filter("n_records > 0")
        .select("feed", "folder")
        .distinct()
        .collect()
    )
    report = create_empty_df(
        spark,
        StructType.fromDDL(
            "feed string, column_name string, n_rows bigint, n_filled bigint"
        ),
    )
    for feed, folder in feeds:
        profile = profile_columns(read_parquet_folders(spark, folder))
        report = report.union(
            profile.select(
                F.lit(feed), "column_name", "n_rows", F.expr("n_rows - n_null")
            )
        )
    return report


def read_day_partition(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all events partitioned by day, then read only the partition for the last report day."""
    with result_folder(spark, output, "events") as folder:
        write_by_day(read_events(spark, tables), folder)
    return read_days(spark, folder, [LAST_REPORT_DAY]).select(
        LISTING_ID_COL, USER_ID_COL, SESSION_ID_COL, "event_type", "event_ts"
    )


def _read_archived_feed(
    spark: SparkSession, tables: str, feed: str, columns: Sequence[str]
) -> DataFrame:
    landing_folder = scratch_folder(spark, "landing")
    unpack_archive(
        read_input(spark, tables, "landing_files").filter(F.col("feed") == feed),
        landing_folder,
    )
    records = Feed.scan(
        spark, f"{landing_folder}/{feed}", multi_line=feed in MULTI_LINE_FEEDS
    ).select(columns)
    return records.select(archived_file_id(SOURCE_FILE).alias("file_id"), *columns)


def _convert_archive(spark: SparkSession, tables: str, output: str | None) -> DataFrame:
    archive = read_input(spark, tables, "landing_files")
    with result_folder(spark, output, "converted", reuse=True) as folder:
        landing_folder = scratch_folder(spark, "landing")
        unpack_archive(archive, landing_folder)
        manifest = convert_to_parquet(spark, landing_folder, folder)
    return manifest.withColumn("file_id", archived_file_id("path")).join(
        archive.select("file_id", "feed"), "file_id"
    )
