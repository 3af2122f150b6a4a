"""The landing zone: one folder per feed, containing the raw files as delivered."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.columns import quoted, build_string_schema
from doorstep.frames import ColumnOrName, create_empty_df
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.csv_files import (
    FEED_SUFFIX,
    SOURCE_FILE,
    Feed,
    unquote_field,
    list_feed,
)
from doorstep.sources.tables import store_table
from doorstep.sources.workspace import materialize, scratch_scope

MULTI_LINE_FEEDS = ("listings",)

_MANIFEST_SCHEMA = "path string, folder string, column_names array<string>, n_records bigint, n_null_fields bigint"
# Partition column; Spark's writer includes its name in each output folder name.
_FILE = "converted_file"


def unpack_archive(archive: DataFrame, landing_folder: str) -> None:
    """Restore archived deliveries (``file_id``, ``feed``, ``file_name``, ``content``) as files, in parallel.

    Each file is written to ``<feed>/<file_id>_<file_name>``, with the path sanitized, which prevents name collisions
    and path traversal. The content is gzip-compressed if the name contains ``.gz``.
    """
    feed = F.col("feed")
    folder = F.when(feed.rlike(r"^[a-z0-9][a-z0-9_-]{0,39}\z"), feed).otherwise(
        F.concat(F.lit("feed."), F.md5(feed))
    )
    sanitized_name = F.right(F.regexp_replace("file_name", r"[^\w.-]", "_"), F.lit(150))
    path = F.format_string("%s/%d_%s", folder, "file_id", sanitized_name).alias("name")
    file_contents = archive.select(path, F.col("content").alias("text"))
    is_gzip = F.col("name").contains(".gz")
    run_concurrently(
        archive.sparkSession,
        lambda: files.write_texts(
            file_contents.filter(is_gzip), landing_folder, compression="gzip"
        ),
        lambda: files.write_texts(file_contents.filter(~is_gzip), landing_folder),
    )


def archived_file_id(path: ColumnOrName) -> Column:
    """Extract the ``file_id`` from the path of a file written by :func:`unpack_archive`."""
    return F.regexp_extract(path, r"/(-?\d+)_[^/]*\z", 1).try_cast("bigint")


def convert_to_parquet(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    multi_line_feeds: Collection[str] = MULTI_LINE_FEEDS,
) -> DataFrame:
    """Convert each ``<feed>/<name>.csv.gz`` to ``<feed>/converted_file=<name>.parquet``, preserving its own schema.

    The schema is written next to the folder as ``<name>.ddl`` and ``<name>.json``. Files with the same header are
    written by one Spark job, so the job count scales with the number of header layouts rather than files. Output
    names are derived from input names, so a rerun overwrites the previous output.

    Returns the persisted manifest, with one row per file: its ``path``, its feed's output ``folder``,
    ``column_names``, ``n_records`` and ``n_null_fields``.
    """
    feeds = [
        name
        for name in files.list_names(spark, landing_folder, folders_only=True)
        if name[0] not in "._"
    ]
    conversions = (
        partial(
            _convert_feed,
            spark,
            f"{landing_folder}/{feed}",
            f"{output_folder}/{feed}",
            feed in multi_line_feeds,
        )
        for feed in feeds
    )
    manifest = create_empty_df(spark, StructType.fromDDL(_MANIFEST_SCHEMA))
    with scratch_scope(spark):
        for feed_manifest in run_concurrently(spark, *conversions):
            manifest = manifest.unionByName(feed_manifest)
        return store_table(manifest, f"{output_folder}/_manifest")


def _convert_feed(
    spark: SparkSession, source: str, target: str, multi_line: bool
) -> DataFrame:
    feed = Feed.scan(spark, source, multi_line)
    headers = feed.headers.withColumn("layout", F.md5(F.to_json("header")))
    # Sort by layout before materializing to enable data skipping in each layout's write job.
    records_with_layout = feed.records.join(
        headers.drop("header"), SOURCE_FILE
    ).sortWithinPartitions("layout")
    records, layouts = run_concurrently(
        spark,
        lambda: materialize(records_with_layout, "records"),
        headers.select("layout", "header").distinct().collect,
    )
    existing_outputs = set(files.list_names(spark, target))
    write_actions = [
        lambda: _write_schemas(
            headers.join(records, SOURCE_FILE, "left_semi"), layouts, target
        )
    ]
    for layout, column_names in layouts:
        write_actions.append(
            partial(
                _write_layout,
                records.filter(F.col("layout") == layout),
                column_names,
                target,
            )
        )
    run_concurrently(spark, *write_actions)

    non_null_count_sql = """size(filter(slice(fields, 1, size(header)), field -> field NOT IN ('', '""')))"""
    counts = (
        records.join(headers, SOURCE_FILE)
        .groupBy(SOURCE_FILE)
        .agg(
            F.count("*").alias("n_records"),
            F.expr(f"sum(size(header) - {non_null_count_sql}) AS n_null_fields"),
        )
    )
    file_stats = (
        list_feed(spark, source)
        .join(headers, SOURCE_FILE, "left")
        .join(counts, SOURCE_FILE, "left")
        .fillna(0)
    )
    if existing_outputs:
        # Truncate the partition of any file that is redelivered empty, so that no stale records remain.
        for (stem,) in (
            file_stats.filter("n_records = 0").select(_stem()).toLocalIterator()
        ):
            if (partition_name := f"{_FILE}={stem}.parquet") in existing_outputs:
                schema = spark.read.parquet(f"{target}/{partition_name}").schema
                create_empty_df(spark, schema).write.parquet(
                    f"{target}/{partition_name}", mode="overwrite"
                )
    return file_stats.select(
        F.col(SOURCE_FILE).alias("path"),
        F.lit(target).alias("folder"),
        F.coalesce("header", F.array()).alias("column_names"),
        "n_records",
        "n_null_fields",
    )


def _write_layout(records: DataFrame, column_names: Sequence[str], target: str) -> None:
    columns = (
        unquote_field(F.get("fields", position)).alias(name)
        for position, name in enumerate(column_names)
    )
    df = records.select(*columns, F.concat(_stem(), F.lit(".parquet")).alias(_FILE))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**files.SMALL_FILE_OPTIONS).parquet(
        target, partitionBy=_FILE, compression="snappy"
    )


def _write_schemas(
    headers: DataFrame, layouts: Sequence[tuple[str, list[str]]], target: str
) -> None:
    schema_map_args = []
    for layout, column_names in layouts:
        schema_ddl = ", ".join(f"{quoted(name)} STRING" for name in column_names)
        schema_json = build_string_schema(column_names).json()
        schema_map_args += F.lit(layout), F.create_map(
            *map(F.lit, (".ddl", schema_ddl, ".json", schema_json))
        )
    if schema_map_args:
        schemas = headers.select(
            "*",
            F.explode(F.create_map(*schema_map_args)[F.col("layout")]).alias(
                "suffix", "text"
            ),
        )
        files.write_texts(
            schemas.select(F.concat(_stem(), "suffix").alias("name"), "text"), target
        )


def _stem() -> Column:
    """Return the source file name without its suffix, URL-encoded with ``~`` in place of ``%`` to be path-safe."""
    file_name = F.substring_index(SOURCE_FILE, "/", -1)
    encoded_stem = F.replace(
        F.url_encode(F.left(file_name, F.length(file_name) - len(FEED_SUFFIX))),
        F.lit("*"),
        F.lit("%2A"),
    )
    return F.translate(encoded_stem, "%", "~")
