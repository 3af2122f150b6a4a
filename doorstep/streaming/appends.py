"""Streams that append one row per event to a Parquet table. They are stateless, so late data needs no handling.

Spark's file sink logs the files of each committed batch, and readers see only those, which makes appends exactly-once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorstep.columns import LISTING_ID_COL, LISTING_KEY_COL
from doorstep.functions.text import digest
from doorstep.operators.events import standardize_events
from doorstep.operators.history import join_as_of
from doorstep.operators.joins import materialize_lookup
from doorstep.sources.tables import save_schema, stored_schema
from doorstep.streaming.arrivals import checkpointed


def ingest_events(
    raw_df: DataFrame, listing_keys_df: DataFrame, path: str
) -> DataStreamWriter:
    """Standardize events whose raw listing ID maps to a key, and append them by day with that key as ``listing_id``.

    ``listing_keys_df`` is read once, when this function is called.
    """
    lookup_df = materialize_lookup(
        listing_keys_df.select(digest(LISTING_ID_COL), LISTING_KEY_COL).toDF(
            "_listing", "listing_id"
        )
    )
    matched_df = raw_df.join(
        lookup_df, digest(LISTING_ID_COL) == lookup_df["_listing"]
    ).drop("_listing")
    events_df = standardize_events(matched_df).hint("rebalance", "dt")
    return _append(events_df, path).partitionBy("dt")


def enrich_as_of(
    raw_df: DataFrame, history_df: DataFrame, path: str
) -> DataStreamWriter:
    """Append each event joined to its listing as of the event date. ``history_df`` is read once, at call time."""
    return _append(join_as_of(standardize_events(raw_df), history_df), path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of all committed batches."""
    return spark.read.schema(stored_schema(spark, path)).parquet(path)


def _append(df: DataFrame, path: str) -> DataStreamWriter:
    save_schema(df.sparkSession, path, df.schema)
    return (
        checkpointed(df, path).format("parquet").options(path=path, compression="zstd")
    )
