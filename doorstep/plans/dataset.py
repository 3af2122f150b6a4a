"""Build the model-ready dataset: integer-keyed session sequences with point-in-time listing prices."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import ADDRESS_COLUMNS, LISTING_ID_COL, LISTING_KEY_COL
from doorstep.functions.times import to_utc_date
from doorstep.operators.event_table import (
    assign_surrogate_keys,
    filter_known_listing_events,
    split_visit_ids,
)
from doorstep.operators.history import join_as_of, build_listing_history
from doorstep.operators.listings import has_address, keyed_listings
from doorstep.operators.sessions import split_name, whole_sequences
from doorstep.session import run_concurrently
from doorstep.sources.tables import read_table, write_table
from doorstep.sources.workspace import scratch_scope


def build_sequence_dataset(
    raw_events: DataFrame,
    raw_listings: DataFrame,
    output_dir: str,
    cutoff: datetime.datetime,
) -> DataFrame:
    """Write ``sequences``, partitioned into ``train`` and ``test`` at ``cutoff``, and the three key mapping tables."""
    spark = raw_events.sparkSession
    with scratch_scope(spark):
        listings = keyed_listings(raw_listings, wanted=ADDRESS_COLUMNS)
        listing_keys = listings.select(LISTING_ID_COL, LISTING_KEY_COL)
        history = build_listing_history(raw_listings, ["price"]).join(
            listing_keys.toDF(LISTING_ID_COL, "listing_id"), LISTING_ID_COL
        )
        prices = history.drop(LISTING_ID_COL)
        events, ids = split_visit_ids(raw_events)
        keyed = assign_surrogate_keys(
            filter_known_listing_events(
                events, listing_keys, listings.filter(has_address())
            ),
            ids=ids,
        )
        sequences = _priced_sequences(keyed.events, prices).withColumn(
            "split_name", split_name("started_at", cutoff)
        )
        run_concurrently(
            spark,
            lambda: write_table(
                sequences, f"{output_dir}/sequences", partition_by="split_name"
            ),
            lambda: write_table(listing_keys, f"{output_dir}/listing_keys"),
            lambda: write_table(keyed.user_keys, f"{output_dir}/user_keys"),
            lambda: write_table(keyed.session_keys, f"{output_dir}/session_keys"),
        )
    return read_table(spark, f"{output_dir}/sequences")


def _priced_sequences(events: DataFrame, prices: DataFrame) -> DataFrame:
    timestamped_events = events.filter(F.isnotnull("event_ts")).select(
        "session_id",
        "user_id",
        "listing_id",
        "event_ts",
        to_utc_date("event_ts").alias("day"),
    )
    events_with_price = join_as_of(timestamped_events, prices, "listing_id", "day")
    return whole_sequences(
        events_with_price, "session_id", ["listing_id", "user_id", "price"]
    ).selectExpr(
        "session_id",
        "entries[0].user_id AS user_id",
        "entries[0].event_ts AS started_at",
        "entries.listing_id AS listing_ids",
        "entries.price AS prices",
    )
