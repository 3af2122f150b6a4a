"""Raw table readers and reporting period constants shared by the queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import ADDRESS_COLUMNS
from doorstep.operators.event_table import (
    VisitIds,
    filter_known_listing_events,
    split_visit_ids,
)
from doorstep.operators.events import standardize_events
from doorstep.operators.listings import (
    CATALOG_SOURCES,
    current_listings,
    has_address,
    keyed_listings,
)
from doorstep.sources.tables import read_input

FIRST_REPORT_DAY = datetime.date(2024, 2, 1)
LAST_REPORT_DAY = datetime.date(2024, 3, 1)

# Models train on data before this timestamp, and incremental jobs treat later rows as the new delivery.
CUTOFF = datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC)


def read_events(spark: SparkSession, tables: str) -> DataFrame:
    """Read and standardize all events."""
    return standardize_events(read_input(spark, tables, "raw_events"))


def read_catalog(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read each listing's latest active version from the given raw ``columns`` (default: ``CATALOG_SOURCES``)."""
    return current_listings(
        read_input(spark, tables, "raw_listings"), columns or CATALOG_SOURCES
    )


def read_listing_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return each active listing's surrogate key and the raw address columns that ``has_address`` checks."""
    return keyed_listings(
        read_input(spark, tables, "raw_listings"), wanted=ADDRESS_COLUMNS
    )


def read_known_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the standardized events whose listing has a surrogate key."""
    listings = read_listing_keys(spark, tables)
    return filter_known_listing_events(
        read_input(spark, tables, "raw_events"),
        listings,
        listings.filter(has_address()),
    )


def read_known_visits(spark: SparkSession, tables: str) -> tuple[DataFrame, VisitIds]:
    """Read the same events as :func:`read_known_events`, returning their string visit ids separately."""
    listings = read_listing_keys(spark, tables)
    events, visit_ids = split_visit_ids(read_input(spark, tables, "raw_events"))
    return (
        filter_known_listing_events(events, listings, listings.filter(has_address())),
        visit_ids,
    )
