"""Data quality audits for the raw feeds and the preparation job, plus approximate traffic metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import ADDRESS_COLUMNS
from doorstep.operators import audits, history, sketches
from doorstep.queries.inputs import read_catalog, read_events
from doorstep.sources.tables import read_input, store_table
from doorstep.sources.workspace import result_folder


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows, nulls and blanks for every column of the raw events and listings."""
    events, listings = (
        audits.profile_columns(read_input(spark, tables, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("raw_events", "raw_listings")
    )
    return events.unionByName(listings)


def daily_feed_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicates, bot traffic, anonymous events, missing timestamps and late-arriving events per day."""
    return audits.audit_feed_quality(read_input(spark, tables, "raw_events"))


def event_loss_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile raw events per day: those retained by preparation and those dropped, by reason."""
    return audits.audit_dropped_events(
        read_input(spark, tables, "raw_events"),
        read_catalog(spark, tables, *ADDRESS_COLUMNS),
    )


def listing_loss_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile raw listings: those retained, those dropped by reason, and those retained despite being inactive."""
    return audits.audit_dropped_listings(
        read_input(spark, tables, "raw_listings"),
        read_input(spark, tables, "raw_events"),
    )


def leakage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the daily temporal leakage that joining events to the latest listing versions would cause."""
    price_history = history.build_listing_history(
        read_input(spark, tables, "raw_listings"), ["price"]
    )
    return history.measure_daily_leakage(
        read_events(spark, tables),
        price_history,
        read_catalog(spark, tables, "dt", "price"),
    )


def approx_session_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of sessions, users, devices and listings, per day and overall."""
    return sketches.distinct_ids_by_day(read_events(spark, tables))


def approx_rolling_reach(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate unique visitors per city over the trailing week from persisted daily sketches."""
    events = read_events(spark, tables)
    catalog = read_catalog(spark, tables, "state", "city")
    with result_folder(spark, output, "reach-sketches") as folder:
        daily_sketches = store_table(
            sketches.daily_reach_sketches(events, catalog), folder
        )
    return sketches.rolling_reach(daily_sketches)


def approx_viewed_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the price quantiles of viewed listings per city."""
    catalog = read_catalog(spark, tables, "state", "city", "price")
    return sketches.viewed_price_quantiles(read_events(spark, tables), catalog)


def approx_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Find the listings, users, devices and sessions that account for at least 1% of all events."""
    return sketches.heavy_hitters(read_events(spark, tables))
