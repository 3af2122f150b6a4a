"""Queries that run the stages of the preparation job and report on its output tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import (
    ENRICHED_FIELDS,
    EVENT_FIELDS,
    LISTING_ID_COL,
    LISTING_KEY_COL,
    LOCATION_FIELDS,
    PROPERTY_FIELDS,
    SESSION_ID_COL,
)
from doorstep.functions.times import parse_day
from doorstep.operators import reports
from doorstep.operators.event_table import (
    SESSION_HASH_COLUMNS,
    USER_HASH_COLUMNS,
    attribute_visits,
    assign_surrogate_keys,
)
from doorstep.operators.events import filter_by_delivery_date
from doorstep.operators.listings import has_address
from doorstep.plans import dataset
from doorstep.plans.prepare import PreparationJob, require_finished
from doorstep.plans.report import report_prepared
from doorstep.plans.update import add_delivery
from doorstep.queries.inputs import (
    CUTOFF,
    FIRST_REPORT_DAY,
    LAST_REPORT_DAY,
    read_known_visits,
    read_listing_keys,
)
from doorstep.queries.listings import EXAMPLE_LISTING
from doorstep.session import run_concurrently
from doorstep.sources.csv_files import write_sorted_csv
from doorstep.sources.raw_inputs import DeliveredFiles, RawTables
from doorstep.sources.tables import (
    read_input,
    read_table,
    store_table,
    write_by_day,
    write_table,
)
from doorstep.sources.workspace import result_folder, scratch_folder


def prepare_listings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the listings table: latest active versions with a surrogate key and postal-code address."""
    with result_folder(spark, output, "prepared", reuse=True) as folder:
        PreparationJob(
            _export_feeds(RawTables(spark, tables), events=False), folder
        ).run(["listings"])
    metadata_columns = (
        LISTING_ID_COL,
        LISTING_KEY_COL,
        "dt",
        "created_at",
        "updated_at",
    )
    return read_table(spark, f"{folder}/listings").select(
        *metadata_columns, *PROPERTY_FIELDS, "description", *LOCATION_FIELDS
    )


def prepare_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the events table, partitioned by day.

    It contains the events on known listings, attributed to users and assigned surrogate keys. This stage only needs
    to know which listings exist, so the listings are written without a postal-code lookup.
    """
    with result_folder(spark, output, "prepared") as folder:

        def write_listings() -> None:
            listings = read_listing_keys(spark, tables)
            write_table(
                listings.select(LISTING_ID_COL, LISTING_KEY_COL),
                f"{folder}/listing_keys",
            )
            write_table(listings.filter(has_address()), f"{folder}/listings")

        delivered_files, _ = run_concurrently(
            spark,
            lambda: _export_feeds(RawTables(spark, tables), listings=False),
            write_listings,
        )
        PreparationJob(delivered_files, folder).run(["events"])
    return read_table(spark, f"{folder}/events").select(*EVENT_FIELDS)


def merge_enriched_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the enriched table: every prepared event joined to its listing's latest attributes."""
    with result_folder(spark, output, "prepared", reuse=True) as folder:
        PreparationJob(RawTables(spark, tables), folder).run()
    return read_table(spark, f"{folder}/enriched_events").select(*ENRICHED_FIELDS)


def prepare_data(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full preparation job from gzip CSV files and summarize the enriched table per day."""
    with result_folder(spark, output, "prepared", reuse=True) as folder:
        PreparationJob(_export_feeds(RawTables(spark, tables)), folder).run()
    return reports.enriched_summary(read_table(spark, f"{folder}/enriched_events"))


def update_prepared_data(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the data delivered before the cutoff, load the rest incrementally, and return the enriched table.

    IDs from the initial load keep their surrogate keys, although their events may be attributed to another user,
    change attributes, or be added to or removed from the table.
    """
    in_initial_load = F.coalesce(parse_day("dt") < CUTOFF.date(), F.lit(False))
    with result_folder(spark, output, "prepared", reuse=True) as folder:
        for delivery_name, row_filter in (
            ("first-load", in_initial_load),
            ("rest", ~in_initial_load),
        ):
            add_delivery(
                PreparationJob(
                    _export_feeds(RawTables(spark, tables, row_filter)), folder
                ),
                delivery_name,
            )
    return read_table(spark, f"{folder}/enriched_events").select(*ENRICHED_FIELDS)


def report_prepared_data(
    spark: SparkSession,
    tables: str | None,
    output: str | None = None,
    prepared: str | None = None,
    days: tuple[datetime.date, datetime.date] = (FIRST_REPORT_DAY, LAST_REPORT_DAY),
    day: datetime.date = LAST_REPORT_DAY,
    listing_id: str = EXAMPLE_LISTING,
) -> DataFrame:
    """Report table sizes, user and session counts, daily volumes, one day's null counts and one listing's details.

    Reads the ``prepared`` folder if given. Otherwise, runs the preparation job on the raw tables first.
    """
    with result_folder(spark, output, "report") as folder:
        if prepared is None:
            prepared = f"{folder}/prepared"
            PreparationJob(_export_feeds(RawTables(spark, tables)), prepared).run()
    return report_prepared(spark, prepared, folder, *days, day, listing_id)


def daily_event_counts(
    spark: SparkSession,
    tables: str | None,
    output: str | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Count prepared events per day of the report period and export the counts as CSV.

    Partitions outside the period are pruned. If a ``prepared`` folder is given, its events are counted and no raw
    table is read.
    """
    with result_folder(spark, output, "daily-counts") as folder:
        if prepared is None:
            known_visits, ids = read_known_visits(spark, tables)
            write_by_day(
                assign_surrogate_keys(known_visits, ids=ids).events, f"{folder}/events"
            )
        period_events = filter_by_delivery_date(
            _read_prepared_events(spark, prepared or folder),
            FIRST_REPORT_DAY,
            LAST_REPORT_DAY,
        )
        counts = store_table(reports.daily_counts(period_events), f"{folder}/counts")
        write_sorted_csv(counts, f"{folder}/export", "dt")
    return counts


def session_stats(
    spark: SparkSession, tables: str | None, prepared: str | None = None
) -> DataFrame:
    """Count the sessions and users in the prepared events, reading the ``prepared`` folder if given.

    Surrogate keys map one-to-one to IDs, so when reading raw tables this counts the IDs' 128-bit hashes and skips
    key assignment.
    """
    if prepared is not None:
        return reports.session_stats(_read_prepared_events(spark, prepared))
    known_visits, ids = read_known_visits(spark, tables)
    visits = attribute_visits(known_visits, ids=ids).visits
    return reports.session_stats(
        visits,
        ", ".join(SESSION_HASH_COLUMNS),
        ", ".join(USER_HASH_COLUMNS),
        weight="n_listed",
    )


def build_sequence_dataset(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the training dataset: keyed session sequences with point-in-time prices, split by time."""
    raw_events, raw_listings = (
        read_input(spark, tables, name) for name in ("raw_events", "raw_listings")
    )
    with result_folder(spark, output, "dataset") as folder:
        return dataset.build_sequence_dataset(raw_events, raw_listings, folder, CUTOFF)


def _export_feeds(raw_tables: RawTables, **feeds: bool) -> DeliveredFiles:
    return raw_tables.export(scratch_folder(raw_tables.spark, "delivered"), **feeds)


def _read_prepared_events(spark: SparkSession, folder: str) -> DataFrame:
    require_finished(spark, folder, ["events"])
    return read_table(spark, f"{folder}/events")
