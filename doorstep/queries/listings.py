"""Queries that clean listing versions and build the catalog and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import (
    ADDRESS_COLUMNS,
    COUNT_COLUMNS,
    LISTING_ID_COL,
    LISTING_KEY_COL,
    MEASURE_COLUMNS,
)
from doorstep.functions.numbers import (
    clean_number_text,
    decimal_comma_to_double,
    digits_to_double,
    parse_lenient_integer,
)
from doorstep.functions.text import empty_to_null, is_list_literal, list_literal_to_set
from doorstep.functions.times import parse_day, parse_mixed_timestamp
from doorstep.operators import history, keys, listings, reports
from doorstep.plans.incremental import (
    classify_catalog_changes,
    catalog_table,
    merge_listings,
)
from doorstep.queries.inputs import (
    CUTOFF,
    FIRST_REPORT_DAY,
    LAST_REPORT_DAY,
    read_catalog,
)
from doorstep.sources.tables import read_input, store_table
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import result_folder

EXAMPLE_LISTING = "1058412A7EE7FA3F8932BD4E72E110F73B99247A38A50271F6F86711AD24EDD2"
CATALOG_SUMMARY = (
    LISTING_ID_COL,
    "dt",
    "updated_at",
    "city",
    "cep",
    "price",
    "usable_areas",
    "bedrooms",
)


def standardize_listings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all listing versions with typed numeric, date and timestamp columns, then read them back."""
    with result_folder(spark, output, "listings") as folder:
        stored_versions = store_table(
            listings.standardize_listings(_read_listing_versions(spark, tables)), folder
        )
    return stored_versions.select(
        LISTING_ID_COL,
        "status",
        "dt",
        "created_at",
        "updated_at",
        *MEASURE_COLUMNS,
        *COUNT_COLUMNS,
    )


def lookup_listing(
    spark: SparkSession, tables: str, listing_id: str = EXAMPLE_LISTING
) -> DataFrame:
    """Return all versions of a listing. The exact-match id filter is pushed down to the scan."""
    versions = listings.standardize_listings(
        _read_listing_versions(spark, tables).filter(
            F.col(LISTING_ID_COL) == listing_id
        )
    )
    return versions.select(
        LISTING_ID_COL,
        "status",
        "dt",
        "updated_at",
        "price",
        "usable_areas",
        "bedrooms",
    )


def normalize_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize each version's free-text address and extract the digits of its postal code."""
    return listings.normalize_addresses(_read_listing_versions(spark, tables)).select(
        empty_to_null(LISTING_ID_COL).alias(LISTING_ID_COL),
        *ADDRESS_COLUMNS,
        "cep",
        listings.has_address().alias("has_address"),
    )


def parse_amenities(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each version's amenities into a sorted, deduplicated array and flag well-formed list literals."""
    return _read_listing_versions(spark, tables).select(
        empty_to_null(LISTING_ID_COL).alias(LISTING_ID_COL),
        list_literal_to_set("amenities").alias("amenities"),
        is_list_literal("amenities").alias("well_formed"),
    )


def parse_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Parse creation and update timestamps both strictly and leniently (accepting slash dates and epoch values)."""
    versions = _read_listing_versions(spark, tables)
    timestamp_columns = [
        name for name in ("created_at", "updated_at") if name in versions.columns
    ]
    raw_timestamps = F.create_map(
        *(expr for name in timestamp_columns for expr in (F.lit(name), F.col(name)))
    ).cast("map<string,string>")
    return versions.select(
        F.explode(raw_timestamps).alias("column_name", "raw_text")
    ).withColumns(
        {
            "strict_ts": parse_mixed_timestamp("raw_text"),
            "lenient_ts": parse_mixed_timestamp("raw_text", lenient=True),
        }
    )


def parse_tolerant_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Leniently parse each version's numeric strings as integers, returning null for invalid values."""
    return _read_listing_versions(spark, tables).select(
        LISTING_ID_COL,
        clean_number_text("price").alias("price_text"),
        *(
            parse_lenient_integer(name).alias(name)
            for name in ("bedrooms", "bathrooms", "floors", "ceiling_height")
        ),
        *(
            parse_lenient_integer(name, "bigint").alias(f"{name}_whole")
            for name in ("price", "floors")
        ),
    )


def repair_decimal_comma_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each version's price with both the default and decimal-comma parsers and flag repaired values."""
    prices = _read_listing_versions(spark, tables).select(
        LISTING_ID_COL,
        F.col("price").alias("raw_price"),
        digits_to_double("price").alias("default_price"),
        decimal_comma_to_double("price").alias("price"),
    )
    return prices.selectExpr(
        "*", "price IS NOT NULL AND price IS DISTINCT FROM default_price AS repaired"
    )


def current_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned catalog, which holds the latest active version of each listing."""
    return read_catalog(spark, tables)


def upsert_listings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the catalog as of the cutoff, upsert the remaining versions, and return each listing's merge outcome."""
    versions = _read_listing_versions(spark, tables)
    is_initial_load = F.coalesce(parse_day("dt") < CUTOFF.date(), F.lit(False))
    with result_folder(spark, output, "catalog", reuse=True) as folder:
        catalog = catalog_table(spark, folder)
        merge_listings(versions.filter(is_initial_load), catalog)
        initial_snapshot = catalog.read()
        merge_listings(versions.filter(~is_initial_load), catalog)
    return classify_catalog_changes(initial_snapshot, catalog.read()).select(
        *CATALOG_SUMMARY, "outcome"
    )


def extend_listing_keys(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Add new listings to a previous run's key map, preserving existing keys, then write and return it."""
    prior_keys = read_input(spark, tables, "prior_listing_keys")
    active_versions = listings.active_versions(_read_listing_versions(spark, tables))
    with result_folder(spark, output, "listing-keys", reuse=True) as folder:
        key_map = VersionedTable(spark, folder, [LISTING_ID_COL], part="'all'")
        key_map.replace_parts(
            keys.extend_key_map(
                prior_keys, active_versions, LISTING_ID_COL, LISTING_KEY_COL
            )
        )
    return key_map.read()


def listing_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the validity intervals of active listing versions."""
    with result_folder(spark, output, "history") as folder:
        return store_table(
            history.build_listing_history(_read_listing_versions(spark, tables)), folder
        )


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return all asking price changes."""
    return history.find_price_changes(
        history.build_listing_history(_read_listing_versions(spark, tables), ["price"])
    )


def daily_active_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the active listing count and mean price per state for each day of the reporting period."""
    return history.summarize_daily_active_listings(
        _read_listing_versions(spark, tables), FIRST_REPORT_DAY, LAST_REPORT_DAY
    )


def neighborhood_price_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact median prices by neighborhood, city, state and overall."""
    return reports.price_medians(
        read_catalog(spark, tables, *ADDRESS_COLUMNS, "price", "usable_areas")
    )


def _read_listing_versions(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "raw_listings")
