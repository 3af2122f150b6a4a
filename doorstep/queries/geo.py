"""Queries that maintain the postal code cache and geocode listings."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import ADDRESS_COLUMNS, GEO_VALUE_COLUMNS, LISTING_ID_COL
from doorstep.operators import geocoding
from doorstep.operators.nearby import nearest_listings
from doorstep.queries.inputs import read_catalog
from doorstep.sources.csv_files import write_feed, write_sorted_csv
from doorstep.sources.geo_cache import load_cache, read_cache_csv, save_cache
from doorstep.sources.tables import read_input, store_table
from doorstep.sources.workspace import result_folder, scratch_folder


def flatten_geo_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten each geocoder response into the cache columns."""
    flattened = geocoding.flatten_responses(read_input(spark, tables, "cep_responses"))
    return flattened.select(
        "response_id", "requested_cep", "succeeded", "cep", *GEO_VALUE_COLUMNS
    )


def geo_cache_misses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the listing postal codes missing from the cache and export them as CSV for the geocoder."""
    misses = geocoding.find_cache_misses(
        _read_addresses(spark, tables), read_input(spark, tables, "cep_cache")
    )
    with result_folder(spark, output, "geocoder-requests") as folder:
        stored_misses = store_table(misses, f"{folder}/misses")
        write_sorted_csv(stored_misses, f"{folder}/export", "cep")
    return stored_misses


def refresh_geo_cache(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fill cache misses from geocoder responses, including failed lookups, and return the updated CSV cache."""
    responses = read_input(spark, tables, "cep_responses")
    with result_folder(spark, output, "geo-cache", reuse=True) as folder:
        seed_folder = scratch_folder(spark, "seed")
        write_feed(read_input(spark, tables, "cep_cache"), seed_folder)
        save_cache(
            geocoding.refresh_cache(
                read_cache_csv(spark, seed_folder),
                _read_addresses(spark, tables),
                responses,
            ),
            folder,
        )
    return load_cache(spark, folder)


def upsert_geo_cache(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert geocoder responses into the cache, save it, and return it with each postal code's merge outcome."""
    best_responses = geocoding.select_best_responses(
        read_input(spark, tables, "cep_responses")
    )
    merged = geocoding.upsert_cache(
        read_input(spark, tables, "cep_cache"), best_responses
    )
    with result_folder(spark, output, "geo-cache") as folder:
        stored_cache = store_table(merged, f"{folder}/outcomes")
        save_cache(stored_cache, folder)
    return stored_cache.drop("raw_data_json")


def geocode_with_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Look up each listing's address and coordinates in the cache, falling back to its original address."""
    geocoded = geocoding.geocode_with_fallback(
        _read_addresses(spark, tables), read_input(spark, tables, "cep_cache")
    )
    return geocoded.select(
        LISTING_ID_COL,
        "cep",
        "lookup_result",
        *ADDRESS_COLUMNS,
        "city_conflict",
        "latitude",
        "longitude",
    )


def geocode_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count geocoded listings, cache misses and address conflicts per city."""
    return geocoding.compute_geocode_coverage(geocode_with_fallback(spark, tables))


def nearby_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten nearest neighbors within two kilometres of each geocoded listing."""
    return nearest_listings(geocode_with_fallback(spark, tables))


def _read_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return read_catalog(spark, tables, *ADDRESS_COLUMNS, "zip_code")
