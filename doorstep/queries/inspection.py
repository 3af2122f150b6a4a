"""Queries that run individual steps of the preparation job in isolation for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import (
    ADDRESS_COLUMNS,
    DEVICE_ID_COL,
    ID_COLUMNS_BY_ENTITY,
    LISTING_ID_COL,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.functions.numbers import number_or_zero
from doorstep.operators import geocoding, identity, keys, listings, reports
from doorstep.operators.similarity import NUMERIC_FEATURES
from doorstep.queries.inputs import read_catalog, read_events, read_known_events
from doorstep.sources.geo_cache import conform_to_cache_schema
from doorstep.sources.tables import read_input


def status_exclude(spark: SparkSession, tables: str) -> DataFrame:
    """Return published listing versions: those with a status other than draft or blocked."""
    published = listings.published_versions(
        listings.standardize_listings(read_input(spark, tables, "raw_listings"))
    )
    return published.select(LISTING_ID_COL, "status", "dt", "updated_at", "price")


def require_address(spark: SparkSession, tables: str) -> DataFrame:
    """Return listings that have the state, city and neighborhood required by the listing table."""
    return read_catalog(spark, tables, *ADDRESS_COLUMNS, "zip_code").filter(
        listings.has_address()
    )


def geo_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listings from :func:`require_address` with cached addresses, without refreshing the cache."""
    return geocoding.replace_addresses(
        require_address(spark, tables),
        conform_to_cache_schema(read_input(spark, tables, "cep_cache")),
    )


def geo_negative_cache(spark: SparkSession, tables: str) -> DataFrame:
    """Report the missing postal codes a refresh would cache as failures and the listings left without an address."""
    misses = geocoding.find_cache_misses(
        require_address(spark, tables), read_input(spark, tables, "cep_cache")
    )
    failures = geocoding.select_best_responses(
        read_input(spark, tables, "cep_responses")
    ).filter(geocoding.is_failed_lookup())
    return misses.join(failures, "cep", "left_semi")


def numeric_fill_zero(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's numeric similarity features, filling missing values with 0."""
    catalog = read_catalog(spark, tables, *NUMERIC_FEATURES)
    return catalog.select(
        LISTING_ID_COL, *(number_or_zero(name).alias(name) for name in NUMERIC_FEATURES)
    )


def known_listing_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the events used for identity resolution. ``listing_id`` is null if the listing has no address."""
    return read_known_events(spark, tables).select(
        "listing_id",
        USER_ID_COL,
        DEVICE_ID_COL,
        SESSION_ID_COL,
        "event_type",
        "dt",
        "event_ts",
    )


def device_user_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Fill missing event users from each device's earliest login, including on shared devices."""
    unified = identity.unify_users(
        read_events(spark, tables), identity.IdentityRule(max_users=0)
    )
    return unified.select(
        USER_ID_COL, DEVICE_ID_COL, SESSION_ID_COL, "collector_ts", "unified_user_id"
    )


def row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows in the raw tables, the catalog, the identity map and the key maps built from the events."""
    events = read_events(spark, tables)
    dfs_by_name = {
        "raw_events": events,
        "raw_listings": read_input(spark, tables, "raw_listings"),
        "catalog": read_catalog(spark, tables, "dt"),
        "identities": identity.resolve_identities(events),
    }
    count_exprs = (
        F.count_if(F.col("kind") == entity).alias(f"{entity}_keys")
        for entity in ID_COLUMNS_BY_ENTITY
    )
    key_counts = (
        keys.distinct_ids(events, ID_COLUMNS_BY_ENTITY)
        .agg(*count_exprs)
        .unpivot([], None, "table_name", "n_rows")
    )
    return reports.row_counts(dfs_by_name).unionByName(key_counts)


def ordered_preview(spark: SparkSession, tables: str, days: int = 150) -> DataFrame:
    """Return daily event counts for the first ``days`` delivery dates, sorted by date."""
    return (
        reports.daily_counts(read_events(spark, tables))
        .dropna()
        .orderBy("dt")
        .limit(days)
    )
