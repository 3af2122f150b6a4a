"""Clean and deduplicate raw listing versions into a catalog with one row per listing."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import (
    ADDRESS_COLUMNS,
    COUNT_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    LISTING_KEY_COL,
    MEASURE_COLUMNS,
    quoted,
)
from doorstep.frames import apply_column_rules
from doorstep.functions.numbers import (
    decimal_comma_to_double,
    digits_to_double,
    truncate_to_int,
)
from doorstep.functions.text import (
    empty_to_null,
    list_literal_to_set,
    normalize_text,
    extract_postal_digits,
)
from doorstep.functions.times import parse_day, parse_instant, parse_mixed_timestamp
from doorstep.operators.ordering import number_rows

ACTIVE = "ACTIVE"
UNPUBLISHED = ("DRAFT", "BLOCKED")
VERSION = "_version"

# Raw source columns used to build the catalog.
CATALOG_SOURCES = (
    "dt",
    "created_at",
    "updated_at",
    *ADDRESS_COLUMNS,
    "zip_code",
    "price",
    "usable_areas",
    "total_areas",
    "bathrooms",
    "bedrooms",
    "suites",
    "parking_spaces",
    "amenities",
    "unit_type",
)


def standardize_listings(raw_df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Replace empty strings with null and parse the numeric, date and timestamp columns that are present."""
    return type_columns(raw_df.replace("", None), decimal_comma)


def type_columns(raw_df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Parse the numeric, date and timestamp columns that are present. ``decimal_comma`` also accepts ``1.234,56``."""
    rules = {
        **dict.fromkeys(
            MEASURE_COLUMNS,
            decimal_comma_to_double if decimal_comma else digits_to_double,
        ),
        **dict.fromkeys(COUNT_COLUMNS, truncate_to_int),
        "dt": parse_day,
        "created_at": parse_instant,
        "updated_at": parse_instant,
    }
    return apply_column_rules(raw_df, rules)


def parse_time_columns(
    raw_df: DataFrame, timestamp_cols: Sequence[str], lenient: bool = False
) -> DataFrame:
    """Parse ``timestamp_cols`` as mixed-format timestamps, skipping missing columns."""
    return apply_column_rules(
        raw_df,
        dict.fromkeys(
            timestamp_cols, lambda name: parse_mixed_timestamp(name, lenient)
        ),
    )


def normalize_addresses(listings_df: DataFrame) -> DataFrame:
    """Normalize the address columns that are present, and replace ``zip_code`` with a digits-only ``cep``."""
    rules = dict.fromkeys(
        ADDRESS_COLUMNS, lambda name: normalize_text(empty_to_null(name))
    )
    return with_postal_code(apply_column_rules(listings_df, rules))


def with_postal_code(listings_df: DataFrame) -> DataFrame:
    """Replace ``zip_code`` with a digits-only ``cep``, which is null if the ``zip_code`` column is missing."""
    if "zip_code" not in listings_df.columns:
        return listings_df.withColumn("cep", F.lit(None).cast("string"))
    digits = extract_postal_digits(empty_to_null("zip_code"))
    return (
        listings_df.drop("cep")
        .withColumn("zip_code", digits)
        .withColumnRenamed("zip_code", "cep")
    )


def has_address(prefix: str = "") -> Column:
    """Return a predicate that is true when state, city and neighborhood are all non-null."""
    return reduce(and_, (F.isnotnull(prefix + name) for name in ADDRESS_COLUMNS))


def published_versions(raw_df: DataFrame) -> DataFrame:
    """Filter to versions that visitors could have seen: those with a non-null status other than draft or blocked."""
    return raw_df.filter(~F.col("status").isin(*UNPUBLISHED))


def active_versions(raw_df: DataFrame) -> DataFrame:
    """Filter to versions whose status is exactly ``ACTIVE``."""
    return raw_df.filter(F.col("status") == ACTIVE)


def version_order(
    columns: Collection[str], wanted: Collection[str] | None = None
) -> Column:
    """Build a struct sort key from a version's raw strings, such that the latest version has the greatest key.

    It compares ``updated_at`` as a timestamp, treating unparseable values as oldest, and breaks ties on the raw strings
    in the feed's column order, so the result is independent of row order. Columns after the last ``wanted`` one cannot
    affect the selected values and are pruned, which keeps long descriptions out of most shuffles.
    """
    sort_cols = [
        name for name in LISTING_COLUMNS if name in columns and name != LISTING_ID_COL
    ]
    sort_cols += sorted(set(columns) - set(LISTING_COLUMNS))
    while wanted is not None and sort_cols and sort_cols[-1] not in wanted:
        sort_cols.pop()
    tiebreakers = (
        F.expr(f"nullif({quoted(name)}, '') AS {quoted(name)}") for name in sort_cols
    )
    return F.struct(
        parse_instant("updated_at" if "updated_at" in columns else F.lit("")).alias(
            "_updated"
        ),
        *tiebreakers,
    )


def latest_versions(
    raw_df: DataFrame, wanted: Sequence[str] | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each listing, or of each listing and ``per`` value. Only ``updated_at`` is parsed.

    The result has the ``wanted`` columns that are present (default: all), and the maximum :func:`version_order` as
    ``_version``. Partial aggregation reduces listings with very many versions before the shuffle.
    """
    value_cols = [name for name in raw_df.columns if name not in (LISTING_ID_COL, *per)]
    selected_cols = (
        value_cols
        if wanted is None
        else [name for name in wanted if name in value_cols]
    )
    max_version = F.max(version_order(value_cols, selected_cols)).alias(VERSION)
    latest_df = (
        raw_df.filter(F.col(LISTING_ID_COL) != "")
        .groupBy(LISTING_ID_COL, *per)
        .agg(max_version)
    )
    fields = (
        "_updated AS updated_at" if name == "updated_at" else quoted(name)
        for name in selected_cols
    )
    return latest_df.selectExpr(
        LISTING_ID_COL, *per, *(f"{VERSION}.{field}" for field in fields), VERSION
    )


def versioned_catalog(
    raw_df: DataFrame, wanted: Sequence[str] = CATALOG_SOURCES
) -> DataFrame:
    """Return :func:`current_listings` plus the ``_version`` column used to detect updates in later batches."""
    typed_df = type_columns(latest_versions(active_versions(raw_df), wanted))
    catalog_df = apply_column_rules(
        normalize_addresses(typed_df), {"amenities": list_literal_to_set}
    )
    return catalog_df if "zip_code" in wanted else catalog_df.drop("cep")


def current_listings(
    raw_df: DataFrame, wanted: Sequence[str] = CATALOG_SOURCES
) -> DataFrame:
    """Build the catalog from each listing's latest active version, typed and normalized.

    Other statuses are ignored, so a listing that was later deleted is retained and its past events still match it.
    """
    return versioned_catalog(raw_df, wanted).drop(VERSION)


def filter_new_or_updated(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming :func:`versioned_catalog` rows that are missing from ``existing_df`` or have a newer version."""
    joined_df = incoming_df.join(
        existing_df.select(LISTING_ID_COL, F.col(VERSION).alias("_stored")),
        LISTING_ID_COL,
        "left",
    )
    return joined_df.filter(f"_stored IS NULL OR {VERSION} > _stored").drop("_stored")


def keyed_listings(
    raw_df: DataFrame, wanted: Sequence[str] = CATALOG_SOURCES
) -> DataFrame:
    """Return the ``wanted`` columns of each listing's latest active version, with ``listing_id_numeric`` 1..N by id."""
    latest_df = latest_versions(active_versions(raw_df), wanted).drop(VERSION)
    return with_postal_code(
        type_columns(number_rows(latest_df, [LISTING_ID_COL], LISTING_KEY_COL))
    )


def current_listings_full(raw_df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Return each listing's latest active version, typed, with all columns except ``status`` and two sparse ones."""
    selected_cols = [
        name
        for name in raw_df.columns
        if name not in ("status", "floors", "ceiling_height")
    ]
    return with_postal_code(
        type_columns(
            latest_versions(active_versions(raw_df), selected_cols).drop(VERSION),
            decimal_comma,
        )
    )
