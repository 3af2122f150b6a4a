"""Address and coordinate lookup by postal code.

This module does not call a geocoder. :func:`find_cache_misses` lists the codes for an external process to fetch, and
that process logs its responses in a table (``response_id``, ``cep``, ``fetched_at``, ``http_status``, ``body``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import ADDRESS_COLUMNS, GEO_COLUMNS, GEO_VALUE_COLUMNS
from doorstep.functions.geo import parse_degrees
from doorstep.functions.text import empty_to_null, normalize_text
from doorstep.operators.listings import has_address
from doorstep.sources.geo_cache import conform_to_cache_schema

# JSON path of each cache column in the geocoder response.
_RESPONSE_JSON_PATHS = {
    "cep": "$.cep",
    "state": "$.state",
    "city": "$.city",
    "neighborhood": "$.neighborhood",
    "street": "$.street",
    "service": "$.service",
    "location_type": "$.location.type",
    "longitude": "$.location.coordinates.longitude",
    "latitude": "$.location.coordinates.latitude",
}
_GEOCODED_COLUMNS = (*ADDRESS_COLUMNS, "street", "longitude", "latitude")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Parse the cache columns from each response body, renaming the input ``cep`` to ``requested_cep``.

    A response has ``succeeded`` if its status is 200 and its body is a JSON object; otherwise the columns are null.
    """
    is_candidate = (F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\{")
    parsed = responses.withColumnRenamed("cep", "requested_cep").withColumn(
        "_answer", F.when(is_candidate, F.try_parse_json("body"))
    )
    fields = {
        name: F.try_variant_get("_answer", path, "string")
        for name, path in _RESPONSE_JSON_PATHS.items()
    }
    return parsed.withColumns({"succeeded": F.isnotnull("_answer"), **fields}).drop(
        "_answer"
    )


def select_best_responses(responses: DataFrame) -> DataFrame:
    """Return one cache row per requested postal code: its latest successful response, or empty values if all failed.

    ``precedence`` is the sort key used to select the row. Any success ranks above any failure.
    """
    precedence = F.struct("succeeded", "fetched_at", "response_id").alias("precedence")
    raw_json = F.when(F.col("succeeded"), F.col("body")).alias("raw_data_json")
    best_response = F.max(F.struct(precedence, *GEO_VALUE_COLUMNS, raw_json)).alias(
        "best"
    )
    per_code = flatten_responses(responses).groupBy("requested_cep").agg(best_response)
    return per_code.selectExpr("requested_cep AS cep", "best.*").fillna("")


def find_cache_misses(
    listings: DataFrame, cache: DataFrame, retry_failed: bool = False
) -> DataFrame:
    """Return the uncached postal codes of listings that have an address, with ``n_listings`` per code.

    A cached failure counts as a hit unless ``retry_failed`` is set.
    """
    listing_counts = (
        listings.filter(has_address() & (F.col("cep") != ""))
        .groupBy("cep")
        .agg(F.count("*").alias("n_listings"))
    )
    cached_codes = cache.filter(~is_failed_lookup()) if retry_failed else cache
    return listing_counts.join(cached_codes, "cep", "left_anti")


def is_failed_lookup() -> Column:
    """Return a predicate matching negative cache entries, which only record a failed lookup."""
    return F.concat_ws("", *GEO_COLUMNS[1:]) == ""


def refresh_cache(
    cache: DataFrame,
    listings: DataFrame,
    responses: DataFrame,
    retry_failed: bool = False,
) -> DataFrame:
    """Fill cache misses from ``responses``. Failed lookups are cached too, so they are not requested again."""
    new_entries = select_best_responses(responses).join(
        find_cache_misses(listings, cache, retry_failed), "cep", "left_semi"
    )
    if retry_failed:
        return upsert_cache(cache, new_entries).drop("outcome")
    return conform_to_cache_schema(cache).unionByName(
        conform_to_cache_schema(new_entries)
    )


def upsert_cache(cache: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of :func:`select_best_responses` into the cache. Only successes overwrite existing rows.

    ``outcome`` is ``inserted``, ``replaced``, ``kept`` or, for a newly cached failure, ``failed``.
    """
    value_struct = f"struct({', '.join(GEO_COLUMNS[1:])})"
    joined = (
        conform_to_cache_schema(cache)
        .selectExpr("cep", f"{value_struct} AS cached")
        .join(
            updates.selectExpr(
                "cep", f"{value_struct} AS answer", "precedence.succeeded"
            ),
            "cep",
            "full",
        )
    )
    merged = joined.selectExpr(
        "cep",
        "if(succeeded OR cached IS NULL, answer, cached) AS winner",
        "if(cached IS NULL, if(succeeded, 'inserted', 'failed'), if(succeeded, 'replaced', 'kept')) AS outcome",
    )
    return merged.select("cep", "winner.*", "outcome")


def replace_addresses(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """Replace the user-entered address with the cached one, and add street and coordinates as strings.

    The values are empty after a failed lookup and null for an uncached postal code.
    """
    return listings.drop(*_GEOCODED_COLUMNS).join(
        cache.select("cep", *_GEOCODED_COLUMNS), "cep", "left"
    )


def geocode_with_fallback(catalog: DataFrame, cache: DataFrame) -> DataFrame:
    """Take each address field from the cache, falling back to the listing, and add numeric coordinates if both are valid.

    ``lookup_result`` is ``no_code``, ``uncached``, ``failed`` or ``found``. ``city_conflict`` flags a listing whose
    city differs from the cached city for its postal code.
    """
    cached = F.struct(
        *(empty_to_null(normalize_text(name)).alias(name) for name in ADDRESS_COLUMNS),
        parse_degrees("latitude", 90).alias("latitude"),
        parse_degrees("longitude", 180).alias("longitude"),
    )
    joined = catalog.join(
        cache.filter("cep != ''").select("cep", cached.alias("cached")), "cep", "left"
    )
    has_coordinates = "cached.latitude IS NOT NULL AND cached.longitude IS NOT NULL"
    column_exprs = {
        "lookup_result": """CASE WHEN coalesce(cep, '') = '' THEN 'no_code' WHEN cached IS NULL THEN 'uncached'
                                 WHEN cached.city IS NULL THEN 'failed' ELSE 'found' END""",
        "city_conflict": "coalesce(cached.city != nullif(city, ''), false)",
        **{name: f"coalesce(cached.{name}, {name})" for name in ADDRESS_COLUMNS},
        **{
            name: f"if({has_coordinates}, cached.{name}, NULL)"
            for name in ("latitude", "longitude")
        },
    }
    return joined.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).drop("cached")


def compute_geocode_coverage(geocoded: DataFrame) -> DataFrame:
    """Summarize the lookup results of :func:`geocode_with_fallback` per city."""
    results = ("found", "failed", "uncached", "no_code")
    return geocoded.groupBy("state", "city").agg(
        F.count("*").alias("n_listings"),
        *(
            F.expr(f"count_if(lookup_result = '{result}') AS n_{result}")
            for result in results
        ),
        F.count_if("city_conflict").alias("n_conflicts"),
        F.expr("count(latitude) / count(*) AS located_share"),
    )
