"""Column names and schemas of the data feeds."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

LISTING_ID_COL = "anonymized_listing_id"
USER_ID_COL = "anonymized_user_id"
DEVICE_ID_COL = "anonymized_anonymous_id"
SESSION_ID_COL = "anonymized_session_id"
LISTING_KEY_COL = "listing_id_numeric"

# Event id columns, keyed by the entity name used in reports and key mappings.
ID_COLUMNS_BY_ENTITY = {
    "listing": LISTING_ID_COL,
    "user": USER_ID_COL,
    "device": DEVICE_ID_COL,
    "session": SESSION_ID_COL,
}

ADDRESS_COLUMNS = ("state", "city", "neighborhood")
MEASURE_COLUMNS = ("price", "usable_areas", "total_areas", "ceiling_height")
COUNT_COLUMNS = ("bathrooms", "bedrooms", "suites", "parking_spaces", "floors")

EVENT_COLUMNS = (
    *ID_COLUMNS_BY_ENTITY.values(),
    "collector_timestamp",
    "event_type",
    "dt",
    "usage_types",
    "is_bot",
    "event_date",
    "month",
    "browser_family",
    "platform",
)

LISTING_COLUMNS = (
    LISTING_ID_COL,
    "status",
    "dt",
    "updated_at",
    "created_at",
    "month",
    *ADDRESS_COLUMNS,
    "zip_code",
    *MEASURE_COLUMNS,
    *COUNT_COLUMNS,
    "amenities",
    "unit_type",
    "description",
)

# Standard columns of the prepared tables. Extra columns are passed through.
EVENT_FIELDS = (
    "listing_id",
    "user_id",
    "session_id",
    "event_type",
    "dt",
    "collector_timestamp",
    "platform",
    "event_ts",
)
PROPERTY_FIELDS = (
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
LOCATION_FIELDS = ("cep", *ADDRESS_COLUMNS, "street", "longitude", "latitude")
ENRICHED_FIELDS = (*EVENT_FIELDS, *PROPERTY_FIELDS, *LOCATION_FIELDS)

# Geocoding cache columns: the Brazilian postal code (CEP), the parsed geocoder fields and the raw response.
GEO_VALUE_COLUMNS = (
    *ADDRESS_COLUMNS,
    "street",
    "service",
    "location_type",
    "longitude",
    "latitude",
)
GEO_COLUMNS = ("cep", *GEO_VALUE_COLUMNS, "raw_data_json")


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces from file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"
