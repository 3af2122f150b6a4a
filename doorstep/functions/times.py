"""Date and timestamp parsing. Strings without a time zone are interpreted as UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, as_column
from doorstep.functions.text import WHITE_SPACE, regexp_extract_or_null

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z| UTC|[+-]\d{2}:\d{2})"
_SECONDS_PER_DAY = 86_400


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding whitespace."""
    text = as_column(text)
    return F.when(text.rlike(rf"^\s*{_DATE_PATTERN}\s*\z"), text.try_cast("date"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a timestamp with optional time, fractional seconds and time zone, ignoring surrounding whitespace."""
    # A cast would default to the session time zone, so append UTC and use the first zone in the string.
    with_zone = F.concat(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(" UTC"))
    parsed = regexp_extract_or_null(
        with_zone, rf"^({_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN})(?: UTC)?\z"
    ).try_cast("timestamp_ltz")
    return F.coalesce(parsed, utc_midnight(parse_day(text)))


def parse_mixed_timestamp(text: ColumnOrName, lenient: bool = False) -> Column:
    """Parse timestamps from a mixed-format column. The string must start with the date.

    ``lenient`` also accepts ``d/M/yyyy``, 10-digit epoch seconds and 13-digit epoch milliseconds.
    """
    strict_ts = F.when(as_column(text).rlike(r"^\d"), parse_instant(text))
    if not lenient:
        return strict_ts
    day_first = regexp_extract_or_null(text, r"^(\d{1,2}/\d{1,2}/(?!0000)\d{4})\z")
    date = F.regexp_replace(day_first, r"(\d+)/(\d+)/(\d+)", "$3-$2-$1").try_cast(
        "date"
    )
    seconds = regexp_extract_or_null(text, r"^(\d{10}(?:\z|\.\d{1,6}))\d*\z").cast(
        "decimal(16,6)"
    )
    millis = regexp_extract_or_null(text, r"^(\d{13})\z").cast("bigint")
    return F.coalesce(
        strict_ts,
        utc_midnight(date),
        F.timestamp_seconds(seconds),
        F.timestamp_millis(millis),
    )


def parse_epoch_millis(text: ColumnOrName) -> Column:
    """Parse up to 14 digits as epoch milliseconds, ignoring any fractional part and surrounding whitespace."""
    text = as_column(text)
    # Fast path: nearly every value is exactly 13 digits, which a cast handles without the cost of a regex.
    millis = text.try_cast("bigint")
    fallback = regexp_extract_or_null(text, r"^\s*(\d{1,14})(?:\.\d*)?\s*\z").cast(
        "bigint"
    )
    return F.timestamp_millis(
        F.when((F.octet_length(text) == 13) & (millis >= 10**12), millis).otherwise(
            fallback
        )
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def to_time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        to_time_bucket(timestamp, _SECONDS_PER_DAY).cast("int")
    )
