"""Standardization and filtering of raw events."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import DEVICE_ID_COL, LISTING_ID_COL, USER_ID_COL
from doorstep.frames import apply_column_rules
from doorstep.functions.text import blank_to_null, tolerant_bool
from doorstep.functions.times import parse_day, parse_epoch_millis, utc_midnight

_STANDARDIZATION_RULES = {
    LISTING_ID_COL: blank_to_null,
    USER_ID_COL: blank_to_null,
    DEVICE_ID_COL: blank_to_null,
    "dt": parse_day,
    "event_date": parse_day,
    "is_bot": tolerant_bool,
}


def standardize_events(raw_events: DataFrame) -> DataFrame:
    """Trim the ids, parse the dates and the bot flag, and add two timestamp columns. No rows are dropped.

    ``collector_ts`` is when the collector received the event; ``event_ts`` is the same, falling back to midnight UTC on
    the delivery date. The session id is not trimmed. Missing columns are skipped, extra columns pass through, and empty
    strings become null.
    """
    columns = raw_events.columns
    cleaned = apply_column_rules(raw_events.replace("", None), _STANDARDIZATION_RULES)
    null_ts = F.lit(None).cast("timestamp_ltz")
    collector_ts = (
        parse_epoch_millis("collector_timestamp")
        if "collector_timestamp" in columns
        else null_ts
    )
    delivery_ts = utc_midnight("dt") if "dt" in columns else null_ts
    return cleaned.withColumn("collector_ts", collector_ts).withColumn(
        "event_ts", F.coalesce("collector_ts", delivery_ts)
    )


def is_not_bot() -> Column:
    """Return a predicate that is true unless the event is flagged as bot traffic."""
    return F.expr("is_bot IS NOT TRUE")


def filter_by_delivery_date(
    events: DataFrame, start_date: datetime.date | None, end_date: datetime.date | None
) -> DataFrame:
    """Return events delivered from ``start_date`` to ``end_date``, inclusive. ``None`` leaves that end unbounded.

    On a stored table, the filter prunes the files of other dates.
    """
    delivery_date = F.col("dt")
    return events.filter(
        delivery_date.between(start_date or delivery_date, end_date or delivery_date)
    )
