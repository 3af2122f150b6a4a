"""Point-in-time listing history and as-of joins.

Versions are first deduplicated to one per listing and day. Downstream windows and joins therefore process at most one
row per calendar day for a listing, however many versions it has.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, quoted
from doorstep.functions.text import normalize_text
from doorstep.functions.times import parse_day
from doorstep.operators.joins import join_lookup, prefix_conflicting_columns
from doorstep.operators.listings import (
    VERSION,
    active_versions,
    latest_versions,
    type_columns,
)
from doorstep.sources.workspace import materialize

SNAPSHOT_ATTRIBUTES = ("price", "usable_areas", "bedrooms", "unit_type")


def build_version_intervals(raw_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the latest version per listing and day, typed, valid from ``valid_from`` to ``valid_to`` (exclusive)."""
    dated_df = raw_df.withColumn("valid_from", parse_day("dt")).filter(
        F.isnotnull("valid_from")
    )
    daily_df = type_columns(
        latest_versions(dated_df, attributes, per=["valid_from"]).drop(VERSION)
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(LISTING_ID_COL).orderBy("valid_from")
    )
    return daily_df.select(
        LISTING_ID_COL, "valid_from", valid_to.alias("valid_to"), *daily_df.columns[2:]
    )


def build_listing_history(
    raw_df: DataFrame, attributes: Sequence[str] = SNAPSHOT_ATTRIBUTES
) -> DataFrame:
    """Build validity intervals from active versions. Other statuses neither open nor close an interval."""
    return build_version_intervals(active_versions(raw_df), attributes)


def join_as_of(
    events_df: DataFrame,
    history_df: DataFrame,
    join_key: str = LISTING_ID_COL,
    date_col: str = "event_date",
) -> DataFrame:
    """Join each event to the latest snapshot on or before ``date_col``, adding ``listing_snapshot_date``.

    Unmatched events get nulls, and ``events_df`` may be a stream. Each listing's history is collected into one sorted
    array and binary searched, which avoids an events-by-versions row explosion for popular listings with many versions.
    """
    snapshots_df = prefix_conflicting_columns(
        history_df.drop("valid_to"), events_df, join_key
    )
    attributes = [
        quoted(name)
        for name in snapshots_df.columns
        if name not in (join_key, "valid_from")
    ]
    snapshot = F.struct(F.col("valid_from").alias("listing_snapshot_date"), *attributes)
    sorted_snapshots = F.sort_array(F.collect_list(snapshot)).alias("_history")
    history_arrays_df = materialize(
        snapshots_df.groupBy(join_key).agg(sorted_snapshots), "history"
    )
    max_history_length = (
        history_arrays_df.selectExpr("max(size(_history))").first()[0] or 0
    )

    joined_df = events_df.join(history_arrays_df, join_key, "left").withColumn(
        "_found", F.lit(-1)
    )
    for bit in reversed(range(max_history_length.bit_length())):
        candidate_index = f"_found + {2**bit}"
        is_on_or_before = (
            f"get(_history, {candidate_index}).listing_snapshot_date <= {date_col}"
        )
        joined_df = joined_df.withColumn(
            "_found", F.expr(f"if({is_on_or_before}, {candidate_index}, _found)")
        )
    with_snapshot_df = joined_df.withColumn(
        "_snapshot", F.expr("get(_history, _found)")
    )
    return with_snapshot_df.selectExpr(*map(quoted, events_df.columns), "_snapshot.*")


def find_price_changes(history_df: DataFrame) -> DataFrame:
    """Return each change between positive prices, with the number of days the old price was in effect."""
    listing_window = Window.partitionBy(LISTING_ID_COL).orderBy("valid_from")
    priced_df = history_df.filter("price > 0").withColumn(
        "old_price", F.lag("price").over(listing_window)
    )
    changes_df = priced_df.filter("price IS DISTINCT FROM old_price").withColumn(
        "since", F.lag("valid_from").over(listing_window)
    )
    return changes_df.filter(F.isnotnull("old_price")).selectExpr(
        LISTING_ID_COL,
        "valid_from AS changed_on",
        "old_price",
        "price AS new_price",
        "price / old_price AS price_ratio",
        "datediff(valid_from, since) AS days_at_old_price",
    )


def summarize_daily_active_listings(
    raw_df: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return the count and mean price of listings whose effective version is active, per day and state."""
    active_df = active_versions(
        build_version_intervals(raw_df, ["status", "state", "price"])
    )
    # Pre-aggregate listings by date range, so only the few distinct ranges are exploded into days.
    date_ranges_df = active_df.groupBy(
        normalize_text("state").alias("state"),
        F.greatest("valid_from", F.lit(start_date)).alias("first_day"),
        F.least(F.date_sub("valid_to", 1), F.lit(end_date)).alias("last_day"),
    ).agg(
        F.count("*").alias("n_listings"),
        F.sum("price").alias("total"),
        F.count("price").alias("n_priced"),
    )
    daily_df = date_ranges_df.filter("first_day <= last_day").selectExpr(
        "*",
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_number",
    )
    return daily_df.groupBy(
        F.date_from_unix_date("day_number").alias("offer_date"), "state"
    ).agg(
        F.sum("n_listings").alias("n_listings"),
        F.expr("try_divide(sum(total), sum(n_priced)) AS mean_price"),
    )


def measure_daily_leakage(
    events_df: DataFrame, history_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Measure, per event date, how much the latest listing versions differ from their point-in-time snapshots."""
    event_counts_df = (
        events_df.dropna(subset=[LISTING_ID_COL, "event_date"])
        .groupBy(LISTING_ID_COL, "event_date")
        .agg(F.count("*").alias("n"))
    )
    latest_df = catalog_df.selectExpr(
        LISTING_ID_COL, "dt AS latest_dt", "price AS latest_price"
    )
    comparison_df = join_as_of(
        join_lookup(event_counts_df, latest_df, LISTING_ID_COL), history_df
    )
    agg_exprs = (
        "sum(n) AS n_events",
        "sum(if(listing_snapshot_date IS NULL, n, 0)) AS n_no_snapshot",
        "sum(if(latest_dt > event_date, n, 0)) AS n_future",
        "sum(if(price != latest_price, n, 0)) AS n_price_differs",
        "sum(n * gap) / sum(n) FILTER (WHERE gap IS NOT NULL) AS mean_price_gap",
    )
    return (
        comparison_df.selectExpr("*", "abs(price - latest_price) AS gap")
        .groupBy("event_date")
        .agg(*map(F.expr, agg_exprs))
    )
