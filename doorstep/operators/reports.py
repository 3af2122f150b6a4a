"""Exact summaries of events and listings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import (
    ADDRESS_COLUMNS,
    DEVICE_ID_COL,
    LISTING_ID_COL,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.frames import top_k_per_group
from doorstep.operators.ordering import exact_medians

_GRAINS = ("all", *ADDRESS_COLUMNS)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``n_rows``) of each named table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def daily_counts(events: DataFrame) -> DataFrame:
    """Count events per delivery date. Dates without events are omitted."""
    return events.groupBy("dt").agg(F.count("*").alias("n_events"))


def session_stats(
    df: DataFrame,
    session_col: str = "session_id",
    user_col: str = "user_id",
    weight: str = "1",
) -> DataFrame:
    """Return one row of event, session and user counts. ``weight`` is a SQL expression for each row's event count."""
    totals = df.selectExpr(
        f"coalesce(sum({weight}), 0) AS n_events",
        f"count(DISTINCT {session_col}) AS n_sessions",
        f"count(DISTINCT {user_col}) AS n_users",
    )
    ratio = "try_divide(CAST(n_sessions AS DECIMAL(19)), n_users)"
    return totals.selectExpr("*", f"double(round({ratio}, 2)) AS sessions_per_user")


def enriched_summary(enriched: DataFrame) -> DataFrame:
    """Summarize the enriched table by day: event count, distinct ids, events with coordinates, and mean price."""
    return enriched.groupBy("dt").agg(
        F.count("*").alias("n_events"),
        *(
            F.count_distinct(f"{entity}_id").alias(f"n_{entity}s")
            for entity in ("user", "session", "listing")
        ),
        F.expr("count_if(latitude != '' AND longitude != '') AS n_located"),
        F.avg("price").alias("mean_price"),
    )


def listing_engagement(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute engagement metrics for each catalog listing, with zero counts for listings without events."""
    engagement = events.groupBy(LISTING_ID_COL).agg(
        F.count("*").alias("n_events"),
        F.count_if("is_bot").alias("n_bot_events"),
        F.count_distinct(SESSION_ID_COL).alias("n_sessions"),
        F.count_distinct(DEVICE_ID_COL).alias("n_devices"),
        F.count_distinct(USER_ID_COL).alias("n_users"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return (
        catalog.select(LISTING_ID_COL)
        .join(engagement, LISTING_ID_COL, "left")
        .fillna(0)
    )


def weekly_top_listings(
    events: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` listings by session count per city and week. Weeks start on Monday."""
    week_start = F.expr("date_sub(event_date, weekday(event_date)) AS week_start")
    valid_events = events.dropna(subset=[SESSION_ID_COL, "event_date"])
    session_counts = valid_events.groupBy(LISTING_ID_COL, week_start).agg(
        F.count_distinct(SESSION_ID_COL).alias("n_sessions")
    )
    counts_with_city = session_counts.join(
        catalog.select(LISTING_ID_COL, "state", "city").dropna(), LISTING_ID_COL
    )
    group_cols = ["week_start", "state", "city"]
    ranked = top_k_per_group(
        counts_with_city,
        group_cols,
        [F.desc("n_sessions"), LISTING_ID_COL],
        k,
        "visit_rank",
    )
    return ranked.select(*group_cols, "visit_rank", LISTING_ID_COL, "n_sessions")


def price_medians(catalog: DataFrame) -> DataFrame:
    """Compute the exact median price and price per square metre by neighborhood, city, state and overall."""
    valid_listings = catalog.dropna(subset=list(ADDRESS_COLUMNS)).filter(
        "price > 0 AND usable_areas > 0"
    )
    prices_by_grain = valid_listings.select(
        "*", F.posexplode(F.lit(list(_GRAINS))).alias("depth", "grain")
    ).selectExpr(
        "grain",
        *(
            f"if(depth > {index}, {name}, NULL) AS {name}"
            for index, name in enumerate(ADDRESS_COLUMNS)
        ),
        "stack(2, false, price, true, price / usable_areas) AS (per_m2, amount)",
    )
    medians = exact_medians(
        prices_by_grain, ["grain", *ADDRESS_COLUMNS, "per_m2"], "amount"
    )
    return medians.groupBy("grain", *ADDRESS_COLUMNS).agg(
        F.max("n").alias("n_listings"),
        F.expr("max(median) FILTER (WHERE NOT per_m2) AS median_price"),
        F.expr("max(median) FILTER (WHERE per_m2) AS median_price_per_m2"),
    )
