"""Data quality checks for the feeds and audits of the records dropped during preparation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import (
    ADDRESS_COLUMNS,
    DEVICE_ID_COL,
    LISTING_ID_COL,
    SESSION_ID_COL,
    USER_ID_COL,
    quoted,
)
from doorstep.functions.text import blank_to_null
from doorstep.operators.events import standardize_events
from doorstep.operators.listings import ACTIVE, has_address, version_order
from doorstep.sources.workspace import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the total, null and blank values of each column in a single scan."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({quoted(name)} IS NULL) AS n_null"),
            F.expr(f"count_if(trim(string({quoted(name)})) = '') AS n_blank"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).selectExpr("inline(profiles)")


def audit_feed_quality(raw_events: DataFrame) -> DataFrame:
    """Count duplicate, bot, anonymous, missing-timestamp and late-arriving events per delivery date."""
    deduplicated = raw_events.groupBy(*map(quoted, raw_events.columns)).agg(
        F.count("*").alias("_copies")
    )
    quality_checks = {
        "n_bots": "is_bot",
        "n_anonymous": f"{USER_ID_COL} IS NULL",
        "n_no_time": "collector_ts IS NULL",
        "n_late": "event_date < dt",
    }
    agg_exprs = (
        "sum(_copies) AS n_events",
        "sum(_copies - 1) AS n_repeats",
        *(
            f"sum(if({condition}, _copies, 0)) AS {name}"
            for name, condition in quality_checks.items()
        ),
        "max(datediff(dt, event_date)) AS max_delay_days",
    )
    return standardize_events(deduplicated).groupBy("dt").agg(*map(F.expr, agg_exprs))


def audit_dropped_events(raw_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events by delivery date and preparation outcome: ``kept``, or the first drop reason that applies."""
    events = standardize_events(
        raw_events.withColumnRenamed(LISTING_ID_COL, "written_id")
    )
    row_outcome = f"""CASE WHEN coalesce({USER_ID_COL}, {DEVICE_ID_COL}) IS NULL THEN 'no_user'
                           WHEN {SESSION_ID_COL} IS NULL THEN 'no_session' ELSE 'kept' END AS own_outcome"""
    counts = events.groupBy("written_id", "dt", F.expr(row_outcome)).count()

    listings = materialize(
        catalog.select(LISTING_ID_COL, has_address().alias("has_address")), "listings"
    )
    known_ids = listings.select(
        F.col(LISTING_ID_COL).alias("written_id"),
        blank_to_null(LISTING_ID_COL).alias(LISTING_ID_COL),
    )
    listing_flags = known_ids.join(listings, LISTING_ID_COL, "left").selectExpr(
        "written_id", "has_address IS TRUE AS is_listed"
    )
    outcome = """CASE WHEN is_listed IS NULL THEN 'unknown_listing'
                      WHEN NOT is_listed THEN 'no_address' ELSE own_outcome END AS outcome"""
    flagged_counts = counts.join(listing_flags, "written_id", "left")
    return flagged_counts.groupBy("dt", F.expr(outcome)).agg(
        F.sum("count").alias("n_events")
    )


def audit_dropped_listings(raw_listings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Report each listing's preparation outcome, event count and whether it is stale (kept but no longer active)."""
    versions = raw_listings.filter(F.col(LISTING_ID_COL) != "").select(
        LISTING_ID_COL,
        version_order(raw_listings.columns, ["status", *ADDRESS_COLUMNS]).alias(
            "version"
        ),
    )
    is_active = f"version.status = '{ACTIVE}'"
    per_listing = versions.groupBy(LISTING_ID_COL).agg(
        F.count("*").alias("n_versions"),
        F.expr(f"count_if({is_active}) AS n_active"),
        F.expr("max(version).status AS latest_status"),
        F.expr(f"max(version) FILTER (WHERE {is_active}) AS active"),
    )
    outcome = F.when(F.expr("n_active = 0"), "never_active").when(
        has_address("active."), "kept"
    )
    event_counts = raw_events.groupBy(LISTING_ID_COL).count()
    return (
        per_listing.withColumn("outcome", outcome.otherwise("no_address"))
        .join(event_counts, LISTING_ID_COL, "left")
        .selectExpr(
            LISTING_ID_COL,
            "n_versions",
            "n_active",
            "outcome",
            "latest_status",
            f"outcome = 'kept' AND latest_status IS DISTINCT FROM '{ACTIVE}' AS is_stale",
            "coalesce(count, 0) AS n_events",
        )
    )
