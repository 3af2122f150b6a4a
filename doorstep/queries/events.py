"""Queries for event standardization, identity resolution, point-in-time joins and incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import ID_COLUMNS_BY_ENTITY, LISTING_ID_COL, SESSION_ID_COL
from doorstep.operators import history, identity, keys
from doorstep.plans.incremental import add_attributed_events, attributed_event_table
from doorstep.queries.inputs import CUTOFF, read_events
from doorstep.sources.tables import (
    DELIVERY,
    add_delivery,
    read_input,
    read_table,
    store_table,
)
from doorstep.sources.workspace import result_folder


def standardize_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write events with cleaned ids, a reliable timestamp and a typed bot flag, then read them back."""
    with result_folder(spark, output, "events") as folder:
        stored_events = store_table(read_events(spark, tables), folder)
    return stored_events.select(
        *ID_COLUMNS_BY_ENTITY.values(),
        "event_type",
        "dt",
        "event_date",
        "collector_ts",
        "event_ts",
        "is_bot",
    )


def point_in_time_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return events joined to their listing as of the event date, which prevents data leakage."""
    events = read_events(spark, tables).select(
        LISTING_ID_COL, SESSION_ID_COL, "event_type", "event_date", "event_ts"
    )
    with result_folder(spark, output, "point-in-time") as folder:
        snapshots = history.build_listing_history(
            read_input(spark, tables, "raw_listings")
        )
        return store_table(history.join_as_of(events, snapshots), folder)


def device_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count events per device and logged-in user."""
    return identity.count_device_user_events(read_events(spark, tables))


def resolve_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Map each device to one user, excluding devices shared by too many users."""
    return identity.resolve_identities(read_events(spark, tables))


def resolve_identities_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each device to its most frequent user and flag differences from the default strategy."""
    return identity.compare_resolution_strategies(read_events(spark, tables))


def unify_event_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return each event with its resolved user and the resolution rule that applied."""
    unified = identity.unify_users(read_events(spark, tables))
    return unified.select(
        *ID_COLUMNS_BY_ENTITY.values(), "collector_ts", "unified_user_id", "user_source"
    )


def device_collision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the anonymous events that would be resolved at each users-per-device threshold."""
    return identity.collision_report(read_events(spark, tables))


def identity_pick_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how accurately each resolution strategy predicts who logs in on a device after the cutoff."""
    events = read_events(spark, tables)
    return identity.user_selection_accuracy(
        events.filter(F.col("event_ts") < CUTOFF),
        events.filter(F.col("event_ts") >= CUTOFF),
    )


def misattributed_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Find sessions whose anonymous events were attributed to someone other than the session's logged-in user."""
    return identity.misattributed_sessions(
        identity.unify_users(read_events(spark, tables))
    )


def identity_components(spark: SparkSession, tables: str) -> DataFrame:
    """Group users into households, defined as connected components of the user-device graph."""
    return identity.group_households(read_events(spark, tables))


def build_key_maps(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return dense surrogate keys for the listings, users, devices and sessions in the events."""
    with result_folder(spark, output, "key-maps") as folder:
        return store_table(
            keys.key_maps(read_events(spark, tables), ID_COLUMNS_BY_ENTITY),
            folder,
            "kind",
        )


def append_late_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append a delivery with late events to a table partitioned by event date; return daily before/after counts."""
    with result_folder(spark, output, "events", reuse=True) as folder:
        for delivery_id, delivery_df in enumerate(_split_initial_load(spark, tables)):
            add_delivery(delivery_df, folder, delivery_id, day="event_date")
    return (
        read_table(spark, folder)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col(DELIVERY) == 0).alias("n_before"),
            F.count("*").alias("n_after"),
            F.count_distinct(SESSION_ID_COL).alias("n_sessions"),
        )
    )


def restate_event_users(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply an incremental load and return the devices whose earlier anonymous events were reattributed."""
    initial_load, incremental_load = _split_initial_load(spark, tables)
    with result_folder(spark, output, "restated") as folder:
        table = attributed_event_table(spark, f"{folder}/events")
        add_attributed_events(initial_load, table, delivery=0)
        return store_table(
            add_attributed_events(incremental_load, table, delivery=1),
            f"{folder}/handovers",
        )


def _split_initial_load(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    events = read_events(spark, tables)
    is_initial_load = F.coalesce(F.col("dt") < CUTOFF.date(), F.lit(False))
    return events.filter(is_initial_load), events.filter(~is_initial_load)
