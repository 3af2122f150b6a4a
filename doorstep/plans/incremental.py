"""Load new deliveries incrementally into stored tables. Each job is idempotent and safe to restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.columns import DEVICE_ID_COL, LISTING_ID_COL, LISTING_COLUMNS, USER_ID_COL
from doorstep.frames import cached, create_empty_df
from doorstep.operators.identity import (
    DEFAULT_RULE,
    IdentityRule,
    attribute_events,
    resolve_device_owners,
    aggregate_logins,
    unify_users,
)
from doorstep.operators.joins import join_lookup, materialize_lookup
from doorstep.operators.listings import (
    VERSION,
    filter_new_or_updated,
    versioned_catalog,
)
from doorstep.sources.tables import DELIVERY
from doorstep.sources.versioned import BUCKETS, VersionedTable, key_bucket_sql
from doorstep.sources.workspace import materialize

_REASSIGNMENT_SCHEMA = (
    "anonymous_id string, old_user_id string, new_user_id string, n_events bigint"
)


def catalog_table(
    spark: SparkSession, path: str, n_buckets: int = BUCKETS
) -> VersionedTable:
    """Return the catalog table: each listing's latest active version, with a ``_version`` used to detect updates."""
    return VersionedTable(
        spark, path, [LISTING_ID_COL], key_bucket_sql([LISTING_ID_COL], n_buckets)
    )


def merge_listings(
    raw_listings: DataFrame, catalog: VersionedTable, delivery: int | None = None
) -> None:
    """Upsert incoming listing versions into the catalog, writing only new or updated listings."""
    # Add missing columns as nulls, since versions can only be compared when their schemas match.
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in LISTING_COLUMNS
        if name not in raw_listings.columns
    }
    incoming = versioned_catalog(raw_listings.withColumns(missing_cols))
    if not catalog.has():
        catalog.put(incoming, delivery)
        return
    with cached(incoming):
        existing = catalog.read(catalog.parts_of(incoming)).join(
            incoming, LISTING_ID_COL, "left_semi"
        )
        catalog.put(filter_new_or_updated(incoming, existing), delivery)


def classify_catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the merged catalog with each listing marked ``inserted``, ``updated`` or ``unchanged``."""
    joined = after.join(
        before.select(LISTING_ID_COL, F.col(VERSION).alias("_before")),
        LISTING_ID_COL,
        "left",
    )
    outcome = f"CASE WHEN _before IS NULL THEN 'inserted' WHEN {VERSION} > _before THEN 'updated' ELSE 'unchanged' END"
    return joined.withColumn("outcome", F.expr(outcome)).drop("_before", VERSION)


def attributed_event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of events with unified user ids, partitioned by day and delivery. Reads are plain scans."""
    return VersionedTable(spark, path, key=(), part=f"concat_ws('_', dt, {DELIVERY})")


def add_attributed_events(
    events: DataFrame,
    table: VersionedTable,
    delivery: int,
    rule: IdentityRule = DEFAULT_RULE,
) -> DataFrame:
    """Append a delivery of standardized events, and reattribute stored events whose device owner has changed.

    Deliveries may arrive in any order, and a delivery number that is already stored is skipped. Only partitions with
    corrected rows are rewritten. They are committed atomically with the new rows, so readers see both or neither.

    Returns, per device, the ``old_user_id``, ``new_user_id`` and number of reassigned stored events (``n_events``).
    The result is empty for the first delivery and for a repeated one.
    """
    empty_result = create_empty_df(
        table.spark, StructType.fromDDL(_REASSIGNMENT_SCHEMA)
    )
    if table.has(delivery):
        return empty_result
    incoming = events.withColumn(DELIVERY, F.lit(delivery).cast("bigint"))
    if not table.has():
        table.replace_parts(unify_users(incoming, rule), delivery)
        return empty_result

    # Only a new login can change a device's owner, but owners must also be resolved for incoming anonymous events.
    existing = table.read()
    existing_logins = join_lookup(
        _logins(existing),
        events.select(DEVICE_ID_COL).distinct(),
        DEVICE_ID_COL,
        "left_semi",
    )
    owners = materialize_lookup(
        resolve_device_owners(
            aggregate_logins(_logins(events).unionByName(existing_logins)), rule
        )
    )
    old_attribution = (
        F.col("unified_user_id").alias("old_user_id"),
        F.col("user_source").alias("old_source"),
    )
    anonymous_counts = (
        existing.filter(F.isnull(USER_ID_COL))
        .groupBy(DEVICE_ID_COL, USER_ID_COL, "dt", DELIVERY, *old_attribution)
        .count()
    )
    changed = attribute_events(anonymous_counts, owners, "inner").filter(
        "unified_user_id != old_user_id OR user_source != old_source"
    )
    corrections = materialize(changed, "corrections")

    # Existing rows only need to be joined to the few changed owners, and are already clustered by partition.
    affected_events = table.read(table.parts_of(corrections))
    new_owners = materialize_lookup(
        owners.join(corrections, DEVICE_ID_COL, "left_semi").withColumn(
            "corrected", F.lit(True)
        )
    )
    final_attribution = {
        "unified_user_id": F.expr("if(corrected, unified_user_id, old_user_id)"),
        "user_source": F.expr("if(corrected, user_source, old_source)"),
    }
    reattributed = attribute_events(
        affected_events.select("*", *old_attribution), new_owners
    )
    restated = reattributed.withColumns(final_attribution).drop(
        "corrected", "old_user_id", "old_source"
    )
    new_events = attribute_events(incoming, owners).hint("rebalance", "dt")
    table.replace_parts(
        new_events.unionByName(restated, allowMissingColumns=True),
        delivery,
        rebalance=False,
    )
    reassignments = corrections.filter("unified_user_id != old_user_id").groupBy(
        DEVICE_ID_COL, "old_user_id", "unified_user_id"
    )
    return reassignments.sum("count").toDF(*empty_result.columns)


def _logins(events: DataFrame) -> DataFrame:
    return events.dropna(subset=[DEVICE_ID_COL, USER_ID_COL]).select(
        DEVICE_ID_COL, USER_ID_COL, "collector_ts"
    )
