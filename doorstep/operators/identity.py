"""Identity resolution: link anonymous events to user accounts through device logins.

All functions take standardized events. Events are pre-aggregated to one row per device and user, so hot keys such as
crawlers or a default device id shared by thousands of people do not overload a single task.
"""

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.columns import DEVICE_ID_COL, SESSION_ID_COL, USER_ID_COL
from doorstep.operators.graph import connected_components
from doorstep.operators.joins import join_lookup, materialize_lookup
from doorstep.sources.workspace import materialize

# A device with more users than this is treated as shared, such as a kiosk or a default id.
MAX_USERS_PER_DEVICE = 7

ResolutionStrategy = Literal["smallest", "most_frequent", "earliest"]
RESOLUTION_STRATEGIES = get_args(ResolutionStrategy)


@dataclass(frozen=True)
class IdentityRule:
    """Configuration for attributing a device's anonymous events to a user.

    ``pick`` is the resolution strategy for devices with at most ``max_users`` users. Devices with more resolve to the
    user who logged in first, unless ``fill_shared`` is false, in which case their anonymous events stay unattributed.
    """

    max_users: int = MAX_USERS_PER_DEVICE
    pick: ResolutionStrategy = "smallest"
    fill_shared: bool = True

    def __post_init__(self) -> None:
        if self.pick not in RESOLUTION_STRATEGIES:
            raise ValueError(
                f"pick must be one of {RESOLUTION_STRATEGIES}, not {self.pick!r}"
            )


DEFAULT_RULE = IdentityRule()


def aggregate_logins(events_df: DataFrame) -> DataFrame:
    """Return the event count and first event time per device and user, including null users."""
    grouped_events = events_df.filter(F.isnotnull(DEVICE_ID_COL)).groupBy(
        DEVICE_ID_COL, USER_ID_COL
    )
    return grouped_events.agg(
        F.count("*").alias("n_events"), F.min("collector_ts").alias("first_seen")
    )


def build_device_profiles(login_stats_df: DataFrame) -> DataFrame:
    """Summarize :func:`aggregate_logins` output per device, with totals and the user each strategy selects."""
    logged_in_filter = f"FILTER (WHERE {USER_ID_COL} IS NOT NULL)"
    agg_exprs = (
        f"count({USER_ID_COL}) AS n_users",
        "sum(n_events) AS n_events",
        f"coalesce(sum(n_events) {logged_in_filter}, 0) AS n_logged_in",
        f"max(n_events) {logged_in_filter} AS most_logins",
        f"min({USER_ID_COL}) AS smallest",
        f"min_by({USER_ID_COL}, struct(-n_events, {USER_ID_COL})) {logged_in_filter} AS most_frequent",
        f"min_by({USER_ID_COL}, struct(first_seen IS NULL, first_seen, {USER_ID_COL})) {logged_in_filter} AS earliest",
    )
    return login_stats_df.groupBy(DEVICE_ID_COL).agg(*map(F.expr, agg_exprs))


def resolve_identities(
    events_df: DataFrame, rule: IdentityRule = DEFAULT_RULE
) -> DataFrame:
    """Build the identity map from each unshared device to its user ``id``, which is null if it has no logins."""
    unshared_devices_df = build_device_profiles(aggregate_logins(events_df)).filter(
        F.col("n_users") <= rule.max_users
    )
    return unshared_devices_df.selectExpr(
        f"{DEVICE_ID_COL} AS anonymous_id", f"{rule.pick} AS id", "n_users"
    )


def compare_resolution_strategies(
    events_df: DataFrame, max_users: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Return each unshared device's most frequent user, their login share, and whether the default strategy differs."""
    unshared_devices_df = build_device_profiles(aggregate_logins(events_df)).filter(
        F.col("n_users") <= max_users
    )
    return unshared_devices_df.selectExpr(
        f"{DEVICE_ID_COL} AS anonymous_id",
        "most_frequent AS id",
        "try_divide(most_logins, n_logged_in) AS login_share",
        "most_frequent IS DISTINCT FROM smallest AS differs",
    )


def resolve_device_owners(
    login_stats_df: DataFrame, rule: IdentityRule = DEFAULT_RULE
) -> DataFrame:
    """Return, per device with a login, the ``owner`` of its anonymous events, if any, and the ``owner_source``."""
    is_shared = f"n_users > {rule.max_users}"
    return build_device_profiles(
        login_stats_df.filter(F.isnotnull(USER_ID_COL))
    ).selectExpr(
        DEVICE_ID_COL,
        f"if({is_shared}, {'earliest' if rule.fill_shared else 'NULL'}, {rule.pick}) AS owner",
        f"if({is_shared}, 'shared_device', 'device') AS owner_source",
    )


def attribute_events(
    events_df: DataFrame, owners_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Coalesce the user id, device owner and device id into ``unified_user_id``; ``user_source`` records which is used.

    ``owners_df`` should be materialized, so that the join can split the skewed partition of a hot device. With
    ``how="inner"``, only events from devices in ``owners_df`` are returned.
    """
    source_sql = f"""CASE WHEN {USER_ID_COL} IS NOT NULL THEN 'login' WHEN owner IS NOT NULL THEN owner_source
                      WHEN {DEVICE_ID_COL} IS NOT NULL THEN 'anonymous' ELSE 'none' END"""
    attribution_cols = {
        "unified_user_id": F.coalesce(USER_ID_COL, "owner", DEVICE_ID_COL),
        "user_source": F.expr(source_sql),
    }
    return (
        events_df.join(owners_df, DEVICE_ID_COL, how)
        .withColumns(attribution_cols)
        .drop("owner", "owner_source")
    )


def unify_users(events_df: DataFrame, rule: IdentityRule = DEFAULT_RULE) -> DataFrame:
    """Apply :func:`attribute_events` using device owners resolved from the same events."""
    return attribute_events(
        events_df,
        materialize_lookup(resolve_device_owners(aggregate_logins(events_df), rule)),
    )


def count_device_user_events(events_df: DataFrame) -> DataFrame:
    """Return each device's sorted ``user_ids``, their ``event_counts`` and the number of anonymous events."""
    per_device_df = (
        aggregate_logins(events_df)
        .groupBy(DEVICE_ID_COL)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({USER_ID_COL}, n_events)) FILTER (WHERE {USER_ID_COL} IS NOT NULL)) AS logins"
            ),
            F.expr(
                f"coalesce(sum(n_events) FILTER (WHERE {USER_ID_COL} IS NULL), 0) AS n_anonymous"
            ),
        )
    )
    return per_device_df.selectExpr(
        f"{DEVICE_ID_COL} AS anonymous_id",
        f"logins.{USER_ID_COL} AS user_ids",
        "logins.n_events AS event_counts",
        "n_anonymous",
    )


def collision_report(events_df: DataFrame) -> DataFrame:
    """Build a histogram of devices by user count, with the number of anonymous events each threshold would resolve."""
    histogram_df = (
        build_device_profiles(aggregate_logins(events_df))
        .groupBy("n_users")
        .agg(
            F.count("*").alias("n_devices"),
            F.sum("n_events").alias("n_events"),
            F.expr("sum(n_events - n_logged_in) AS n_anonymous"),
        )
    )
    # N events yield at most sqrt(2N) distinct user counts, so an unpartitioned window is safe here.
    cumulative_resolved = F.expr("sum(if(n_users > 0, n_anonymous, 0))").over(
        Window.orderBy("n_users")
    )
    return histogram_df.withColumn("n_resolved", cumulative_resolved)


def user_selection_accuracy(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Score each resolution strategy by how many logins in ``later_df`` match the user it selects from ``earlier_df``.

    Only devices with multiple users in ``earlier_df`` are evaluated, since all strategies agree on the rest.
    """
    multi_user_devices_df = (
        build_device_profiles(aggregate_logins(earlier_df))
        .filter("n_users > 1")
        .select(DEVICE_ID_COL, *RESOLUTION_STRATEGIES)
    )
    logins_df = join_lookup(
        aggregate_logins(later_df).filter(F.isnotnull(USER_ID_COL)),
        multi_user_devices_df,
        DEVICE_ID_COL,
    )
    scores_df = (
        logins_df.unpivot(
            [USER_ID_COL, "n_events"], list(RESOLUTION_STRATEGIES), "pick", "picked"
        )
        .groupBy("pick")
        .agg(
            F.sum("n_events").alias("n_logins"),
            F.expr(f"sum(if(picked = {USER_ID_COL}, n_events, 0)) AS n_right"),
        )
    )
    return scores_df.selectExpr("*", "n_right / n_logins AS accuracy")


def misattributed_sessions(attributed_df: DataFrame) -> DataFrame:
    """Find sessions with exactly one ``login_id`` in which :func:`attribute_events` assigned events to another user.

    Those ``n_misattributed`` events most likely belong to the visitor who logged in.
    """
    per_user_df = (
        attributed_df.dropna(subset=[SESSION_ID_COL, "unified_user_id"])
        .groupBy(SESSION_ID_COL, "unified_user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.expr(f"count({USER_ID_COL}) > 0 AS logged_in"),
        )
    )
    per_session_df = per_user_df.groupBy(SESSION_ID_COL).agg(
        F.expr("max(unified_user_id) FILTER (WHERE logged_in) AS login_id"),
        F.sum("n_events").alias("n_events"),
        F.expr("sum(n_events) FILTER (WHERE NOT logged_in) AS n_misattributed"),
        F.count_if("logged_in").alias("n_logins"),
    )
    return per_session_df.filter("n_logins = 1 AND n_misattributed > 0").drop(
        "n_logins"
    )


def group_households(
    events_df: DataFrame, max_users: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Group users into connected components linked by unshared devices. ``group_id`` is the smallest user id in each."""
    logins_df = materialize(
        events_df.filter(F.isnotnull(USER_ID_COL))
        .select(DEVICE_ID_COL, USER_ID_COL)
        .distinct(),
        "logins",
    )
    per_device_df = (
        logins_df.dropna()
        .groupBy(DEVICE_ID_COL)
        .agg(F.count("*").alias("n_users"), F.min(USER_ID_COL).alias("anchor"))
    )
    devices_df = materialize(
        per_device_df.filter(F.col("n_users") <= max_users).drop("n_users"), "devices"
    )

    # Linking every user to one anchor user per device yields the same components as linking all pairs.
    components_df = (
        connected_components(
            logins_df.join(devices_df, DEVICE_ID_COL), USER_ID_COL, "anchor"
        )
        .drop("size")
        .toDF(USER_ID_COL, "group_id")
    )

    anchor_counts_df = logins_df.selectExpr(
        USER_ID_COL, "0L AS n_anchored"
    ).unionByName(devices_df.selectExpr(f"anchor AS {USER_ID_COL}", "1L AS n_anchored"))
    users_df = (
        anchor_counts_df.groupBy(USER_ID_COL)
        .agg(F.sum("n_anchored").alias("n_anchored"))
        .join(components_df, USER_ID_COL, "left")
    )
    members_df = materialize(
        users_df.withColumn("group_id", F.coalesce("group_id", USER_ID_COL)), "members"
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("n_users"), F.sum("n_anchored").alias("n_devices")
    )
    return join_lookup(members_df, group_sizes_df, "group_id").select(
        USER_ID_COL, "group_id", "n_users", "n_devices"
    )
