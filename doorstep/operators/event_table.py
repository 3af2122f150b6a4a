"""The prepared event table: events on known listings, with integer surrogate keys for listing, user and session."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import (
    DEVICE_ID_COL,
    LISTING_ID_COL,
    LISTING_KEY_COL,
    SESSION_ID_COL,
    USER_ID_COL,
    quoted,
)
from doorstep.frames import apply_column_rules
from doorstep.functions.text import blank_to_null, digest
from doorstep.operators.events import standardize_events
from doorstep.operators.identity import (
    DEFAULT_RULE,
    IdentityRule,
    attribute_events,
    resolve_device_owners,
)
from doorstep.operators.joins import (
    hash_id_columns,
    fits_broadcast,
    join_with_hot_key_broadcast,
    join_lookup,
    materialize_lookup,
    prefix_conflicting_columns,
)
from doorstep.operators.keys import Numbering, key_maps, select_key_map
from doorstep.sources.workspace import materialize

# Pairs of 64-bit hashes (16 bytes per pair) that replace string ids. A login is a device plus an optional user.
SESSION_HASH_COLUMNS = ("_session_1", "_session_2")
USER_HASH_COLUMNS = ("_user_1", "_user_2")
_LOGIN_HASH_COLUMNS = ("_login_1", "_login_2")
_VISIT_HASH_COLUMNS = ("_visit_1", "_visit_2")

_UNUSED_EVENT_COLUMNS = (
    "usage_types",
    "is_bot",
    "event_date",
    "month",
    "browser_family",
)
_UNUSED_LISTING_COLUMNS = (LISTING_ID_COL, "dt", "month", "created_at", "updated_at")
_LEADING_COLUMNS = ("listing_id", "user_id", "session_id", "event_type", "dt")


class KeyedEvents(NamedTuple):
    """The event table, its maps from string ids to surrogate keys, and the login evidence for identity resolution."""

    events: DataFrame
    user_keys: DataFrame
    session_keys: DataFrame
    evidence: DataFrame


class VisitIds(NamedTuple):
    """String ids removed by :func:`split_visit_ids`: each event's session id and each login's standardized ids."""

    sessions: DataFrame
    logins: DataFrame


class AttributedVisits(NamedTuple):
    """The visits to include in the event table, the unified users that need surrogate keys, and the login evidence."""

    visits: DataFrame
    users: DataFrame
    evidence: DataFrame


def prune_event_columns(raw_events: DataFrame) -> DataFrame:
    """Drop the columns that the event table does not use and hash the listing id."""
    return apply_column_rules(
        raw_events.drop(*_UNUSED_EVENT_COLUMNS), {LISTING_ID_COL: digest}
    )


def split_visit_ids(events: DataFrame) -> tuple[DataFrame, VisitIds]:
    """Replace session and login (user and device) ids with hashes, and return the events and the original ids.

    Call this before :func:`filter_known_listing_events` to keep the string ids out of the event and visit shuffles.
    """
    has_session = F.col(SESSION_ID_COL) != ""
    session_hashes = {
        name: F.when(has_session, value)
        for name, value in _build_hash_columns(
            SESSION_HASH_COLUMNS, F.col(SESSION_ID_COL)
        ).items()
    }
    # xxhash64 skips nulls, so hash them as empty strings. This is safe because empty ids are treated as null.
    login_hashes = _build_hash_columns(
        _LOGIN_HASH_COLUMNS,
        *(F.ifnull(name, F.lit("")) for name in (USER_ID_COL, DEVICE_ID_COL))
    )
    logins = standardize_events(
        events.select(USER_ID_COL, DEVICE_ID_COL)
        .replace("", None)
        .distinct()
        .withColumns(login_hashes)
    )
    sessions = events.filter(has_session).select(SESSION_ID_COL)
    ids = VisitIds(
        sessions, logins.select(*_LOGIN_HASH_COLUMNS, USER_ID_COL, DEVICE_ID_COL)
    )
    return (
        events.withColumns(session_hashes | login_hashes).drop(
            SESSION_ID_COL, USER_ID_COL, DEVICE_ID_COL
        ),
        ids,
    )


def filter_known_listing_events(
    raw_events: DataFrame, listing_keys: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the standardized events whose untrimmed listing id is in the key map.

    ``listing_id`` is the key of the trimmed id in ``listings``. It is null for a listing that has a key but was excluded
    from that table; such events still count as evidence of device ownership. ``event_ts`` is the collector timestamp.
    """
    retained_keys = listings.select(
        F.col(LISTING_ID_COL).alias("_trimmed"),
        F.col(LISTING_KEY_COL).alias("listing_id"),
    )
    known_ids = listing_keys.select(
        LISTING_ID_COL, blank_to_null(LISTING_ID_COL).alias("_trimmed")
    )
    key_lookup = hash_id_columns(known_ids, LISTING_ID_COL, "_trimmed").join(
        hash_id_columns(retained_keys, "_trimmed"), "_trimmed", "left"
    )
    known_events = join_with_hot_key_broadcast(
        prune_event_columns(raw_events), key_lookup.drop("_trimmed"), LISTING_ID_COL
    )
    return (
        standardize_events(known_events.drop(LISTING_ID_COL))
        .drop("event_ts")
        .withColumnRenamed("collector_ts", "event_ts")
    )


def attribute_visits(
    known_events: DataFrame,
    rule: IdentityRule = DEFAULT_RULE,
    ids: VisitIds | None = None,
) -> AttributedVisits:
    """Attribute each visit (session, user and device) to a unified user, identified by ``USER_HASH_COLUMNS``.

    Each visit also has ``SESSION_HASH_COLUMNS`` and ``n_listed``, its event count on retained listings. Identity
    resolution depends only on logins, which are several times fewer than visits, so only logins are joined back to
    their string ids. If the events were processed by :func:`split_visit_ids`, pass the ``ids`` it returned.
    """
    if ids is None:
        known_events, ids = split_visit_ids(known_events)
    per_visit = known_events.groupBy(*SESSION_HASH_COLUMNS, *_LOGIN_HASH_COLUMNS).agg(
        F.count("*").alias("n_events"),
        F.count("listing_id").alias("n_listed"),
        F.min("event_ts").alias("first_seen"),
    )
    visits = materialize(per_visit, "visits")
    agg_exprs = F.sum("n_events").alias("n_events"), F.min("first_seen").alias(
        "first_seen"
    )
    per_login = visits.groupBy(*_LOGIN_HASH_COLUMNS).agg(
        *agg_exprs, F.sum("n_listed").alias("n_listed")
    )
    logins = materialize(
        per_login.join(ids.logins, list(_LOGIN_HASH_COLUMNS)), "logins"
    )
    evidence = (
        logins.filter(F.isnotnull(DEVICE_ID_COL))
        .groupBy(DEVICE_ID_COL, USER_ID_COL)
        .agg(*agg_exprs)
    )
    device_owners = materialize_lookup(resolve_device_owners(evidence, rule))
    attributed = attribute_events(logins.filter("n_listed > 0"), device_owners).select(
        *_LOGIN_HASH_COLUMNS, "unified_user_id"
    )
    users = materialize(attributed.dropna(), "users")

    valid_visits = (
        visits.filter("n_listed > 0")
        .select(*SESSION_HASH_COLUMNS, *_LOGIN_HASH_COLUMNS, "n_listed")
        .dropna()
    )
    with_users = valid_visits.join(
        _replace_with_hashes(users, "unified_user_id", USER_HASH_COLUMNS),
        list(_LOGIN_HASH_COLUMNS),
    )
    return AttributedVisits(with_users, users.select("unified_user_id"), evidence)


def assign_surrogate_keys(
    known_events: DataFrame,
    rule: IdentityRule = DEFAULT_RULE,
    numbering: Numbering = key_maps,
    ids: VisitIds | None = None,
) -> KeyedEvents:
    """Replace string ids with dense surrogate keys, dropping events without a listing, user or session.

    ``known_events`` comes from :func:`filter_known_listing_events` and is materialized first so that the listing join
    runs once. Identity resolution runs on visits, so the events need only one more join, on a 16-byte hash instead of
    three string ids. If the events were processed by :func:`split_visit_ids`, pass the ``ids`` it returned.
    """
    known_events = materialize(known_events, "known-events")
    if ids is None:
        known_events, ids = split_visit_ids(known_events)
    attributed, users, evidence = attribute_visits(known_events, rule, ids)
    visit_hashes = _build_hash_columns(
        _VISIT_HASH_COLUMNS, *map(F.col, (*SESSION_HASH_COLUMNS, *_LOGIN_HASH_COLUMNS))
    )
    visits = materialize(
        attributed.withColumns(visit_hashes).drop(*_LOGIN_HASH_COLUMNS, "n_listed"),
        "attributed-visits",
    )
    natural_keys = users.unionByName(
        _filter_sessions_by_visits(visits, ids.sessions), allowMissingColumns=True
    )
    maps = numbering(
        natural_keys, {"user": "unified_user_id", "session": SESSION_ID_COL}
    )
    user_keys = select_key_map(maps, "user", "unified_user_id", "user_id")
    session_keys = select_key_map(maps, "session", SESSION_ID_COL, "session_id")

    with_user = visits.join(
        _replace_with_hashes(user_keys, "unified_user_id", USER_HASH_COLUMNS),
        list(USER_HASH_COLUMNS),
    )
    keyed_visits = with_user.join(
        _replace_with_hashes(session_keys, SESSION_ID_COL, SESSION_HASH_COLUMNS),
        list(SESSION_HASH_COLUMNS),
    )
    key_lookup = keyed_visits.select(*_VISIT_HASH_COLUMNS, "user_id", "session_id")
    valid_events = (
        known_events.dropna(subset=["listing_id", *SESSION_HASH_COLUMNS])
        .withColumns(visit_hashes)
        .drop(*SESSION_HASH_COLUMNS, *_LOGIN_HASH_COLUMNS)
    )
    events = join_lookup(valid_events, key_lookup, _VISIT_HASH_COLUMNS).drop(
        *_VISIT_HASH_COLUMNS
    )
    leading_columns = [name for name in _LEADING_COLUMNS if name in events.columns]
    column_order = [
        *leading_columns,
        *(name for name in events.columns if name not in leading_columns),
    ]
    return KeyedEvents(
        events.selectExpr(*map(quoted, column_order)), user_keys, session_keys, evidence
    )


def enrich_events(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Join the latest listing attributes to the event table, prefixing conflicting column names with ``listing_``."""
    attributes = listings.drop(*_UNUSED_LISTING_COLUMNS).withColumnRenamed(
        LISTING_KEY_COL, "listing_id"
    )
    return events.join(
        prefix_conflicting_columns(attributes, events, "listing_id"), "listing_id"
    )


def _filter_sessions_by_visits(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the ``sessions`` that have a match in ``visits``. The result may contain duplicates.

    Few sessions have all their events dropped, so find those by hash and broadcast them to avoid shuffling string ids.
    """
    hash_columns = list(SESSION_HASH_COLUMNS)
    unmatched = materialize(
        _replace_with_hashes(sessions, SESSION_ID_COL, hash_columns)
        .distinct()
        .join(visits, hash_columns, "left_anti"),
        "lost-sessions",
    )
    session_ids, unmatched = (
        (sessions, F.broadcast(unmatched))
        if fits_broadcast(unmatched)
        else (sessions.distinct(), unmatched)
    )
    return (
        session_ids.withColumns(
            _build_hash_columns(hash_columns, F.col(SESSION_ID_COL))
        )
        .join(unmatched, hash_columns, "left_anti")
        .select(SESSION_ID_COL)
    )


def _build_hash_columns(names: Sequence[str], *values: Column) -> dict[str, Column]:
    return {
        name: F.xxhash64(F.lit(seed), *values) for seed, name in enumerate(names, 1)
    }


def _replace_with_hashes(
    df: DataFrame, id_column: str, hash_columns: Sequence[str]
) -> DataFrame:
    return df.withColumns(_build_hash_columns(hash_columns, F.col(id_column))).drop(
        id_column
    )
