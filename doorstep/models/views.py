"""Compact encoding of listing views, without string ids, for jobs that sort and materialize all views."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL
from doorstep.functions.text import digest
from doorstep.operators.joins import hash_id_columns, join_with_hot_key_broadcast
from doorstep.operators.ordering import number_rows
from doorstep.operators.sessions import timed_views
from doorstep.sources.workspace import materialize


class CompactViews(NamedTuple):
    """Materialized ``views`` with hashed session ids and integer listing indexes, plus the ``listings`` index map.

    The ``item`` index follows listing id order, so timestamp ties sort the same way as with the original string ids.
    """

    views: DataFrame
    listings: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> "CompactViews":
        """Encode all :func:`~doorstep.operators.sessions.timed_views` of standardized events."""
        views = timed_views(events).select(SESSION_ID_COL, LISTING_ID_COL, "event_ts")
        listings = number_rows(
            events.select(LISTING_ID_COL).dropna().distinct(), [LISTING_ID_COL], "item"
        )
        compact = join_with_hot_key_broadcast(
            hash_id_columns(views, SESSION_ID_COL, LISTING_ID_COL),
            hash_id_columns(listings, LISTING_ID_COL),
            LISTING_ID_COL,
        )
        return cls(
            materialize(
                compact.selectExpr(
                    SESSION_ID_COL, f"item AS {LISTING_ID_COL}", "event_ts"
                ),
                "views",
            ),
            listings,
        )

    def with_text(self, compact_views: DataFrame, events: DataFrame) -> DataFrame:
        """Decode ``compact_views`` to session id, listing id and timestamp. Every session must occur in ``events``."""
        sessions = (
            events.select(SESSION_ID_COL)
            .distinct()
            .withColumn("owner", digest(SESSION_ID_COL))
        )
        encoded = compact_views.selectExpr(
            f"{SESSION_ID_COL} AS owner", f"{LISTING_ID_COL} AS item", "event_ts"
        )
        decoded = encoded.join(self.listings, "item").join(sessions, "owner")
        return materialize(
            decoded.select(SESSION_ID_COL, LISTING_ID_COL, "event_ts"), "named-views"
        )
