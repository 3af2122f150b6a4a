"""Next-listing prediction from a session's full browsing history."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL
from doorstep.functions.text import digest
from doorstep.models.neighbors import (
    LINKS_PER_LISTING,
    map_ids_to_items,
    find_browsing_neighbors,
    score_and_rank_candidates,
    build_item_lookup,
    recommended_ids,
)
from doorstep.operators.joins import hash_id_columns
from doorstep.operators.ordering import count_preceding, number_rows
from doorstep.operators.sessions import as_moves
from doorstep.sources.tables import read_table, store_table, write_table
from doorstep.sources.workspace import materialize, scratch_scope

DECAY_PER_STEP = 0.6
# Visitors often return to a recently viewed listing.
REVISIT_AFFINITY = 0.15


class SessionRecommender(Protocol):
    """A model that recommends listings from the session history produced by :func:`with_step_age`."""

    def recommend(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return ``last_seen_id`` and ``k`` distinct ``recommended_ids`` per session."""


def with_step_age(steps: DataFrame) -> DataFrame:
    """Return each session's :func:`~doorstep.operators.sessions.steps` with an ``age``, where 1 is the latest."""
    numbered_steps = count_preceding(
        steps, [SESSION_ID_COL], [F.desc("event_ts"), F.desc(LISTING_ID_COL)], "later"
    )
    return materialize(
        numbered_steps.selectExpr(SESSION_ID_COL, LISTING_ID_COL, "later + 1 AS age"),
        "aged-steps",
    )


def evaluate(model: SessionRecommender, steps: DataFrame, k: int = 10) -> DataFrame:
    """Hold out the last step of each session with two or more steps, and flag a ``hit`` if the model recommends it."""
    steps_with_age = with_step_age(steps)
    history = steps_with_age.filter("age > 1").withColumn("age", F.col("age") - 1)
    targets = steps_with_age.filter("age = 1").select(
        digest(SESSION_ID_COL).alias("owner"), F.col(LISTING_ID_COL).alias("target_id")
    )
    # The recommendations are already partitioned by this hash, so joining on it avoids reshuffling their string ids.
    return (
        model.recommend(history, k)
        .join(targets, digest(SESSION_ID_COL) == F.col("owner"))
        .selectExpr(
            SESSION_ID_COL,
            "last_seen_id",
            "target_id",
            "recommended_ids",
            "array_contains(recommended_ids, target_id) AS hit",
        )
    )


def compute_listing_popularity(
    steps: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return each listing's ``n_sessions`` and its ``item``, an integer index in listing id order.

    If ``steps`` already holds items instead of ids, pass the mapping between them as ``listings``.
    """
    n_sessions = F.count_distinct(SESSION_ID_COL).alias("n_sessions")
    if listings is None:
        return number_rows(
            hash_id_columns(steps, SESSION_ID_COL)
            .groupBy(LISTING_ID_COL)
            .agg(n_sessions),
            [LISTING_ID_COL],
            "item",
        )
    session_counts = steps.groupBy(F.col(LISTING_ID_COL).alias("item")).agg(n_sessions)
    return session_counts.join(listings, "item").select(
        LISTING_ID_COL, "n_sessions", "item"
    )


def build_recommendation_lists(
    source_weights: DataFrame,
    links: DataFrame,
    join_keys: Sequence[str],
    history: DataFrame,
    popularity: DataFrame,
    k: int,
) -> DataFrame:
    """Select each session's top ``k`` candidates, excluding its current listing, then pad with popular listings.

    ``source_weights`` holds a ``weight`` per hashed session id and link source, and joins to ``links`` on ``join_keys``.
    """
    sessions = history.filter("age = 1").select(
        SESSION_ID_COL, F.col(LISTING_ID_COL).alias("last_seen_id")
    )
    current_items = map_ids_to_items(
        hash_id_columns(sessions.toDF(SESSION_ID_COL, "candidate"), SESSION_ID_COL),
        build_item_lookup(popularity),
        "candidate",
    )
    top_candidates = recommended_ids(
        score_and_rank_candidates(
            source_weights, links, current_items, SESSION_ID_COL, k, join_keys
        ),
        popularity,
        SESSION_ID_COL,
    )
    popular_ids = [
        row[LISTING_ID_COL]
        for row in popularity.orderBy(F.desc("n_sessions"), LISTING_ID_COL).take(k)
    ]
    padded_ids = F.concat(
        F.coalesce("recommended_ids", F.array()),
        F.lit(popular_ids).cast("array<string>"),
    )
    recommendations = sessions.join(
        top_candidates.toDF("owner", "recommended_ids"),
        digest(SESSION_ID_COL) == F.col("owner"),
        "left",
    )
    return recommendations.drop("owner").withColumn(
        "recommended_ids", F.slice(F.array_distinct(padded_ids), 1, k)
    )


@dataclass(frozen=True)
class NextListingModel:
    """Item-to-item recommender over browsing ``neighbors``, with popularity (``reach``) as a fallback for short lists."""

    neighbors: DataFrame
    reach: DataFrame

    @classmethod
    def train(
        cls,
        steps: DataFrame,
        model_dir: str,
        links_per_listing: int | None = LINKS_PER_LISTING,
        listings: DataFrame | None = None,
    ) -> "NextListingModel":
        """Train on session steps and save the model to ``model_dir``.

        ``links_per_listing`` limits the model size; ``None`` keeps every link. For steps derived from
        :class:`~doorstep.models.views.CompactViews`, pass its ``listings``; scoring still uses string ids.
        """
        spark = steps.sparkSession
        with scratch_scope(spark):
            popularity = store_table(
                compute_listing_popularity(steps, listings), f"{model_dir}/reach"
            )
            transitions = as_moves(steps)
            if listings is None:
                transitions = map_ids_to_items(
                    transitions, build_item_lookup(popularity), "from_id", "to_id"
                )
            neighbor_links = find_browsing_neighbors(
                transitions, links_per_listing, backward_weight=0.5
            )
            revisit_links = popularity.selectExpr(
                f"item AS {LISTING_ID_COL}",
                "item AS candidate",
                f"{REVISIT_AFFINITY!r}D AS affinity",
            )
            write_table(
                neighbor_links.unionByName(revisit_links), f"{model_dir}/neighbors"
            )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NextListingModel":
        """Load a model saved by :meth:`train`."""
        return cls(
            read_table(spark, f"{model_dir}/neighbors"),
            read_table(spark, f"{model_dir}/reach"),
        )

    def recommend(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return ``last_seen_id`` and ``k`` distinct ``recommended_ids`` per session in :func:`with_step_age` output."""
        weight = F.sum(F.pow(F.lit(DECAY_PER_STEP), F.col("age") - 1)).alias("weight")
        encoded_history = map_ids_to_items(
            hash_id_columns(history, SESSION_ID_COL),
            build_item_lookup(self.reach),
            LISTING_ID_COL,
        )
        return build_recommendation_lists(
            encoded_history.groupBy(SESSION_ID_COL, LISTING_ID_COL).agg(weight),
            self.neighbors,
            [LISTING_ID_COL],
            history,
            self.reach,
            k,
        )
