"""Item-based collaborative filtering that recommends unseen listings to logged-in users from their browsing history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, USER_ID_COL
from doorstep.functions.text import digest
from doorstep.models.neighbors import (
    LINKS_PER_LISTING,
    map_ids_to_items,
    select_top_candidates,
    find_browsing_neighbors,
    score_and_rank_candidates,
    build_item_lookup,
    recommended_ids,
)
from doorstep.operators.ordering import number_rows
from doorstep.operators.sessions import as_moves, steps
from doorstep.sources.tables import read_table, store_table, write_table
from doorstep.sources.workspace import materialize

_RANKS_PER_PAGE = 1_000


@dataclass(frozen=True)
class TasteModel:
    """Personalized recommender built from each user's ``seen`` listings, browsing ``neighbors`` and ``popularity``."""

    seen: DataFrame
    neighbors: DataFrame
    popularity: DataFrame

    @classmethod
    def train(
        cls,
        events: DataFrame,
        model_dir: str,
        links_per_listing: int | None = LINKS_PER_LISTING,
    ) -> "TasteModel":
        """Train on standardized events across each user's sessions and save the model to ``model_dir``.

        ``links_per_listing`` limits the model size; ``None`` keeps every link.
        """
        visits = materialize(steps(events, USER_ID_COL), "visits")
        seen = store_table(
            visits.groupBy(USER_ID_COL, LISTING_ID_COL).agg(
                F.count("*").alias("n_visits")
            ),
            f"{model_dir}/seen",
        )
        user_counts = number_rows(
            seen.groupBy(LISTING_ID_COL).agg(F.count("*").alias("n_users")),
            [LISTING_ID_COL],
            "item",
        )
        transitions = map_ids_to_items(
            as_moves(visits), build_item_lookup(user_counts), "from_id", "to_id"
        )
        write_table(
            find_browsing_neighbors(
                transitions, links_per_listing, backward_weight=1.0
            ),
            f"{model_dir}/neighbors",
        )
        write_table(
            number_rows(user_counts, [F.desc("n_users"), "item"], "place"),
            f"{model_dir}/popularity",
        )
        return cls.load(events.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TasteModel":
        """Load a model saved by :meth:`train`."""
        return cls(
            *(
                read_table(spark, f"{model_dir}/{name}")
                for name in ("seen", "neighbors", "popularity")
            )
        )

    def recommend(self, k: int = 10) -> DataFrame:
        """Return ``n_seen`` and ``k`` unseen ``recommended_ids`` per user, or all unseen listings if there are fewer."""
        visit_weights = self.seen.select(
            digest(USER_ID_COL).alias("owner"),
            LISTING_ID_COL,
            F.log1p("n_visits").alias("weight"),
        )
        history = materialize(
            map_ids_to_items(
                visit_weights, build_item_lookup(self.popularity), LISTING_ID_COL
            ),
            "seen",
        )
        seen = history.select("owner", F.col(LISTING_ID_COL).alias("candidate"))
        personalized = self._named(
            score_and_rank_candidates(history, self.neighbors, seen, "owner", k)
        )
        users = (
            self.seen.groupBy(USER_ID_COL)
            .agg(F.count("*").alias("n_seen"))
            .withColumn("owner", digest(USER_ID_COL))
        )
        users = users.join(personalized, "owner", "left").withColumn(
            "by_taste", F.coalesce("recommended_ids", F.array())
        )
        users = materialize(users.drop("recommended_ids"), "users")

        fallback = self._popular_unseen(users.filter(F.size("by_taste") < k), seen, k)
        padded_ids_expr = f"slice(array_distinct(concat(by_taste, coalesce(recommended_ids, array()))), 1, {k})"
        return users.join(fallback, "owner", "left").selectExpr(
            USER_ID_COL, "n_seen", f"{padded_ids_expr} AS recommended_ids"
        )

    def _popular_unseen(self, users: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """Return each user's ``k`` most popular unseen listings. Only the top ``n_seen + k`` ranks need checking."""
        pages = users.selectExpr(
            "owner",
            f"n_seen + {k} AS last",
            f"explode(sequence(1L, n_seen + {k}, {_RANKS_PER_PAGE})) AS first",
        )
        page_end = f"least(first + {_RANKS_PER_PAGE - 1}, last)"
        ranks = pages.selectExpr(
            "owner", f"explode(sequence(first, {page_end})) AS place"
        )
        popular_candidates = ranks.join(self.popularity, "place").selectExpr(
            "owner", "item AS candidate", "-place AS score"
        )
        return self._named(
            select_top_candidates(
                popular_candidates.join(seen, ["owner", "candidate"], "left_anti"),
                "owner",
                k,
            )
        )

    def _named(self, ranked: DataFrame) -> DataFrame:
        return recommended_ids(ranked, self.popularity, "owner")
