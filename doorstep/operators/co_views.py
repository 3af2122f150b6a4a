"""Co-occurrence of listings viewed in the same session.

Pairs are enumerated directly only for short sessions, because the pair count is quadratic in session length and blows
up for long sessions, such as an unflagged crawler's. Listings that appear in exactly the same long sessions have
identical counts over those sessions, so they are grouped into a *cohort*. Cohorts are compared block by block, with each
task counting co-occurrences and keeping only the top results per cohort, so the full pair table is never shuffled or
materialized. The result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL
from doorstep.frames import prefix_columns, top_k_per_group
from doorstep.functions.text import digest
from doorstep.operators.events import is_not_bot
from doorstep.operators.joins import hash_id_columns, join_lookup, materialize_lookup
from doorstep.operators.ordering import number_rows, with_sort_position
from doorstep.sources.workspace import materialize

LONG_SESSION_THRESHOLD = 128
BLOCK_SIZE = 512


def co_viewed_listings(
    events: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    long_session: int = LONG_SESSION_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each listing's top ``k`` co-viewed listings by shared session count, requiring at least ``min_shared``.

    Known bots are excluded. Ties go to the smaller id. ``long_session`` and ``block_size`` only affect performance.
    """
    valid_events = events.filter(
        is_not_bot() & (F.trim(SESSION_ID_COL) != "") & F.isnotnull(LISTING_ID_COL)
    )
    views = materialize(
        hash_id_columns(valid_events, SESSION_ID_COL, LISTING_ID_COL)
        .select(SESSION_ID_COL, LISTING_ID_COL)
        .distinct(),
        "views",
    )
    session_counts = views.groupBy(F.col(LISTING_ID_COL).alias("_listing")).agg(
        F.count("*").alias("n_sessions")
    )
    listing_ids = (
        valid_events.select(LISTING_ID_COL)
        .distinct()
        .withColumn("_listing", digest(LISTING_ID_COL))
    )
    frequent_listings = listing_ids.join(
        session_counts.filter(F.col("n_sessions") >= min_shared), "_listing"
    ).drop("_listing")
    listings = with_sort_position(frequent_listings, [LISTING_ID_COL], "item")
    item_lookup = materialize_lookup(
        hash_id_columns(listings.select(LISTING_ID_COL, "item"), LISTING_ID_COL)
    )
    session_lengths = views.groupBy(SESSION_ID_COL).count()
    long_sessions = materialize(
        session_lengths.filter(F.col("count") > long_session).select(SESSION_ID_COL),
        "long-sessions",
    )
    short_views, long_views = (
        views.join(long_sessions, SESSION_ID_COL, how)
        .join(item_lookup, LISTING_ID_COL)
        .select(SESSION_ID_COL, "item")
        for how in ("left_anti", "left_semi")
    )

    baskets = short_views.groupBy(SESSION_ID_COL).agg(
        F.collect_list("item").alias("items")
    )
    pairs = baskets.selectExpr("explode(items) AS item", "items").selectExpr(
        "item", "explode(items) AS other_item"
    )
    pair_counts = (
        pairs.filter("item != other_item")
        .groupBy("item", "other_item")
        .agg(F.count("*").alias("n_shared"))
    )
    if not long_sessions.isEmpty():
        pair_counts = _add_long_sessions(
            pair_counts, long_views, k, min_shared, block_size
        )

    frequent_pairs = pair_counts.filter(F.col("n_shared") >= min_shared)
    top_pairs = top_k_per_group(
        frequent_pairs, ["item"], _ranking_order(), k, "pair_rank"
    )
    return (
        top_pairs.join(listings, "item")
        .join(prefix_columns(listings, "other_"), "other_item")
        .selectExpr(
            f"{LISTING_ID_COL} AS base_id",
            "pair_rank",
            f"other_{LISTING_ID_COL} AS other_id",
            "n_shared",
            "n_shared / sqrt(double(n_sessions) * other_n_sessions) AS cosine",
        )
    )


def _add_long_sessions(
    pair_counts: DataFrame, views: DataFrame, k: int, min_shared: int, block_size: int
) -> DataFrame:
    """Add long-session counts to ``pair_counts``, plus pairs that could reach the top ``k`` on long sessions alone."""
    views = materialize(views, "long-views")
    # Fingerprint each listing's set of long sessions with two independent 64-bit hashes to avoid collecting the set.
    digests = ", ".join(
        f"bit_xor(xxhash64({seed}, {SESSION_ID_COL})) AS digest_{seed}"
        for seed in (1, 2)
    )
    fingerprints = views.groupBy("item").agg(
        F.expr(f"struct({digests}) AS cohort"), F.count("*").alias("n_long")
    )
    members = materialize(fingerprints, "cohorts")

    # Intersect the long sessions of each existing pair, probing from the listing that has fewer of them.
    cohort_pairs = pair_counts.join(members, "item").join(
        prefix_columns(members, "other_"), "other_item"
    )
    probes = cohort_pairs.selectExpr(
        "item AS base",
        "other_item",
        "if(n_long <= other_n_long, item, other_item) AS item",
        "if(n_long <= other_n_long, other_item, item) AS busier",
    )
    shared_sessions = probes.join(views, "item").join(
        views.toDF(SESSION_ID_COL, "busier"), [SESSION_ID_COL, "busier"], "left_semi"
    )
    partial_counts = pair_counts.union(
        shared_sessions.select("base", "other_item", F.lit(1))
    )
    total_counts = partial_counts.groupBy("item", "other_item").agg(
        F.sum("n_shared").alias("n_shared")
    )

    top_listings = _top_listings_per_cohort(
        members.filter(F.col("n_long") >= min_shared), views, k + 1, block_size
    )
    long_session_counts = (
        join_lookup(members, top_listings, "cohort")
        .filter("item != other_item")
        .select(total_counts.columns)
    )
    return (
        total_counts.union(long_session_counts)
        .groupBy("item", "other_item")
        .agg(F.max("n_shared").alias("n_shared"))
    )


def _top_listings_per_cohort(
    members: DataFrame, views: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each cohort's top ``k`` listings by shared long sessions, including its own members.

    Blocks are ordered by descending long-session count. A cohort's k-th highest count in the first block is a lower
    bound, used to prune later blocks whose listings have too few sessions to reach it.
    """
    # Cohort members tie on long sessions and rank by id, so only the first k of each cohort are needed.
    representatives = number_rows(
        top_k_per_group(members, ["cohort"], ["item"], k),
        [F.desc("n_long"), "item"],
        "place",
    )
    block_views = views.join(
        representatives.withColumn("block", F.expr(f"(place - 1) DIV {block_size}")),
        "item",
    )
    candidates = block_views.groupBy(SESSION_ID_COL, "block").agg(
        F.collect_list("item").alias("items"), F.max("n_long").alias("most")
    )
    candidates = materialize(
        prefix_columns(candidates, "other_", keep=[SESSION_ID_COL]), "hosts"
    )
    queries = block_views.filter("rank = 1")

    first_block_pairs = _top_co_occurrences(
        queries.withColumn("floor", F.lit(0)), candidates.filter("other_block = 0"), k
    )
    initial_pairs = materialize(first_block_pairs, "first-favorites")
    lower_bounds = initial_pairs.filter(F.col("rank") == k).selectExpr(
        "item", "n_shared AS floor"
    )
    remaining_pairs = _top_co_occurrences(
        queries.join(lower_bounds, "item", "left").fillna(0),
        candidates.filter("other_block > 0"),
        k,
    )
    top_pairs = top_k_per_group(
        initial_pairs.union(remaining_pairs), ["item"], _ranking_order(), k
    )
    return top_pairs.join(representatives.select("item", "cohort"), "item").select(
        "cohort", "other_item", "n_shared"
    )


def _top_co_occurrences(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates for each query item by co-occurrence count.

    Items are shuffled as arrays; each task explodes them into pairs, counts those and keeps the top ``k``. A candidate
    pruned in one session may be undercounted, but it could not have reached the query's lower bound (``floor``) anyway.
    """
    query_blocks = queries.groupBy(SESSION_ID_COL, "block").agg(
        F.collect_list(F.struct("item", "floor")).alias("party")
    )
    eligible_items = (
        "filter(party, visitor -> visitor.floor <= other_most).item AS items"
    )
    block_pairs = query_blocks.join(candidates, SESSION_ID_COL).selectExpr(
        "block", "other_block", eligible_items, "other_items"
    )
    # The arrays are small relative to the work they generate, so AQE must not coalesce these partitions.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = block_pairs.filter("size(items) > 0").repartition(
        num_partitions, "block", "other_block"
    )
    pairs = partitioned.withColumn("item", F.explode("items")).withColumn(
        "other_item", F.explode("other_items")
    )
    pair_counts = pairs.groupBy("block", "other_block", "item", "other_item").agg(
        F.count("*").alias("n_shared")
    )
    return top_k_per_group(
        pair_counts.select("item", "other_item", "n_shared"),
        ["item"],
        _ranking_order(),
        k,
    )


def _ranking_order() -> list[Column]:
    return [F.desc("n_shared"), F.asc("other_item")]
