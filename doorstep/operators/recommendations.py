"""Evaluate served recommendation lists with columns ``list_id``, ``model``, ``base_id`` and ``recommended_ids``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL
from doorstep.frames import join_null_safe
from doorstep.functions.text import digest
from doorstep.operators.joins import hash_id_columns, join_lookup
from doorstep.operators.ordering import with_preceding_aggregates
from doorstep.operators.sessions import as_moves, steps
from doorstep.operators.similarity import Scorer, quantize_score
from doorstep.sources.workspace import materialize

MEMBERS_PER_TILE = 64


def score_recommended_pairs(lists: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute per-feature terms and the similarity score for each distinct (base, recommended) listing pair."""
    pairs = lists.select(
        "base_id", F.explode("recommended_ids").alias("recommended_id")
    ).distinct()
    return scorer.score_pairs(pairs, "base_id", "recommended_id")


def score_entries(lists: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one scored row per list entry, excluding unknown listings and the base listing. Duplicates are kept."""
    entries = scorer.attach(lists, "base_id", "_base").withColumn(
        "recommended_id", F.explode("recommended_ids")
    )
    valid_entries = scorer.attach(
        entries.filter("recommended_id != base_id"), "recommended_id", "_entry"
    )
    score = scorer.score(scorer.features("_base."), scorer.features("_entry."))
    return valid_entries.withColumn("similarity_score", score).drop(
        "_base", "_entry", "recommended_ids"
    )


def rank_recommendations(lists: DataFrame, scorer: Scorer) -> DataFrame:
    """Rank each list's entries by descending score. Each window partition is bounded by the size of one input row."""
    rank_window = Window.partitionBy("list_id").orderBy(
        quantize_score("similarity_score").desc(), "recommended_id"
    )
    return score_entries(lists, scorer).select(
        "list_id",
        F.row_number().over(rank_window).alias("score_rank"),
        "base_id",
        "recommended_id",
        "similarity_score",
    )


def score_with_weight_profiles(
    lists: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Score each recommended pair under every profile (``profile_name`` and a ``w_<feature>`` per feature).

    Features with a null, NaN or infinite weight are ignored. Terms are computed once per pair. Pairs are hashed into
    buckets and the profiles are replicated to each bucket, so the join spreads across tasks whichever side is large.
    """
    scorer = Scorer.fit(
        catalog, {name[2:]: 1.0 for name in profiles.columns if name.startswith("w_")}
    )
    n_buckets = 4 * lists.sparkSession.sparkContext.defaultParallelism
    finite_weights = (
        f"if(abs(w_{name}) < double('inf'), w_{name}, 0D) AS w_{name}"
        for name in scorer.weights
    )
    replicated_profiles = profiles.selectExpr(
        "profile_name",
        *finite_weights,
        f"explode(sequence(0, {n_buckets - 1})) AS lane",
    )
    bucket = F.pmod(F.hash("base_id", "recommended_id"), n_buckets)
    scored = join_lookup(
        score_recommended_pairs(lists, scorer).withColumn("lane", bucket),
        replicated_profiles,
        "lane",
    )

    total_weight = " + ".join(f"w_{name}" for name in scorer.weights) or "0"
    weighted_sum = (
        " + ".join(f"w_{name} * {name}_term" for name in scorer.weights) or "0"
    )
    score = f"if({total_weight} > 0, ({weighted_sum}) / ({total_weight}), 0D) AS similarity_score"
    return scored.selectExpr("profile_name", "base_id", "recommended_id", score)


def model_quality(lists: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute served and scored counts, mean similarity to the base listing, and catalog coverage per model."""
    entries = score_entries(lists, scorer).select(
        "model", "list_id", "recommended_id", "similarity_score"
    )
    scored = materialize(entries, "entries")
    served_counts = lists.groupBy("model").agg(
        F.count("*").alias("n_lists"),
        F.expr("sum(coalesce(array_size(recommended_ids), 0)) AS n_entries"),
    )
    per_list = scored.groupBy("model", "list_id").agg(
        F.count("*").alias("n"), F.avg("similarity_score").alias("mean")
    )
    similarity = per_list.groupBy("model").agg(
        F.sum("n").alias("n_scored"),
        F.count("*").alias("n_scored_lists"),
        F.avg("mean").alias("mean_similarity"),
    )
    distinct_counts = scored.groupBy("model").agg(
        F.count_distinct("recommended_id").alias("n_recommended")
    )
    report = join_null_safe(
        join_null_safe(served_counts, similarity, ["model"], "left"),
        distinct_counts,
        ["model"],
        "left",
    )
    report = report.fillna(0, ["n_scored", "n_scored_lists", "n_recommended"])
    coverage = F.try_divide("n_recommended", F.lit(scorer.listings.count()))
    return report.withColumn("catalog_coverage", coverage).drop("n_recommended")


def list_diversity(
    lists: DataFrame, scorer: Scorer, members_per_tile: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Compute the mean and maximum pairwise similarity of each list with at least two distinct known members.

    To avoid exploding pairs into rows, members are grouped into tiles and the scores for each tile pair are reduced
    to a sum and a maximum within one row. A typical list fits in one tile; very long lists spread across tasks.
    """
    entries = lists.selectExpr(
        "list_id",
        "posexplode(array_except(recommended_ids, array(base_id))) AS (place, id)",
    )
    valid_entries = scorer.attach(entries, "id", "member").withColumn(
        "tile", F.expr(f"place DIV {members_per_tile}")
    )
    tiles = materialize(
        valid_entries.groupBy("list_id", "tile").agg(
            F.collect_list("member").alias("members")
        ),
        "tiles",
    )
    tile_pairs = tiles.selectExpr(
        "*", "explode(sequence(0L, tile)) AS other_tile"
    ).join(tiles.toDF("list_id", "other_tile", "others"), ["list_id", "other_tile"])

    is_same_tile = F.expr("tile = other_tile")

    def score_member_pairs(member: Column, index: Column) -> Column:
        other_members = F.when(is_same_tile, F.slice("others", 1, index)).otherwise(
            F.col("others")
        )
        return F.transform(other_members, lambda other: scorer.score(member, other))

    scored = tile_pairs.withColumn(
        "scores", F.flatten(F.transform("members", score_member_pairs))
    )
    tile_pair_stats = scored.selectExpr(
        "list_id",
        "if(tile = other_tile, members.city, array()) AS cities",
        "size(scores) AS n_pairs",
        "aggregate(scores, 0D, (total, score) -> total + score) AS total",
        "array_max(scores) AS best",
    )
    agg_exprs = (
        "sum(size(cities)) AS n_members",
        "try_divide(sum(total), sum(n_pairs)) AS mean_similarity",
        "max(best) AS max_similarity",
        "bigint(size(array_distinct(flatten(collect_list(array_compact(cities)))))) AS n_cities",
    )
    return (
        tile_pair_stats.groupBy("list_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("n_members >= 2")
    )


def hit_rate(lists: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Compute hit rate and MRR at ``k`` per model. The target is the next viewed listing other than the base.

    Lists and browsing steps are unioned and sorted by descending timestamp, so each list picks up its next step
    without being joined to every event in its session.
    """
    served = lists.dropna(subset=[SESSION_ID_COL, "served_at"]).selectExpr(
        SESSION_ID_COL,
        "served_at AS event_ts",
        "list_id",
        "model",
        "base_id",
        f"slice(recommended_ids, 1, {k}) AS shown",
    )
    views = events.select(SESSION_ID_COL, "event_ts", LISTING_ID_COL)
    matched_views = materialize(
        join_lookup(
            views, served.select(SESSION_ID_COL).distinct(), SESSION_ID_COL, "left_semi"
        ),
        "views",
    )
    browsing_steps = steps(matched_views).selectExpr(
        SESSION_ID_COL, "event_ts", f"struct({LISTING_ID_COL} AS id, next_id) AS step"
    )
    timeline = with_preceding_aggregates(
        served.unionByName(browsing_steps, allowMissingColumns=True),
        [SESSION_ID_COL],
        [F.desc("event_ts"), F.desc_nulls_first("step.id"), "list_id"],
        lasts={"upcoming": F.col("step")},
    )
    target = "if(upcoming.id = base_id, upcoming.next_id, upcoming.id)"
    target_positions = timeline.filter(
        f"step IS NULL AND {target} IS NOT NULL"
    ).selectExpr("model", f"nullif(array_position(shown, {target}), 0) AS position")
    agg_exprs = (
        "count(*) AS n_lists",
        "count(position) AS n_hits",
        "count(position) / count(*) AS hit_rate",
        "avg(coalesce(1 / position, 0)) AS mrr",
    )
    return target_positions.groupBy("model").agg(*map(F.expr, agg_exprs))


def session_coherence(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Summarize the similarity between consecutively viewed known listings in each session."""
    transitions = hash_id_columns(
        as_moves(steps(events)), SESSION_ID_COL, "from_id", "to_id"
    )
    compact_scorer = scorer.with_listings(
        hash_id_columns(scorer.packed().listings, LISTING_ID_COL)
    )
    per_session = (
        compact_scorer.score_pairs(transitions, "from_id", "to_id")
        .groupBy(F.col(SESSION_ID_COL).alias("_session"))
        .agg(
            F.count("*").alias("n_moves"),
            F.avg("similarity_score").alias("mean_similarity"),
            F.min("similarity_score").alias("min_similarity"),
            F.expr("count_if(city_term = 1) AS n_same_city"),
        )
    )
    sessions = (
        events.select(SESSION_ID_COL)
        .distinct()
        .withColumn("_session", digest(SESSION_ID_COL))
    )
    return sessions.join(per_session, "_session").drop("_session")
