"""Shared recommender components: item-to-item links from consecutive views, and candidate scoring over those links.

Links and score contributions far outnumber steps, so they avoid string columns. A listing is encoded as ``item``, an
integer that preserves id order and therefore breaks ties the same way. Sessions and users are keyed by hashed id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL
from doorstep.frames import top_k_per_group
from doorstep.operators.joins import hash_id_columns, materialize_lookup
from doorstep.operators.ordering import split_large_groups
from doorstep.sources.workspace import materialize

# Default number of links a model keeps per listing. A very popular listing is linked to most of the catalog, so without
# a limit the cost of scoring would grow with visitors times listings.
LINKS_PER_LISTING = 100

# Counted in history rows, each of which explodes into one score contribution per link of its source.
_SCORING_ROWS_PER_TASK = 30_000


def build_item_lookup(listings: DataFrame) -> DataFrame:
    """Build the lookup table from hashed listing id to ``item`` used by :func:`map_ids_to_items`."""
    return materialize_lookup(
        hash_id_columns(listings.select(LISTING_ID_COL, "item"), LISTING_ID_COL)
    )


def map_ids_to_items(df: DataFrame, item_lookup: DataFrame, *id_cols: str) -> DataFrame:
    """Replace the listing ids in ``id_cols`` with items from :func:`build_item_lookup`, dropping unmatched rows."""
    df = hash_id_columns(df, *id_cols)
    for name in id_cols:
        df = (
            df.join(item_lookup.toDF(name, "_item"), name)
            .drop(name)
            .withColumnRenamed("_item", name)
        )
    return df


def select_top_links(
    observed_links: DataFrame, source_keys: Sequence[str], links_per_source: int | None
) -> DataFrame:
    """Return each source's top ``links_per_source`` candidates (all if ``None``) with their share of its ``weight``."""
    weights = materialize(
        observed_links.groupBy(*source_keys, "candidate").agg(
            F.sum("weight").alias("weight")
        ),
        "weights",
    )
    totals = weights.groupBy(*source_keys).agg(F.sum("weight").alias("total"))
    if links_per_source is not None:
        weights = top_k_per_group(
            weights, source_keys, [F.desc("weight"), "candidate"], links_per_source
        )
    return weights.join(totals, list(source_keys)).selectExpr(
        *source_keys, "candidate", "weight / total AS affinity"
    )


def find_browsing_neighbors(
    transitions: DataFrame, links_per_listing: int | None, backward_weight: float
) -> DataFrame:
    """Apply :func:`select_top_links` to transitions, each of which also adds a reverse link with ``backward_weight``."""
    bidirectional_links = transitions.selectExpr(
        f"stack(2, from_id, to_id, 1D, to_id, from_id, {backward_weight!r}D) AS ({LISTING_ID_COL}, candidate, weight)"
    )
    return select_top_links(bidirectional_links, [LISTING_ID_COL], links_per_listing)


def score_and_rank_candidates(
    history: DataFrame,
    links: DataFrame,
    exclusions: DataFrame,
    group_col: str,
    k: int,
    join_keys: Sequence[str] = (LISTING_ID_COL,),
) -> DataFrame:
    """Rank the top ``k`` candidates per group, omitting the (group, ``candidate``) pairs in ``exclusions``.

    A candidate's score is the sum of its affinity to each source in the group's history times that source's ``weight``.
    Each source's links are shuffled as one row of arrays, then exploded, summed and truncated in the group's partition,
    so individual contributions are never shuffled. Only groups with very long histories are spread over multiple tasks.
    """
    history = materialize(history, "history")
    regular_links, skewed_links = split_large_groups(links, join_keys)
    adjacency_lists = regular_links.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct("affinity", "candidate"))).alias("links")
    )
    if skewed_links is not None:
        adjacency_lists = adjacency_lists.union(
            skewed_links.select(*join_keys, F.array(F.struct("affinity", "candidate")))
        )
    adjacency_lists = materialize(
        adjacency_lists.selectExpr(
            *join_keys, "links.candidate AS candidates", "links.affinity AS affinities"
        ),
        "links",
    )

    def build_scoring_rows(df: DataFrame) -> DataFrame:
        candidate_rows = (
            df.filter("candidate IS NULL")
            .join(adjacency_lists, list(join_keys))
            .select(group_col, "weight", "candidates", "affinities")
        )
        exclusion_rows = df.filter("candidate IS NOT NULL").select(
            group_col, F.array("candidate").alias("candidates")
        )
        return candidate_rows.unionByName(exclusion_rows, allowMissingColumns=True)

    history_and_exclusions = history.unionByName(
        materialize(exclusions, "barred"), allowMissingColumns=True
    )
    regular_rows, skewed_rows = split_large_groups(history_and_exclusions, [group_col])
    n_partitions = max(
        history.sparkSession.sparkContext.defaultParallelism,
        history.count() // _SCORING_ROWS_PER_TASK + 1,
    )
    ranked = _aggregate_candidate_scores(
        build_scoring_rows(regular_rows).repartition(n_partitions, group_col),
        group_col,
        k,
    )
    return (
        ranked
        if skewed_rows is None
        else ranked.union(
            _aggregate_candidate_scores(build_scoring_rows(skewed_rows), group_col, k)
        )
    )


def select_top_candidates(scored: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring candidates per group with their ``rank``."""
    return top_k_per_group(
        scored, [group_col], [F.desc("score"), "candidate"], k
    ).select(group_col, "rank", "candidate")


def recommended_ids(
    ranked: DataFrame, listings: DataFrame, group_col: str
) -> DataFrame:
    """Collect each group's candidates into ``recommended_ids`` in rank order. ``listings`` maps ``item`` back to id."""
    with_listing_ids = ranked.join(
        listings.select(LISTING_ID_COL, F.col("item").alias("candidate")), "candidate"
    )
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("rank", LISTING_ID_COL)))
    return with_listing_ids.groupBy(group_col).agg(
        sorted_by_rank[LISTING_ID_COL].alias("recommended_ids")
    )


def _aggregate_candidate_scores(
    scoring_rows: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Sum scores and keep the top ``k`` per group. Integer sums make the ranking independent of task finish order."""
    contributions = scoring_rows.selectExpr(
        group_col,
        "weight",
        "inline(arrays_zip(candidates, ifnull(affinities, array())))",
    )
    scored = (
        contributions.toDF(group_col, "weight", "candidate", "affinity")
        .groupBy(group_col, "candidate")
        .agg(
            F.expr("sum(ceil(weight * affinity * 1e9)) AS score"),
            F.expr("bool_or(weight IS NULL) AS barred"),
        )
    )
    return select_top_candidates(scored.filter("NOT barred"), group_col, k)
