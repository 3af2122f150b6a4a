"""Similarity search over listings without an all-pairs comparison.

The exact searches sort each group of listings so that similar ones are adjacent, split the result into blocks, and
build a tree over the blocks. A block's min/max feature statistics give an upper bound on its members' scores, so
blocks that cannot reach the score threshold are pruned. Each level of the tree is one equi-join.
For top-k search, the threshold comes from an initial beam search of the blocks with the highest bounds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.columns import ADDRESS_COLUMNS, LISTING_ID_COL
from doorstep.frames import count_input_files, prefix_columns, top_k_per_group
from doorstep.functions.text import hash_columns
from doorstep.operators.graph import connected_components
from doorstep.operators.joins import join_lookup
from doorstep.operators.ordering import number_rows
from doorstep.operators.similarity import (
    DEFAULT_WEIGHTS,
    Scorer,
    categorical_term,
    jaccard_term,
    numeric_term,
    quantize_score,
)
from doorstep.sources.workspace import materialize


@dataclass(frozen=True)
class TreeShape:
    """Search tree settings: listings per block, children per node, and the beam width of the initial search.

    These affect performance only, never results.
    """

    block_size: int = 16
    fan_out: int = 8
    beam: int = 8


DEFAULT_SHAPE = TreeShape()

# Maximum number of scored pairs that a task can rank in memory.
_PAIRS_PER_TASK = 3_000_000


def most_similar(
    catalog: DataFrame,
    k: int = 10,
    group_cols: Sequence[str] = ADDRESS_COLUMNS,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    shape: TreeShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Find each listing's exact ``k`` nearest neighbors among those matching on the string columns ``group_cols``.

    Ties are broken by the smaller id. A listing with a null or empty value in ``group_cols`` has no candidates.
    """
    has_group_key = F.forall(F.array(*group_cols), lambda value: value != "")
    grouped = catalog.withColumn(
        "group", F.when(has_group_key, hash_columns(*group_cols))
    )
    scorer = Scorer.fit(
        grouped, weights, keep=["group"], serial_by=[LISTING_ID_COL]
    ).packed()
    listings = scorer.listings.filter(F.isnotnull("group")).drop(LISTING_ID_COL)
    listings = listings.withColumn("twins", hash_columns("group", *scorer.columns))

    # Listings with identical features share one search, and only the first k + 1 of them can appear in any top k.
    capped_listings = top_k_per_group(listings, ["twins"], ["serial"], k + 1, "twin")
    candidates = _assign_blocks(
        capped_listings, ["group", *scorer.columns, "serial"], shape.block_size
    )
    probes = candidates.filter("twin = 1").select("serial", "group", *scorer.columns)
    matches = _best_matches(probes, _Tree.over(candidates, scorer, shape), k + 1)
    matches_by_hash = matches.join(candidates.select("serial", "twins"), "serial").drop(
        "serial"
    )
    return _top_k_with_ids(
        join_lookup(listings.select("serial", "twins"), matches_by_hash, "twins"),
        scorer,
        k,
    )


def approximately_most_similar(
    catalog: DataFrame,
    k: int = 10,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    n_orders: int = 12,
    block_size: int = 32,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors of each listing across the whole catalog, with exact scores.

    The catalog is sorted ``n_orders`` times, each time by a different MinHash signature of the amenities and by the
    other features, and each listing is compared with the others in its block. The number of comparisons per listing
    is fixed regardless of catalog size or skew. Increasing ``n_orders`` improves recall.
    """
    scorer = Scorer.fit(catalog, weights, serial_by=[LISTING_ID_COL])
    scorer = scorer.with_listings(
        scorer.listings.withColumn("all_amenities", F.col("amenities"))
    ).packed()
    replicated = _repartition_across_cores(
        scorer.listings.drop(LISTING_ID_COL)
    ).selectExpr("*", f"explode(sequence(1, {n_orders})) AS turn")
    # Every second ordering sorts by the categorical features, such as city, before the amenity signature.
    category = F.when(F.expr("turn % 2 = 0"), F.xxhash64("turn", *scorer.categorical))
    signature = F.expr(
        "sort_array(transform(all_amenities, amenity -> xxhash64(amenity, turn)))"
    )
    keyed = replicated.withColumns({"category": category, "signature": signature}).drop(
        "all_amenities"
    )
    sort_cols = [
        "turn",
        "category",
        "signature",
        *scorer.categorical,
        *reversed(scorer.ranges),
        "serial",
    ]
    rows_per_block = max(block_size, 3 * k)
    parallelism = catalog.sparkSession.sparkContext.defaultParallelism
    n_replicated_rows = scorer.listings.count() * n_orders

    def repartition_by_pair_count(
        df: DataFrame, key: str, pairs_per_row: int
    ) -> DataFrame:
        return df.repartition(
            max(parallelism, n_replicated_rows * pairs_per_row // _PAIRS_PER_TASK + 1),
            key,
        )

    # Score each block and select its members' top k pairs in the same task, so only those pairs are shuffled.
    blocks = repartition_by_pair_count(
        _assign_blocks(keyed, sort_cols, rows_per_block).select(
            "block", "serial", *scorer.columns
        ),
        "block",
        rows_per_block,
    )
    pairs = _score_block_pairs(blocks, blocks.hint("shuffle_hash"), ["block"], scorer)
    top_pairs = _top_k_pairs(pairs, ["serial", "block"], k).select(
        "serial", "other_serial", "score"
    )
    return _top_k_with_ids(
        repartition_by_pair_count(top_pairs, "serial", k).withColumn(
            "steps", quantize_score("score")
        ),
        scorer,
        k,
    )


def group_duplicate_listings(
    catalog: DataFrame,
    threshold: float = 0.85,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    shape: TreeShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Group listings that likely advertise the same property. ``group_id`` is the group's smallest id.

    Two listings are connected by an edge if they share postal code and area and score at least ``threshold``. Groups
    are the connected components, which need only a subset of the edges. A *series* is a set of listings that differ
    only in price: if two series have an edge, they also have one between members with no other member's price between
    them. Only those edges are generated, so near-duplicates form a chain rather than a clique.
    """
    if "price" not in weights:
        raise ValueError("Grouping lookalikes needs a weight for price.")
    has_group_key = F.expr("cep != '' AND usable_areas IS NOT NULL")
    grouped = catalog.withColumn(
        "group", F.when(has_group_key, hash_columns("cep", "usable_areas"))
    )
    scorer = Scorer.fit(
        grouped, weights, keep=["group"], serial_by=["price", LISTING_ID_COL]
    ).packed()
    series_key = hash_columns(
        "group", *(name for name in scorer.columns if name != "price")
    )
    listings = scorer.listings.filter(F.isnotnull("group")).withColumn(
        "series", series_key
    )

    sort_cols = [
        "group",
        *(name for name in scorer.columns if name != "price"),
        "serial",
    ]
    blocks = _assign_blocks(listings, sort_cols, shape.block_size)
    prev_by_price = blocks.selectExpr(
        "series", "position + 1 AS position", "serial AS cheaper"
    )
    next_by_price = blocks.selectExpr(
        "series", "position - 1 AS position", "serial AS dearer"
    )
    with_neighbors = blocks.join(prev_by_price, ["series", "position"], "left").join(
        next_by_price, ["series", "position"], "left"
    )
    candidates = materialize(
        with_neighbors.fillna({"cheaper": -1, "dearer": 2**63 - 1}).drop("series"),
        "candidates",
    )

    probes = candidates.drop("position", "block").withColumn(
        "floor", quantize_score(F.lit(threshold))
    )
    may_be_adjacent = F.expr(
        "min_cheaper <= serial AND serial < max_serial AND min_serial <= dearer"
    )
    tree = _Tree.over(candidates, scorer, shape, extremes=["serial", "cheaper"])
    matches = tree.search(
        probes,
        lambda probe_nodes: probe_nodes.filter(may_be_adjacent).filter(
            "bound >= floor"
        ),
    ).filter("steps >= floor")
    edges = matches.filter(
        "other_cheaper <= serial AND serial < other_serial AND other_serial <= dearer"
    )

    groups = connected_components(
        edges, LISTING_ID_COL, f"other_{LISTING_ID_COL}"
    ).toDF(LISTING_ID_COL, "group_id", "group_size")
    members = scorer.listings.select(LISTING_ID_COL).join(
        groups, LISTING_ID_COL, "left"
    )
    return members.selectExpr(
        LISTING_ID_COL,
        f"coalesce(group_id, {LISTING_ID_COL}) AS group_id",
        "coalesce(group_size, 1L) AS group_size",
    )


@dataclass(frozen=True)
class _Tree:
    """Search tree over blocks of candidates. ``levels`` holds per-node feature statistics, from the top level down."""

    candidates: DataFrame
    levels: Sequence[DataFrame]
    scorer: Scorer
    shape: TreeShape

    @classmethod
    def over(
        cls,
        candidates: DataFrame,
        scorer: Scorer,
        shape: TreeShape,
        extremes: Sequence[str] = (),
    ) -> "_Tree":
        """Build the tree. Nodes also store ``min_<name>`` and ``max_<name>`` for the columns in ``extremes``."""
        if min(scorer.weights.values(), default=0) < 0:
            raise ValueError("A search cannot bound scores that have negative weights.")
        block_counts = candidates.groupBy("group").agg(
            F.expr("max(block) - min(block) + 1 AS n_blocks")
        )
        max_blocks = block_counts.agg(F.max("n_blocks")).first()[0] or 1
        widths = [1]
        while widths[0] * shape.fan_out < max_blocks:
            widths.insert(0, widths[0] * shape.fan_out)

        stats_cols = [*scorer.ranges, *scorer.categorical, "n_amenities", *extremes]
        agg_exprs = [
            f"{agg_func}({name}) AS {agg_func}_{name}"
            for name in stats_cols
            for agg_func in ("min", "max")
        ]
        agg_exprs += [
            "bit_or(amenity_bits) AS any_bits",
            "bit_and(amenity_bits) AS all_bits",
        ]
        agg_exprs += ["max(size(amenities)) AS max_unpacked"]
        candidates_by_level = candidates.withColumn("width", F.explode(F.lit(widths)))
        nodes = candidates_by_level.groupBy(
            "width", "group", F.expr("block DIV width AS node")
        ).agg(*map(F.expr, agg_exprs))
        parent = F.expr(f"if(width = {widths[0]}, 0L, node DIV {shape.fan_out})")
        stored_nodes = materialize(nodes.withColumn("parent", parent), "nodes")
        return cls(
            candidates,
            [stored_nodes.filter(F.col("width") == width) for width in widths],
            scorer,
            shape,
        )

    def search(
        self, probes: DataFrame, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Score each probe against its group's candidates in the blocks that remain after pruning.

        At each level, ``prune`` receives the (probe, node) pairs with their score upper bound in ``bound``, and
        returns the pairs to descend into.
        """
        probe_cols = probes.columns
        probes = _repartition_across_cores(probes).withColumn("parent", F.expr("0L"))
        for nodes in self.levels:
            probe_nodes = probes.join(nodes, ["group", "parent"]).withColumn(
                "bound", quantize_score(_score_upper_bound(self.scorer))
            )
            probes = prune(probe_nodes).selectExpr(*probe_cols, "node AS parent")
        return _score_block_pairs(
            probes.withColumnRenamed("parent", "block"),
            self.candidates,
            ["group", "block"],
            self.scorer,
        )


def _best_matches(probes: DataFrame, tree: _Tree, k: int) -> DataFrame:
    """Return each probe's top ``k`` candidates, which may include the probe itself."""

    def prune_to_beam(probe_nodes: DataFrame) -> DataFrame:
        projected = probe_nodes.select(*probes.columns, "node", "bound")
        return top_k_per_group(
            projected, ["serial"], [F.desc("bound"), "node"], tree.shape.beam
        )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        projected = pairs.select("serial", "other_serial", "score", "steps")
        return top_k_per_group(
            projected, ["serial"], [F.desc("steps"), "other_serial"], k
        )

    beam_matches = select_top_k(tree.search(probes, prune_to_beam))
    thresholds = beam_matches.filter(F.col("rank") == k).selectExpr(
        "serial", "steps AS floor"
    )
    probes_with_threshold = join_lookup(probes, thresholds, "serial", "left").fillna(
        {"floor": 0}
    )
    return select_top_k(
        tree.search(
            probes_with_threshold,
            lambda probe_nodes: probe_nodes.filter("bound >= floor"),
        ).filter("steps >= floor")
    ).drop("rank")


def _score_upper_bound(scorer: Scorer) -> Column:
    """Return an upper bound on the score between a row's probe listing and any listing in that row's node."""
    terms = {
        name: numeric_term(
            F.expr(f"greatest(min_{name} - {name}, {name} - max_{name}, 0D)"),
            value_range,
        )
        for name, value_range in scorer.ranges.items()
    }
    for name in scorer.categorical:
        terms[name] = categorical_term(
            F.expr(f"min_{name} <= {name} AND {name} <= max_{name}")
        )
    guaranteed_extra = "bit_count(all_bits & ~amenity_bits)"
    possible_shared = (
        "bit_count(amenity_bits & any_bits) + least(size(amenities), max_unpacked)"
    )
    max_shared = f"least({possible_shared}, max_n_amenities - {guaranteed_extra})"
    min_extra = f"greatest({guaranteed_extra}, min_n_amenities - {max_shared})"
    terms["amenities"] = jaccard_term(
        F.expr(max_shared), F.expr(f"n_amenities + {min_extra}")
    )
    return scorer.combine(terms)


def _assign_blocks(
    listings: DataFrame, sort_cols: Sequence[str], block_size: int
) -> DataFrame:
    return number_rows(listings, sort_cols, "position").selectExpr(
        "*", f"(position - 1) DIV {block_size} AS block"
    )


def _repartition_across_cores(listings: DataFrame) -> DataFrame:
    """Repartition to use every core, since the data is small but each row is about to be compared many times."""
    spark = listings.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, count_input_files(listings)
    )
    return listings.repartition(n_partitions, "serial")


def _score_block_pairs(
    listings: DataFrame, candidates: DataFrame, join_keys: list[str], scorer: Scorer
) -> DataFrame:
    """Join listings to their block's candidates, adding each pair's ``score`` and its quantized value, ``steps``."""
    pairs = listings.join(
        prefix_columns(candidates, "other_", keep=join_keys), join_keys
    )
    score = scorer.score(scorer.features(), scorer.features("other_"))
    return pairs.withColumn("score", score).withColumn("steps", quantize_score("score"))


def _top_k_pairs(pairs: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Keep the pairs for each group's top ``k`` distinct matches, excluding self-matches, and add ``score_rank``."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("steps"), "other_serial"
    )
    ranked = pairs.filter("serial != other_serial").withColumn(
        "score_rank", F.dense_rank().over(rank_window)
    )
    return ranked.filter(F.col("score_rank") <= k)


def _top_k_with_ids(pairs: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """Return each listing's top ``k`` distinct matches, with serial numbers mapped back to listing ids."""
    top_pairs = (
        _top_k_pairs(pairs, ["serial"], k)
        .select("serial", "score_rank", "other_serial", "score")
        .distinct()
    )
    id_lookup = scorer.listings.select("serial", LISTING_ID_COL)
    with_ids = top_pairs.join(id_lookup.toDF("serial", "base_id"), "serial")
    with_ids = with_ids.join(
        id_lookup.toDF("other_serial", "recommended_id"), "other_serial"
    )
    return with_ids.selectExpr(
        "base_id", "score_rank", "recommended_id", "score AS similarity_score"
    )
