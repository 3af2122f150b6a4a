"""Listing embeddings in which co-viewed listings have similar vectors.

Each listing is initialized with a pseudo-random vector and repeatedly averaged with the listings viewed just before or
after it, as in Cleora (Rychalska et al., 2021). Vectors stay in a DataFrame throughout, so unlike word2vec the
vocabulary does not have to fit on one machine, and no random state is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL
from doorstep.functions.text import digest
from doorstep.operators.graph import WeightedGraph, make_message_aggregator
from doorstep.operators.joins import hash_id_columns
from doorstep.sources.workspace import materialize


def compute_listing_embeddings(
    steps: DataFrame, dimensions: int = 32, iterations: int = 4, min_sessions: int = 5
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each listing that appears in at least ``min_sessions`` sessions.

    ``steps`` is scanned twice, so it should be materialized.
    """
    session_counts = (
        hash_id_columns(steps, SESSION_ID_COL)
        .groupBy(LISTING_ID_COL)
        .agg(F.count_distinct(SESSION_ID_COL).alias("n_sessions"))
    )
    # Each step also adds a self-loop, so a listing retains part of its own vector in every iteration.
    edges_expr = f"stack(3, {LISTING_ID_COL}, next_id, next_id, {LISTING_ID_COL}, {LISTING_ID_COL}, {LISTING_ID_COL}) AS (from_id, to_id)"
    pairs = (
        hash_id_columns(steps, LISTING_ID_COL, "next_id")
        .selectExpr(edges_expr)
        .dropna()
    )
    nodes, edges = WeightedGraph.build(
        pairs.groupBy("from_id", "to_id").agg(F.count("*").alias("weight"))
    )
    listings = materialize(
        session_counts.withColumn("id", digest(LISTING_ID_COL))
        .join(nodes, "id")
        .drop("id"),
        "listings",
    )
    aggregate_messages = make_message_aggregator(edges.drop("share"))

    vector_cols = [f"axis_{index}" for index in range(dimensions)]
    init_exprs = (
        f"xxhash64({LISTING_ID_COL}, '{name}') / pow(2, 63) AS {name}"
        for name in vector_cols
    )
    vectors = _l2_normalize(
        listings.selectExpr("node", "parts", *init_exprs), vector_cols
    )
    for _ in range(iterations):
        vectors = _l2_normalize(
            aggregate_messages(
                vectors, [f"sum({name} * weight) AS {name}" for name in vector_cols]
            ),
            vector_cols,
        )

    embeddings = listings.filter(F.col("n_sessions") >= min_sessions).join(
        vectors, "node"
    )
    return embeddings.selectExpr(
        LISTING_ID_COL, "n_sessions", f"array({', '.join(vector_cols)}) AS embedding"
    )


def _l2_normalize(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    with_norm = vectors.selectExpr(
        "*", f"sqrt({' + '.join(f'{name} * {name}' for name in vector_cols)}) AS length"
    )
    return with_norm.selectExpr(
        "node", "parts", *(f"{name} / length AS {name}" for name in vector_cols)
    )
