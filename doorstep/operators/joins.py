"""Skew-aware joins between a large fact table and a derived lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.columns import quoted
from doorstep.functions.text import digest
from doorstep.sources.workspace import materialize

BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``facts_df`` to a ``lookup_df`` with one row per join key.

    The lookup is materialized first, for two reasons. Spark then knows its actual size, and broadcasts it only if that
    is under the session's threshold. Above the threshold each side gets its own shuffle, which adaptive query
    execution (AQE) needs in order to split a skewed partition; it cannot do so when one side comes directly from an
    aggregation on the same key.

    Spark also skips skew handling when the next step reuses the join's partitioning. Materialize the result before
    grouping or joining on the same key again.
    """
    return facts_df.join(
        materialize(lookup_df, "lookup"), on if isinstance(on, str) else list(on), how
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup with a flat schema, and add a broadcast hint if it fits within ``BROADCAST_BYTES``.

    Spark's own threshold has to be low, since it only knows the compressed size. If the lookup is larger or the session
    has broadcasts disabled, no hint is added and it is joined as in :func:`join_lookup`.
    """
    materialized_df = materialize(lookup_df, "lookup")
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and a materialized, flat-schema table fits within ``BROADCAST_BYTES``."""
    return (
        _is_broadcast_enabled(materialized_df)
        and (materialized_df.agg(F.sum(_row_bytes(materialized_df))).first()[0] or 0)
        <= BROADCAST_BYTES
    )


def join_with_hot_key_broadcast(
    facts_df: DataFrame, lookup_df: DataFrame, on: str
) -> DataFrame:
    """Inner join to a lookup with a flat schema, shuffling only the fact rows whose keys do not fit in the broadcast.

    If the lookup exceeds ``BROADCAST_BYTES``, only the keys with the most fact rows are broadcast. Shuffle volume thus
    grows gradually with the lookup instead of jumping to the whole fact table. In that case ``facts_df`` is scanned
    three times, so it should be read directly from a materialized table.
    """
    materialized_df = materialize(lookup_df, "lookup")
    if not _is_broadcast_enabled(materialized_df):
        return facts_df.join(materialized_df, on)
    if fits_broadcast(materialized_df):
        return facts_df.join(F.broadcast(materialized_df), on)
    matched_lookup_df = materialize(
        materialized_df.join(
            facts_df.groupBy(on).agg(F.count("*").alias("_n_facts")), on
        ),
        "used-lookup",
    )
    # N fact rows yield at most sqrt(2N) distinct counts, so an unpartitioned window is safe here.
    histogram_df = matched_lookup_df.groupBy("_n_facts").agg(
        F.sum(_row_bytes(materialized_df)).alias("size")
    )
    cumulative_df = histogram_df.withColumn(
        "size", F.sum("size").over(Window.orderBy(F.desc("_n_facts")))
    )
    hot_key_threshold = (
        cumulative_df.filter(F.col("size") > BROADCAST_BYTES)
        .agg(F.max("_n_facts"))
        .first()[0]
        or 0
    )
    is_hot_key = F.col("_n_facts") > hot_key_threshold
    hot_df = F.broadcast(matched_lookup_df.filter(is_hot_key).drop("_n_facts"))
    cold_df = matched_lookup_df.filter(~is_hot_key).drop("_n_facts")
    return facts_df.join(hot_df, on).union(
        facts_df.join(hot_df, on, "left_anti").join(cold_df, on)
    )


def hash_id_columns(df: DataFrame, *id_cols: str) -> DataFrame:
    """Replace each of ``id_cols`` with its :func:`~doorstep.functions.text.digest`."""
    return df.withColumns({name: digest(name) for name in id_cols})


def prefix_conflicting_columns(
    attributes_df: DataFrame,
    facts_df: DataFrame,
    join_key: str,
    prefix: str = "listing_",
) -> DataFrame:
    """Prefix the columns of ``attributes_df`` whose names also appear in ``facts_df``, except for the join key."""
    fact_cols = {name.lower() for name in facts_df.columns if name != join_key}
    return attributes_df.withColumnsRenamed(
        {
            name: prefix + name
            for name in attributes_df.columns
            if name.lower() in fact_cols
        }
    )


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _row_bytes(df: DataFrame) -> Column:
    byte_lengths = (
        F.zeroifnull(F.octet_length(quoted(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return sum(byte_lengths, F.lit(8 + 8 * len(df.columns)))
