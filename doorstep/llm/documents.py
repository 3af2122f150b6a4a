"""Helpers for reading document columns and joining operator results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, as_column
from doorstep.sources.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20


def text_or_empty(text: ColumnOrName) -> Column:
    """Sanitize operator input: null becomes an empty string, and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def tokenize_lowercase(text: ColumnOrName) -> Column:
    """Split text into lowercase runs of Unicode letters and digits."""
    return F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a compact join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        docs[id_col].alias("id"),
        F.xxhash64(docs[text_col].cast("string")).alias("text_hash"),
    )


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for a join, adding a broadcast hint if it is within both the row and byte thresholds.

    Broadcasting avoids shuffling the documents on the other side. Above the thresholds the join shuffles, and adaptive
    query execution handles skewed keys.
    """
    lookup_df = materialize(df, label)
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        F.broadcast(lookup_df)
        if size_bytes <= BROADCAST_BYTES and lookup_df.count() <= MAX_BROADCAST_ROWS
        else lookup_df
    )
