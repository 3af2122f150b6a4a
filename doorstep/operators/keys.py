"""Dense integer surrogate keys that depend only on the set of ids, so they are deterministic across runs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.ordering import number_rows

# Any callable with the same signature and output schema as key_maps.
Numbering = Callable[[DataFrame, Mapping[str, str]], DataFrame]


def distinct_ids(rows: DataFrame, id_cols_by_kind: Mapping[str, str]) -> DataFrame:
    """Return the distinct non-empty values of several id columns as ``kind`` and ``source_id``, in one pass."""
    ids_df = rows.select(
        [F.col(id_col).alias(kind) for kind, id_col in id_cols_by_kind.items()]
    )
    return (
        ids_df.unpivot([], list(id_cols_by_kind), "kind", "source_id")
        .filter("source_id != ''")
        .distinct()
    )


def key_maps(rows: DataFrame, id_cols_by_kind: Mapping[str, str]) -> DataFrame:
    """Assign the distinct ids of each kind a ``numeric_id`` 1..N in ascending order."""
    return number_rows(
        distinct_ids(rows, id_cols_by_kind),
        ["source_id"],
        "numeric_id",
        restart_on="kind",
    )


def select_key_map(
    key_maps_df: DataFrame, kind: str, id_col: str, key_col: str
) -> DataFrame:
    """Select one kind's mapping from :func:`key_maps` output, naming its columns ``id_col`` and ``key_col``."""
    return key_maps_df.filter(F.col("kind") == kind).select(
        F.col("source_id").alias(id_col), F.col("numeric_id").alias(key_col)
    )


def assign_new_keys(
    key_map_df: DataFrame, rows: DataFrame, id_col: str, key_col: str, highest: int
) -> DataFrame:
    """Return the ids in ``rows`` missing from ``key_map_df``, numbered in ascending order from ``highest + 1``."""
    new_ids_df = (
        rows.select(id_col)
        .filter(F.col(id_col) != "")
        .distinct()
        .join(key_map_df, id_col, "left_anti")
    )
    return number_rows(new_ids_df, [id_col], key_col).withColumn(
        key_col, F.col(key_col) + highest
    )


def extend_key_map(
    key_map_df: DataFrame, rows: DataFrame, id_col: str, key_col: str
) -> DataFrame:
    """Append the ids in ``rows`` missing from ``key_map_df``, flagged ``is_new``, with keys above the current maximum."""
    new_keys_df = assign_new_keys(
        key_map_df,
        rows,
        id_col,
        key_col,
        highest=key_map_df.agg(F.max(key_col)).first()[0] or 0,
    )
    return key_map_df.select(id_col, key_col, F.lit(False).alias("is_new")).unionByName(
        new_keys_df.withColumn("is_new", F.lit(True))
    )
