"""Row numbers, running totals and medians over groups of any size.

A window function processes each group in a single task. Here rows are instead sorted into range partitions of roughly
equal size, regardless of group boundaries. Each partition is processed independently and then adjusted using
aggregates of the preceding partitions. The number of those aggregates is bounded by the shuffle partition count.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, count_input_files
from doorstep.sources.workspace import materialize

POSITION = "_position"
_PARTITION_ID = "_slice"

# Groups with up to this many rows are small enough to process in a single task.
LARGE_GROUP = 30_000


def with_sort_position(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a unique, non-consecutive integer that increases with ``order_by``, as a compact surrogate for a long id."""
    return (
        _range_partition_and_sort(rows, order_by)
        .drop(_PARTITION_ID)
        .withColumnRenamed(POSITION, name)
    )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    restart_on: str | None = None,
) -> DataFrame:
    """Number the rows 1..N sorted by ``order_by``, which should have no ties.

    ``restart_on`` names a non-null, low-cardinality column. Numbering restarts for each of its values.
    """
    group_cols = [restart_on] if restart_on else []
    sorted_df = _range_partition_and_sort(rows, [*group_cols, *order_by])
    partition_stats = (
        sorted_df.groupBy(_PARTITION_ID, *group_cols)
        .agg(F.min(POSITION).alias("first"), F.count("*").alias("size"))
        .collect()
    )

    partition_sizes = Counter()
    first_positions = {}
    group_sizes = Counter()
    for stats in sorted(partition_stats, key=lambda stats: stats.first):
        partition_sizes[stats[_PARTITION_ID]] += stats.size
        first_positions.setdefault(stats[_PARTITION_ID], stats.first)
        group_sizes.update({stats[group_col]: stats.size for group_col in group_cols})

    partition_ids = range(max(partition_sizes, default=0) + 1)
    start_numbers = accumulate(
        (partition_sizes[index] for index in partition_ids), initial=1
    )
    offsets_sql = ", ".join(
        f"{start - first_positions.get(index, 0)}L"
        for index, start in zip(partition_ids, start_numbers)
    )
    row_number = F.expr(f"{POSITION} + array({offsets_sql})[{_PARTITION_ID}]")
    for group_value, group_offset in zip(
        group_sizes, accumulate(group_sizes.values(), initial=0)
    ):
        row_number -= F.when(F.col(restart_on) == group_value, group_offset).otherwise(
            0
        )
    return sorted_df.withColumn(name, row_number).drop(_PARTITION_ID, POSITION)


def with_preceding_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each entry of ``sums`` adds a column with their sum, 0 for the first row. Each entry of ``lasts`` adds a column
    with their last non-null value.
    """
    sums, lasts = sums or {}, lasts or {}
    sorted_df = _range_partition_and_sort(rows, [*group_cols, *order_by])
    partition_aggs_df = sorted_df.groupBy(*group_cols, _PARTITION_ID).agg(
        F.max(POSITION).alias("_end"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), F.col(POSITION))).alias(name)
            for name, value in lasts.items()
        ),
    )

    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy(_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = partition_aggs_df.select(
        F.struct(
            _PARTITION_ID,
            "_end",
            F.count("*").over(preceding_partitions).alias("_n_slices"),
            *(F.sum(name).over(preceding_partitions).alias(name) for name in sums),
            *(
                F.last(name, ignorenulls=True).over(preceding_partitions).alias(name)
                for name in lasts
            ),
        ).alias("_carried")
    ).filter("_carried._n_slices > 0")
    join_condition = F.expr(
        f"{_PARTITION_ID} = _carried.{_PARTITION_ID} AND {POSITION} <= _carried._end"
    )

    preceding_rows = (
        Window.partitionBy(*group_cols, _PARTITION_ID)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows))
        + F.zeroifnull(f"_carried.{name}")
        for name, value in sums.items()
    } | {
        name: F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_rows), f"_carried.{name}"
        )
        for name, value in lasts.items()
    }
    repartitioned_df = sorted_df.repartitionById(
        max(count_input_files(sorted_df), 1), _PARTITION_ID
    )
    joined_df = repartitioned_df.join(F.broadcast(carryover_df), join_condition, "left")
    return joined_df.withColumns(running_aggs).drop("_carried", _PARTITION_ID, POSITION)


def split_large_groups(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough for one task and larger groups. The latter is ``None`` if there are none."""
    group_hash = F.xxhash64(*group_cols)
    group_sizes_df = rows.groupBy(group_hash.alias("_group")).count()
    large_groups_df = materialize(
        group_sizes_df.filter(F.col("count") > LARGE_GROUP).drop("count"),
        "large-groups",
    )
    if large_groups_df.isEmpty():
        return rows, None
    return tuple(
        rows.join(F.broadcast(large_groups_df), group_hash == F.col("_group"), how)
        for how in ("left_anti", "left_semi")
    )


def count_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Number each group's rows from 0. Only large groups are range partitioned; the rest need a single shuffle."""
    small_df, large_df = split_large_groups(rows, group_cols)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    numbered_df = small_df.withColumn(name, row_number.cast("bigint") - 1)
    return (
        numbered_df
        if large_df is None
        else numbered_df.unionByName(
            with_preceding_aggregates(
                large_df, group_cols, order_by, sums={name: F.lit(1)}
            )
        )
    )


def exact_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's non-null count ``n`` and exact ``median`` without shuffling the whole group to one task."""
    value_counts_df = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    # Each group's size is forward-filled from a sentinel row, which has a null value and therefore sorts first.
    group_sizes_df = value_counts_df.groupBy(*group_cols).agg(
        F.sum("_copies").alias("_size")
    )
    ranked_df = with_preceding_aggregates(
        value_counts_df.unionByName(group_sizes_df, allowMissingColumns=True),
        group_cols,
        [value_col],
        sums={"_below": F.col("_copies")},
        lasts={"n": F.col("_size")},
    )
    middle_values_df = ranked_df.filter(
        "2 * _below <= n AND n <= 2 * (_below + _copies)"
    )
    return middle_values_df.groupBy(*group_cols, "n").agg(
        F.avg(value_col).alias("median")
    )


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows, add their partition id and position, and materialize them, as sampled range bounds can change."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        _PARTITION_ID: F.spark_partition_id(),
        POSITION: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "sorted")
