"""DataFrame utilities shared across the package."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a query plan."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def merge_schemas(left: StructType, right: StructType) -> StructType:
    """Return the fields of ``left`` followed by those only in ``right``, comparing names case-insensitively."""
    existing_names = {name.lower() for name in left.names}
    return StructType(
        [*left, *(field for field in right if field.name.lower() not in existing_names)]
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``. ``DataFrame.inputFiles`` would make one Py4J call per file name."""
    return len(df._jdf.inputFiles())


def get_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df``, fetched in a single Py4J call."""
    join = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join
    return join("\r\n", df._jdf.inputFiles()).splitlines()


def rebalance_if_few_files(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` if it has fewer input files than the default parallelism; otherwise return it unchanged."""
    needs_rebalance = (
        count_input_files(df) < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if needs_rebalance else df


def apply_column_rules(
    df: DataFrame, rules: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Apply each rule to its string column, skipping columns that are missing or not strings."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {name: rule(name) for name, rule in rules.items() if name in string_cols}
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except those in ``keep``, to avoid ambiguous columns in a self-join."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` below 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group
    does not overload a single task.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
