"""The postal-code cache, stored as sorted CSV so that people and other tools can read it."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import GEO_COLUMNS, build_string_schema
from doorstep.frames import create_empty_df
from doorstep.sources import files
from doorstep.sources.csv_files import DIALECT, write_sorted_csv
from doorstep.sources.versioned import latest_version, new_version


def conform_to_cache_schema(df: DataFrame) -> DataFrame:
    """Select exactly the ten cache columns, filling missing columns and nulls with empty strings."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"coalesce({name if name in existing_columns else 'NULL'}, '') AS {name}"
            for name in GEO_COLUMNS
        )
    )


def read_cache_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cache from a CSV file or folder.

    A missing path returns an empty cache. An unreadable cache raises an error so that it is never silently discarded.
    """
    if not files.exists(spark, path):
        return create_empty_df(spark, build_string_schema(GEO_COLUMNS))
    df = spark.read.options(**DIALECT, multiLine=True, enforceSchema=False).csv(path)
    if df.columns and "cep" not in df.columns:
        raise ValueError(f"{path} is not a postal-code cache: it has no cep column.")
    return conform_to_cache_schema(df)


def load_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest cache version from ``folder``, or return an empty cache if none has been saved."""
    schema = build_string_schema(GEO_COLUMNS)
    if latest_path := latest_version(spark, folder):
        return conform_to_cache_schema(
            spark.read.options(**DIALECT, multiLine=True).csv(latest_path, schema)
        )
    return create_empty_df(spark, schema)


def save_cache(cache: DataFrame, folder: str) -> None:
    """Save a new version of the cache. The previous version remains current until the write completes."""
    write_sorted_csv(
        conform_to_cache_schema(cache), new_version(cache.sparkSession, folder), "cep"
    )
