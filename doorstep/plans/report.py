"""Read-only reporting on a prepared folder. Does not require the raw input."""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import ENRICHED_FIELDS, LISTING_ID_COL, LISTING_KEY_COL
from doorstep.operators import reports
from doorstep.operators.events import filter_by_delivery_date
from doorstep.plans.prepare import STAGES, require_finished
from doorstep.session import run_concurrently
from doorstep.sources.csv_files import write_sorted_csv
from doorstep.sources.tables import read_table

PREVIEW_ROWS = 10

_TABLES = {
    "listings": "listings",
    "listing_key_map": "listing_keys",
    "events": "events",
    "enriched": "enriched_events",
}


def report_prepared(
    spark: SparkSession,
    folder: str,
    export_folder: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
    day: datetime.date | None = None,
    listing_id: str | None = None,
) -> DataFrame:
    """Return exact metrics as (``section``, ``item``, ``figure``) rows and write CSVs to a new ``export_folder``.

    ``rows`` holds each table's row count. For the enriched table, ``distinct`` counts listings, users and sessions,
    ``daily`` counts events per day from ``first_day`` to ``last_day``, and ``day_nulls`` counts nulls per column on
    ``day`` (default: the latest). ``lookup`` holds the surrogate key for ``listing_id``, if the listing exists.

    The exports are ``daily_counts``, ``session_stats``, ``preview`` (sample rows from ``day``), ``listing`` and
    ``listing_columns``.
    """
    require_finished(spark, folder, STAGES)
    tables = {
        item: read_table(spark, f"{folder}/{name}") for item, name in _TABLES.items()
    }
    enriched = tables["enriched"]
    listings = tables["listings"]
    daily_counts = reports.daily_counts(
        filter_by_delivery_date(enriched, first_day, last_day)
    )
    day_events = enriched.filter(
        F.col("dt") == (day or enriched.agg(F.max("dt")).first()[0])
    )
    matched_listing = listings.filter(F.col(LISTING_ID_COL) == listing_id)
    column_names = spark.range(1).select(
        F.posexplode(F.lit(listings.columns)).alias("position", "column_name")
    )
    run_concurrently(
        spark,
        lambda: write_sorted_csv(daily_counts, f"{export_folder}/daily_counts", "dt"),
        lambda: write_sorted_csv(
            reports.session_stats(enriched), f"{export_folder}/session_stats"
        ),
        lambda: write_sorted_csv(
            day_events.limit(PREVIEW_ROWS), f"{export_folder}/preview"
        ),
        lambda: write_sorted_csv(
            matched_listing, f"{export_folder}/listing", LISTING_ID_COL
        ),
        lambda: write_sorted_csv(
            column_names, f"{export_folder}/listing_columns", "position"
        ),
    )

    distinct_counts = {
        name: F.count_distinct(name) for name in ("listing_id", "user_id", "session_id")
    }
    non_null_counts = {
        name: F.count(name) if name in enriched.columns else F.lit(0)
        for name in ENRICHED_FIELDS
        if name != "dt"
    }
    sections = {
        "rows": reports.row_counts(tables),
        "distinct": _aggregate_and_unpivot(enriched, distinct_counts),
        "daily": daily_counts.selectExpr("string(dt)", "n_events"),
        "day_nulls": _aggregate_and_unpivot(
            day_events,
            {name: F.count("*") - count for name, count in non_null_counts.items()},
        ),
        "lookup": matched_listing.select(LISTING_ID_COL, LISTING_KEY_COL),
    }
    section_dfs = (
        df.select(F.lit(name), "*").toDF("section", "item", "figure")
        for name, df in sections.items()
    )
    return reduce(DataFrame.union, section_dfs)


def _aggregate_and_unpivot(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    return df.agg(*(metric.alias(name) for name, metric in metrics.items())).unpivot(
        [], None, "item", "figure"
    )
