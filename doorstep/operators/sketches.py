"""Approximate aggregations over standardized events, using bounded-size sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import DEVICE_ID_COL, ID_COLUMNS_BY_ENTITY, LISTING_ID_COL
from doorstep.operators.joins import join_lookup

# 2**14 registers give HyperLogLog a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_CITY = ["state", "city"]
_TASKS_PER_MERGE = 256


def distinct_ids_by_day(events: DataFrame) -> DataFrame:
    """Estimate distinct sessions, users, devices and listings per delivery date and overall, in a single pass."""
    entities = ("session", "user", "device", "listing")
    daily = events.groupBy("dt").agg(
        F.count("*").alias("n_events"),
        *(
            F.hll_sketch_agg(ID_COLUMNS_BY_ENTITY[entity], HLL_PRECISION).alias(entity)
            for entity in entities
        ),
    )
    # Add a zero-count placeholder so that empty input still produces an overall row.
    padded = daily.unionByName(
        events.sparkSession.range(1).selectExpr("0L AS n_events"),
        allowMissingColumns=True,
    )
    by_grain = padded.selectExpr(
        "n_events", *entities, "stack(2, 'day', dt, 'all', NULL) AS (grain, dt)"
    )
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({entity})) AS n_{entity}s")
        for entity in entities
    )
    filtered = by_grain.filter("grain = 'all' OR dt IS NOT NULL")
    return filtered.groupBy("grain", "dt").agg(
        F.sum("n_events").alias("n_events"), *estimates
    )


def daily_reach_sketches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of device ids per city and event date."""
    visits = events.select(LISTING_ID_COL, DEVICE_ID_COL, "event_date").dropna()
    visits_with_city = join_lookup(
        visits, catalog.select(LISTING_ID_COL, *_CITY).dropna(), LISTING_ID_COL
    )
    return visits_with_city.groupBy(*_CITY, "event_date").agg(
        F.hll_sketch_agg(DEVICE_ID_COL, HLL_PRECISION).alias("sketch")
    )


def rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each city's distinct devices per day and over the trailing ``days`` from :func:`daily_reach_sketches`."""
    if days < 2:
        raise ValueError(f"days must be at least 2, not {days}")
    replicated = sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
    reach = replicated.groupBy(
        *_CITY, F.expr("date_add(event_date, age) AS event_date")
    ).agg(
        F.expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS devices_1d"),
        F.expr(f"hll_sketch_estimate(hll_union_agg(sketch)) AS devices_{days}d"),
    )
    return reach.filter(F.isnotnull("devices_1d"))


def viewed_price_quantiles(
    events: DataFrame,
    catalog: DataFrame,
    quantiles: Mapping[str, float] = PRICE_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate listing price quantiles per city, weighted by view count."""
    prices = (
        catalog.select(LISTING_ID_COL, *_CITY, "price").dropna().filter("price > 0")
    )
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    per_city = (
        join_lookup(events.select(LISTING_ID_COL), prices, LISTING_ID_COL)
        .groupBy(*_CITY)
        .agg(F.count("*").alias("n_events"), estimates.alias("estimates"))
    )
    return per_city.selectExpr(
        *_CITY,
        "n_events",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every id that appears in at least ``min_share`` of the events, and none below half that share.

    A single scan builds a frequent-items sketch per entity type, with an error below a quarter of ``min_share``.
    Per-task sketches are merged in two stages, so that no single task has to merge all of them.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = events.groupBy(
        F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    ).agg(
        F.count("*").alias("total"),
        *(
            F.expr(
                f"approx_top_k_accumulate({id_col}, {max_items_tracked}) AS {entity}"
            )
            for entity, id_col in ID_COLUMNS_BY_ENTITY.items()
        ),
    )
    top_items_sql = ", ".join(
        f"'{entity}', approx_top_k_estimate(approx_top_k_combine({entity}, {max_items_tracked}), {top_k})"
        for entity in ID_COLUMNS_BY_ENTITY
    )
    # Group by a constant so that empty input, which has no sketches to merge, produces no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"), F.expr(f"map({top_items_sql}) AS leaders")
    )
    per_entity = merged.selectExpr("total", "explode(leaders) AS (kind, items)")
    id_counts = per_entity.selectExpr(
        "total", "kind", "inline(items) AS (source_id, n_events)"
    )
    return id_counts.filter(
        f"source_id IS NOT NULL AND n_events >= {0.75 * min_share!r}D * total"
    ).drop("total")
