"""Geospatial k-nearest-neighbor search for listings.

A fixed grid would degrade to an all-pairs comparison in a dense city center. Instead, a multi-resolution grid gives
each point a search radius guaranteed to contain enough neighbors, and only the grid level whose cells are about that
size is searched. The cost per point stays nearly constant as density increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL
from doorstep.frames import prefix_columns, top_k_per_group
from doorstep.functions.geo import to_cartesian_km, haversine_km
from doorstep.functions.numbers import quantize
from doorstep.operators.joins import join_lookup
from doorstep.sources.workspace import materialize

# Distances in kilometres that are equal to this many decimal places are treated as ties.
DISTANCE_DECIMALS = 6

_AXES = ("x", "y", "z")
_POINT = ["latitude", "longitude"]
_CELL = ["level", *(f"cell_{axis}" for axis in _AXES)]
_FINEST_LEVEL = 18
_TIE_MARGIN_KM = 2 * 10.0**-DISTANCE_DECIMALS


def nearest_listings(
    listings_df: DataFrame, k: int = 10, max_km: float = 2.0
) -> DataFrame:
    """Find each geocoded listing's exact ``k`` nearest neighbors within ``max_km``, breaking ties by smaller id."""
    geocoded_df = materialize(
        listings_df.select(LISTING_ID_COL, *_POINT).dropna(), "located"
    )
    # Listings share coordinates by postal code. Only the first k + 1 at a point can be among any listing's neighbors.
    candidates_df = top_k_per_group(geocoded_df, _POINT, [LISTING_ID_COL], k + 1)
    points_df = candidates_df.groupBy(*_POINT).agg(
        F.collect_list(LISTING_ID_COL).alias("ids")
    )
    points_df = materialize(points_df.withColumns(to_cartesian_km(*_POINT)), "points")

    cell_size = f"({max_km!r}D / shiftleft(1, level))"
    point_cells_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {_FINEST_LEVEL})) AS level"
    ).selectExpr(
        "*", *(f"floor({axis} / {cell_size}) AS cell_{axis}" for axis in _AXES)
    )

    probes_df = _with_search_radius(point_cells_df, k + 1, max_km).selectExpr(
        "*", f"int(least(floor(log2({max_km!r}D / radius)), {_FINEST_LEVEL})) AS level"
    )
    for axis in _AXES:
        cell_range = f"sequence(floor(({axis} - radius) / {cell_size}), floor(({axis} + radius) / {cell_size}))"
        probes_df = probes_df.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    chord_length = _euclidean_norm_sql(*(f"{axis} - other_{axis}" for axis in _AXES))
    pairs_df = probes_df.join(
        prefix_columns(point_cells_df, "other_", keep=_CELL), _CELL
    ).filter(f"{chord_length} <= radius")

    distance = haversine_km(*_POINT, "other_latitude", "other_longitude")
    distances_df = pairs_df.select(
        *_POINT,
        distance.alias("distance_km"),
        F.explode("other_ids").alias("nearby_id"),
    )
    order_by = [quantize("distance_km", DISTANCE_DECIMALS), "nearby_id"]
    nearest_df = top_k_per_group(
        distances_df.filter(F.col("distance_km") <= max_km), _POINT, order_by, k + 1
    )
    point_neighbors_df = nearest_df.groupBy(*_POINT).agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "nearby_id", "distance_km"))
        ).alias("nearest")
    )

    neighbors_sql = (
        f"slice(filter(nearest, near -> near.nearby_id != {LISTING_ID_COL}), 1, {k})"
    )
    ranked_df = join_lookup(geocoded_df, point_neighbors_df, _POINT).selectExpr(
        LISTING_ID_COL, f"posexplode({neighbors_sql}) AS (place, near)"
    )
    return ranked_df.selectExpr(
        f"{LISTING_ID_COL} AS base_id",
        "place + 1 AS distance_rank",
        "near.nearby_id",
        "near.distance_km",
    )


def _with_search_radius(
    point_cells_df: DataFrame, min_listings: int, max_km: float
) -> DataFrame:
    """Compute a Euclidean ``radius`` per point that covers ``min_listings`` listings, falling back to ``max_km``."""
    extents = (
        f"{agg_func}({axis}) AS {agg_func}_{axis}"
        for axis in _AXES
        for agg_func in ("min", "max")
    )
    cells_df = point_cells_df.groupBy(*_CELL).agg(
        F.expr("sum(size(ids)) AS n_listings"), *map(F.expr, extents)
    )
    max_corner_distance = _euclidean_norm_sql(
        *(f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES)
    )
    radius = F.expr(
        f"least(min({max_corner_distance}) + {_TIE_MARGIN_KM!r}D, {max_km!r}D) AS radius"
    )
    dense_cells_df = cells_df.filter(F.col("n_listings") >= min_listings)
    return (
        join_lookup(point_cells_df, dense_cells_df, _CELL, "left")
        .groupBy(*_POINT, *_AXES)
        .agg(radius)
    )


def _euclidean_norm_sql(*components: str) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
