"""Market segments: k-means over the price and size of listings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL
from doorstep.sources.tables import read_table, store_table, write_table

_FEATURE_EXPRS = {
    "price": "ln(price)",
    "area": "ln(usable_areas)",
    "bedrooms": "bedrooms",
    "bathrooms": "bathrooms",
}


def train_segments(
    catalog: DataFrame, model_dir: str, n_segments: int = 8, seed: int = 42
) -> None:
    """Cluster listings and save the feature ``scaling`` and each segment's centroid (``center``) and member ``mean``."""
    listings = _extract_valid_features(catalog)
    stats_exprs = (
        f"struct(avg({feature}) AS mean, stddev_pop({feature}) AS deviation) AS {feature}"
        for feature in _FEATURE_EXPRS
    )
    points = _standardize_features(
        listings, store_table(listings.selectExpr(*stats_exprs), f"{model_dir}/scaling")
    )

    # With no more distinct points than segments, skip k-means and make each point its own segment.
    centroids = sorted(
        row.point for row in points.select("point").distinct().take(n_segments + 1)
    )
    if len(centroids) > n_segments:
        features = points.select(array_to_vector("point").alias("features"))
        model = KMeans(k=n_segments, seed=seed, tol=0.01).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    mean = F.expr(
        f"array({', '.join(f'avg(point[{index}])' for index in range(len(_FEATURE_EXPRS)))}) AS mean"
    )
    segments = points.groupBy(_nearest_centroid(centroids).alias("segment")).agg(
        mean, F.count("*").alias("n_listings")
    )
    write_table(
        segments.withColumn("center", _vectors_literal(centroids)[F.col("segment")]),
        f"{model_dir}/segments",
    )


def assign_segments(catalog: DataFrame, model_dir: str) -> DataFrame:
    """Assign each listing with valid features to a saved ``segment``, with its ``squared_distance`` to the segment mean."""
    spark = catalog.sparkSession
    segments = sorted(
        read_table(spark, f"{model_dir}/segments").collect(),
        key=lambda row: row.segment,
    )
    points = _standardize_features(
        _extract_valid_features(catalog), read_table(spark, f"{model_dir}/scaling")
    )
    assignments = points.withColumn(
        "nearest", _nearest_centroid([row.center for row in segments])
    )
    nearest_idx = F.col("nearest")
    return assignments.select(
        LISTING_ID_COL,
        F.lit([row.segment for row in segments])
        .cast("array<int>")[nearest_idx]
        .alias("segment"),
        _squared_distance(
            _vectors_literal([row.mean for row in segments])[nearest_idx]
        ).alias("squared_distance"),
    )


def _extract_valid_features(catalog: DataFrame) -> DataFrame:
    valid_listings = catalog.filter("price > 0 AND usable_areas > 0").dropna(
        subset=["bedrooms", "bathrooms"]
    )
    return valid_listings.selectExpr(
        LISTING_ID_COL,
        *(f"double({expr}) AS {feature}" for feature, expr in _FEATURE_EXPRS.items()),
    )


def _standardize_features(listings: DataFrame, scaling: DataFrame) -> DataFrame:
    """Return each listing's features as a ``point`` array of z-scores."""
    z_scores = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in scaling.first().asDict().items()
    ]
    return listings.select(LISTING_ID_COL, F.array(*z_scores).alias("point"))


def _vectors_literal(values: list[list[float]]) -> Column:
    return F.lit(values).cast("array<array<double>>")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("point", centroid, lambda x, y: F.pow(x - y, 2))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to ``point``."""
    distances = F.transform(
        _vectors_literal(centroids),
        lambda centroid, i: F.struct(_squared_distance(centroid), i.alias("index")),
    )
    return F.array_min(distances)["index"]
