"""Asking price estimation from size, type, amenities and location.

Log price is modeled as a linear function of size, type and amenities, plus city and neighborhood offsets. There are
too many locations for a coefficient vector, so the offsets are stored as lookup tables. Each is the location's median
residual, shrunk toward its parent location when it has few listings. The regression and offsets are fitted alternately.

Data entry errors, such as a price off by a factor of 1,000, are not filtered by fixed thresholds, which would also
exclude legitimately expensive or cheap markets. Instead, all listings are fitted under a Cauchy loss, which
down-weights a listing the further its price is from the estimate for its location and attributes.
"""

from collections.abc import Mapping

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import ADDRESS_COLUMNS, LISTING_ID_COL
from doorstep.sources.tables import read_table, store_table, write_table
from doorstep.sources.workspace import materialize, scratch_scope

_LOCATION_LEVELS = {"city": ["state", "city"], "neighborhood": list(ADDRESS_COLUMNS)}
_AREA_COLUMNS = ("usable_areas", "total_areas")
_ROOM_COLUMNS = ("bedrooms", "bathrooms", "suites", "parking_spaces")

# Per iteration, the log-price residual at which a listing's weight is halved. The scale starts large because the
# initial fit cannot distinguish an unusual home from a data entry error.
_LOSS_SCALES = (1.5, 0.5, 0.3)
_NUM_HASH_FEATURES = 512
_PRIOR_LISTINGS = 2
# Log-price bounds within which exp() returns a finite, positive double.
_LOG_RANGE = (-700.0, 700.0)


def holdout_split() -> Column:
    """Label unpriced listings ``missing``; split the rest by MD5 of the id into ``test`` (about 20%) and ``train``."""
    return (
        F.when(F.zeroifnull("price") == 0, "missing")
        .when(F.md5(LISTING_ID_COL) < "3", "test")
        .otherwise("train")
    )


def train_prices(catalog: DataFrame, model_dir: str) -> None:
    """Train on all listings that have a price and save the model to ``model_dir``."""
    listing_features = _with_features(
        catalog.filter("price > 0 AND price < double('inf')")
    )
    regression = LinearRegression(
        labelCol="label", weightCol="weight", regParam=0.002, solver="normal"
    )
    with scratch_scope(catalog.sparkSession):
        training_data = materialize(
            listing_features.select(
                *ADDRESS_COLUMNS, "features", F.ln("price").alias("log_price")
            ),
            "priced",
        )
        median = F.percentile_approx("log_price", 0.5).alias("median")
        if (
            median_log_price := store_table(
                training_data.agg(median), f"{model_dir}/typical"
            )
            .first()
            .median
        ) is None:
            return
        predictions = training_data.withColumn("prediction", F.lit(median_log_price))
        offsets = _fit_location_offsets(predictions)
        for scale in _LOSS_SCALES:
            labeled = _with_location_offset(predictions, offsets).withColumn(
                "label", F.expr("log_price - offset")
            )
            weight = F.expr(f"1 / (1 + pow((label - prediction) / {scale}, 2))")
            model = regression.fit(
                labeled.select("features", "label", weight.alias("weight"))
            )
            predictions = model.transform(training_data)
            offsets = _fit_location_offsets(predictions)
        model.write().overwrite().save(f"{model_dir}/regression")
        for level, level_offsets in offsets.items():
            write_table(level_offsets, f"{model_dir}/{level}")


def estimate_prices(catalog: DataFrame, model_dir: str) -> DataFrame:
    """Add a finite, positive ``estimated_price`` to every listing; null only if the model had no training data."""
    spark = catalog.sparkSession
    if read_table(spark, f"{model_dir}/typical").first().median is None:
        return catalog.withColumn("estimated_price", F.lit(None).cast("double"))
    offsets = {
        level: read_table(spark, f"{model_dir}/{level}") for level in _LOCATION_LEVELS
    }
    predictions = LinearRegressionModel.load(f"{model_dir}/regression").transform(
        _with_features(catalog)
    )
    lower_bound, upper_bound = map(F.lit, _LOG_RANGE)
    price = F.exp(
        F.greatest(lower_bound, F.least(upper_bound, F.expr("prediction + offset")))
    )
    return _with_location_offset(predictions, offsets).select(
        *catalog.columns, price.alias("estimated_price")
    )


def _with_features(listings: DataFrame) -> DataFrame:
    """Add ``features``: the log of each area (0 if invalid) and hashed tokens for type, amenities and numeric buckets.

    Each log-scale bucket has its own coefficient, so an outlier cannot skew the estimates for typical values.
    """
    log_areas = {
        f"log_{name}": F.expr(f"ifnull(ln(nullif({name}, double('inf'))), 0)")
        for name in _AREA_COLUMNS
    }
    bucket_exprs = {name: f"floor(log2({name}))" for name in _AREA_COLUMNS}
    bucket_exprs |= {name: f"floor(4 * log1p({name}))" for name in _ROOM_COLUMNS}
    token_exprs = (
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in {**bucket_exprs, "type": "unit_type"}.items()
    )
    tokens = F.expr(f"concat(amenities, array({', '.join(token_exprs)}))")
    tokenized = listings.withColumns({**log_areas, "tokens": tokens})
    hashed = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
    ).transform(tokenized)
    return VectorAssembler(
        inputCols=[*log_areas, "hashed"], outputCol="features"
    ).transform(hashed)


def _fit_location_offsets(predictions: DataFrame) -> dict[str, DataFrame]:
    """Fit each location's offset (``step``) relative to its parent location, returning one table per level."""
    aggregations = F.expr(
        "percentile_approx(log_price - prediction, 0.5) AS median"
    ), F.count("*").alias("n")
    offsets = {}
    for level, location_cols in _LOCATION_LEVELS.items():
        location_stats = _with_location_offset(
            predictions.dropna(subset=location_cols)
            .groupBy(*location_cols)
            .agg(*aggregations),
            offsets,
        )
        offset_expr = f"(median - offset) * n / (n + {_PRIOR_LISTINGS}) AS step"
        offsets[level] = materialize(
            location_stats.selectExpr(*location_cols, offset_expr), "offsets"
        )
    return offsets


def _with_location_offset(df: DataFrame, offsets: Mapping[str, DataFrame]) -> DataFrame:
    df = df.withColumn("offset", F.lit(0.0))
    for level, level_offsets in offsets.items():
        df = df.join(level_offsets, _LOCATION_LEVELS[level], "left").withColumn(
            "offset", F.expr("offset + ifnull(step, 0)")
        )
        df = df.drop("step")
    return df
