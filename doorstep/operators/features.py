"""Encoding of listing attributes as one feature vector per listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL
from doorstep.functions.numbers import number_or_zero
from doorstep.operators.ordering import number_rows
from doorstep.operators.similarity import feature_ranges

SCALED_FEATURES = ("price", "usable_areas", "bedrooms", "bathrooms")
ONE_HOT_FEATURES = ("unit_type", "state", "amenities")


def fit_feature_layout(
    catalog: DataFrame,
    scaled: Sequence[str] = SCALED_FEATURES,
    one_hot: Sequence[str] = ONE_HOT_FEATURES,
) -> DataFrame:
    """Compute the feature vector layout, with one row per vector index (``slot``).

    The ``scaled`` features come first, with their ``min_value`` and ``max_value``. Each ``one_hot`` feature, a string
    or an array of strings, then gets one slot per distinct ``value``, in ascending order.
    """
    numeric = feature_ranges(catalog, scaled).select(
        (F.array_position(F.lit(list(scaled)), F.col("feature")) - 1).alias("slot"),
        "feature",
        "min_value",
        "max_value",
    )
    categories = (
        _explode_categories(catalog, one_hot)
        .select("feature", "value")
        .dropna()
        .distinct()
    )
    order = [F.array_position(F.lit(list(one_hot)), F.col("feature")), "value"]
    categorical = number_rows(categories, order, "slot").withColumn(
        "slot", F.col("slot") + len(scaled) - 1
    )
    return numeric.unionByName(categorical, allowMissingColumns=True)


def encode(catalog: DataFrame, layout: DataFrame) -> DataFrame:
    """Build each listing's ``features`` vector from a fitted layout. Unseen categories are ignored."""
    per_feature = layout.groupBy("feature", "min_value", "max_value").agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("n_slots"),
        F.count("value").alias("n_values"),
    )
    features = sorted(per_feature.collect(), key=lambda feature: feature.first_slot)
    scaled = [
        _min_max_scale(row.feature, row.min_value, row.max_value)
        for row in features
        if not row.n_values
    ]
    one_hot = [row.feature for row in features if row.n_values]
    vector_size = sum(row.n_slots for row in features)

    numeric_vectors = catalog.select(
        LISTING_ID_COL, F.array(*scaled).cast("array<double>").alias("features")
    )
    if not one_hot:
        return numeric_vectors
    matched_categories = _explode_categories(catalog, one_hot).join(
        layout, ["feature", "value"]
    )
    active_slots = matched_categories.groupBy(LISTING_ID_COL).agg(
        F.collect_list("slot").alias("hot")
    )
    one_hot_expr = f"transform(sequence({len(scaled)}L, {vector_size - 1}L), slot -> if(array_contains(hot, slot), 1D, 0D))"
    return numeric_vectors.join(active_slots, LISTING_ID_COL, "left").selectExpr(
        LISTING_ID_COL, f"concat(features, {one_hot_expr}) AS features"
    )


def _explode_categories(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per listing, categorical feature and value."""
    dtypes = dict(catalog.dtypes)
    map_entries = ", ".join(
        f"'{name}', {f'array({name})' if dtypes[name] == 'string' else name}"
        for name in columns
    )
    feature_arrays = catalog.selectExpr(
        LISTING_ID_COL, f"explode(map({map_entries})) AS (feature, values)"
    )
    return feature_arrays.selectExpr(
        LISTING_ID_COL, "feature", "explode(values) AS value"
    )


def _min_max_scale(
    name: str, min_value: float | None, max_value: float | None
) -> Column:
    return (
        F.lit(0.0)
        if min_value == max_value
        else (number_or_zero(name) - min_value) / (max_value - min_value)
    )
