"""Listing similarity: a weighted Gower coefficient with a Jaccard term for amenities."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.columns import ADDRESS_COLUMNS, LISTING_ID_COL
from doorstep.functions.numbers import quantize, number_or_zero
from doorstep.operators.ordering import with_sort_position
from doorstep.sources.workspace import materialize

NUMERIC_FEATURES = (
    "price",
    "usable_areas",
    "total_areas",
    "bathrooms",
    "bedrooms",
    "suites",
    "parking_spaces",
)
CATEGORICAL_FEATURES = (*ADDRESS_COLUMNS, "unit_type")
DEFAULT_WEIGHTS = {"price": 2.0, "bedrooms": 1.0, "city": 1.0, "amenities": 4.0}

# Scores that are equal to this many decimal places are treated as ties.
SCORE_DECIMALS = 9

_AMENITY_COLUMNS = ("amenity_bits", "amenities", "n_amenities")
_AMENITY_BITS = 63

# One listing's features by name: a struct column, or a dict of columns.
Features = Column | Mapping[str, Column]


def numeric_term(abs_diff: Column, value_range: float) -> Column:
    """Return 1 minus the range-normalized absolute difference, or 1 if the feature is constant."""
    return 1 - abs_diff / value_range if value_range else F.lit(1.0)


def categorical_term(is_equal: Column) -> Column:
    """Return 1 for equal categories, otherwise 0. Null categories never match."""
    return F.when(is_equal, 1.0).otherwise(0.0)


def jaccard_term(intersection_size: Column, union_size: Column) -> Column:
    """Return the Jaccard similarity of two sets, or 1 if both are empty."""
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def quantize_score(score: Column | str) -> Column:
    """Quantize a score to an integer for ranking."""
    return quantize(score, SCORE_DECIMALS)


def feature_ranges(
    catalog: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return one row per numeric feature with its min, max, range and null count. Missing values are treated as 0."""
    filled = catalog.select(
        *features, *(number_or_zero(name).alias(f"filled_{name}") for name in features)
    )
    summaries = (
        f"""struct('{name}' AS feature, min(filled_{name}) AS min_value, max(filled_{name}) AS max_value,
                   max(filled_{name}) - min(filled_{name}) AS value_range, count_if({name} IS NULL) AS n_zero_filled)"""
        for name in features
    )
    return filled.selectExpr(f"array({', '.join(summaries)}) AS summaries").selectExpr(
        "inline(summaries)"
    )


@dataclass(frozen=True)
class Scorer:
    """A similarity measure fitted to a catalog, together with its materialized feature table."""

    listings: DataFrame
    weights: Mapping[str, float]
    ranges: Mapping[str, float]
    categorical: Sequence[str]

    @classmethod
    def fit(
        cls,
        catalog: DataFrame,
        weights: Mapping[str, float] = DEFAULT_WEIGHTS,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        *,
        keep: Sequence[str] = (),
        serial_by: Sequence[str] = (),
    ) -> "Scorer":
        """Materialize the features that are both declared and weighted, and compute the numeric feature ranges.

        ``keep`` lists additional columns to retain. If ``serial_by`` is set, each listing also gets an integer
        ``serial`` that increases in the sort order of those columns.
        """
        weights = {
            name: weight
            for name, weight in weights.items()
            if name in (*numeric, *categorical, "amenities")
        }
        numeric = [name for name in weights if name in numeric]
        categorical = [name for name in weights if name in categorical]
        amenities = (
            "amenities" if "amenities" in weights else "CAST(NULL AS ARRAY<STRING>)"
        )
        features = catalog.select(
            LISTING_ID_COL,
            *keep,
            *(number_or_zero(name).alias(name) for name in numeric),
            *categorical,
            F.expr(f"coalesce({amenities}, array()) AS amenities"),
        ).selectExpr("*", "0L AS amenity_bits", "size(amenities) AS n_amenities")
        listings = (
            with_sort_position(features, serial_by, "serial")
            if serial_by
            else materialize(features, "features")
        )
        ranges = (
            listings.selectExpr(
                *(f"max({name}) - min({name})" for name in numeric)
            ).first()
            if numeric
            else ()
        )
        return cls(
            listings,
            weights,
            {name: value_range or 0.0 for name, value_range in zip(numeric, ranges)},
            categorical,
        )

    def with_listings(self, listings: DataFrame) -> "Scorer":
        """Return a copy of this scorer that uses a feature table derived from :attr:`listings`."""
        return replace(self, listings=listings)

    def packed(self) -> "Scorer":
        """Return a scorer optimized for bulk comparisons, with the most frequent amenities packed into a bitmask.

        Rarer amenities stay in the array, so scores do not change. More frequent amenities get higher bits.
        """
        amenity_counts = (
            self.listings.select(F.explode("amenities").alias("amenity"))
            .groupBy("amenity")
            .count()
        )
        top_amenities = [
            row.amenity
            for row in amenity_counts.orderBy(F.desc("count"), "amenity").take(
                _AMENITY_BITS
            )
        ]
        vocabulary = F.lit(top_amenities[::-1]).cast("array<string>")

        def set_bit(acc: Column, amenity: Column) -> Column:
            bit_index = F.array_position(vocabulary, amenity).cast("int") - 1
            return acc + F.call_function("shiftleft", F.expr("1L"), bit_index)

        bitmask = F.aggregate(
            F.array_intersect("amenities", vocabulary), F.expr("0L"), set_bit
        )
        rare_amenities = F.array_except("amenities", vocabulary)
        return self.with_listings(
            self.listings.withColumns(
                {"amenity_bits": bitmask, "amenities": rare_amenities}
            )
        )

    @property
    def columns(self) -> list[str]:
        """The feature column names, ordered so that sorting by them clusters similar listings."""
        return [*_AMENITY_COLUMNS, *self.categorical, *reversed(self.ranges)]

    def features(self, prefix: str = "") -> dict[str, Column]:
        """Return the feature columns by name. Use ``prefix`` to select one side of a join."""
        return {name: F.expr(prefix + name) for name in self.columns}

    def attach(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Join listing features on ``id_col`` as the struct ``output_col``, dropping unknown listings."""
        features = self.listings.select(
            F.col(LISTING_ID_COL).alias(id_col),
            F.struct(*self.columns).alias(output_col),
        )
        return df.join(features, id_col)

    def terms(self, a: Features, b: Features) -> dict[str, Column]:
        """Return the per-feature similarities of two listings, each between 0 and 1."""
        terms = {
            name: numeric_term(F.abs(a[name] - b[name]), value_range)
            for name, value_range in self.ranges.items()
        }
        terms |= {
            name: categorical_term(a[name] == b[name]) for name in self.categorical
        }
        array_overlap = F.when(
            F.size(a["amenities"]) > 0,
            F.size(F.array_intersect(a["amenities"], b["amenities"])),
        )
        intersection_size = F.bit_count(
            a["amenity_bits"].bitwiseAND(b["amenity_bits"])
        ) + array_overlap.otherwise(0)
        return terms | {
            "amenities": jaccard_term(
                intersection_size,
                a["n_amenities"] + b["n_amenities"] - intersection_size,
            )
        }

    def combine(self, terms: Mapping[str, Column]) -> Column:
        """Return the weighted mean of the terms, or 0 if the total weight is zero or negative."""
        total_weight = sum(self.weights.values())
        if total_weight <= 0:
            return F.lit(0.0)
        return (
            reduce(add, (terms[name] * weight for name, weight in self.weights.items()))
            / total_weight
        )

    def score(self, a: Features, b: Features) -> Column:
        """Return the similarity score of two listings."""
        return self.combine(self.terms(a, b))

    def score_pairs(
        self, pairs: DataFrame, left_id_col: str, right_id_col: str
    ) -> DataFrame:
        """Add a ``<feature>_term`` per feature and the ``similarity_score``, dropping pairs with an unknown listing."""
        with_features = self.attach(
            self.attach(pairs, left_id_col, "_a"), right_id_col, "_b"
        )
        terms = self.terms(self.features("_a."), self.features("_b."))
        scored = with_features.select(
            *pairs.columns,
            *(terms[name].alias(f"{name}_term") for name in self.weights),
        )
        return scored.withColumn(
            "similarity_score",
            self.combine({name: F.expr(f"{name}_term") for name in terms}),
        )
