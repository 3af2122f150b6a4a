"""Queries for listing similarity, recommender evaluation and session coherence."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import ADDRESS_COLUMNS
from doorstep.operators import recommendations, similar_listings, similarity
from doorstep.operators.similarity import DEFAULT_WEIGHTS, NUMERIC_FEATURES, Scorer
from doorstep.queries.inputs import read_catalog, read_events
from doorstep.sources.tables import read_input


def feature_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the range of each numeric feature, used to normalize its similarity term."""
    return similarity.feature_ranges(read_catalog(spark, tables, *NUMERIC_FEATURES))


def pair_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the similarity terms and score for each distinct (base, recommended) listing pair."""
    scored_pairs = recommendations.score_recommended_pairs(
        _read_recommendation_lists(spark, tables), _fit_scorer(spark, tables)
    )
    return scored_pairs.select(
        "base_id",
        "recommended_id",
        *(f"{feature}_term" for feature in DEFAULT_WEIGHTS),
        "similarity_score",
    )


def rank_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the entries of each recommendation list by similarity to the base listing."""
    return recommendations.rank_recommendations(
        _read_recommendation_lists(spark, tables), _fit_scorer(spark, tables)
    )


def score_weight_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Score every recommended pair with each stored weight profile."""
    profiles = read_input(spark, tables, "weight_profiles")
    return recommendations.score_with_weight_profiles(
        _read_recommendation_lists(spark, tables), read_catalog(spark, tables), profiles
    )


def recommendation_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compare recommenders by valid entries, similarity and catalog coverage."""
    return recommendations.model_quality(
        _read_recommendation_lists(spark, tables), _fit_scorer(spark, tables)
    )


def recommendation_diversity(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the diversity of each recommendation list using intra-list similarity."""
    return recommendations.list_diversity(
        _read_recommendation_lists(spark, tables), _fit_scorer(spark, tables)
    )


def recommendation_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each recommender's hit rate: how often the visitor went on to a recommended listing."""
    return recommendations.hit_rate(
        _read_recommendation_lists(spark, tables), read_events(spark, tables)
    )


def session_coherence(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the similarity of consecutively viewed listings in each session."""
    return recommendations.session_coherence(
        read_events(spark, tables), _fit_scorer(spark, tables)
    )


def similar_listings_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten most similar listings in each listing's neighborhood by exact search."""
    return similar_listings.most_similar(
        read_catalog(spark, tables, *ADDRESS_COLUMNS, "price", "bedrooms", "amenities")
    )


def approx_similar_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Find ten approximate nearest neighbors for each listing across the whole catalog."""
    return similar_listings.approximately_most_similar(
        read_catalog(spark, tables, *DEFAULT_WEIGHTS)
    )


def lookalike_listing_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate listings that appear to advertise the same property."""
    return similar_listings.group_duplicate_listings(
        read_catalog(spark, tables, "zip_code", "usable_areas", *DEFAULT_WEIGHTS)
    )


def _read_recommendation_lists(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "recommendation_lists")


def _fit_scorer(spark: SparkSession, tables: str) -> Scorer:
    return Scorer.fit(read_catalog(spark, tables, *DEFAULT_WEIGHTS))
