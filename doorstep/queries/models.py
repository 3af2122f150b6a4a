"""Queries that train models on the catalog or pre-cutoff events, save them, and run inference with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL
from doorstep.models import embeddings, prices, segments
from doorstep.models.attention import AttentionRecommender
from doorstep.models.next_listing import NextListingModel, evaluate
from doorstep.models.user_taste import TasteModel
from doorstep.models.views import CompactViews
from doorstep.operators import features, sessions
from doorstep.queries.inputs import CUTOFF, read_catalog, read_events
from doorstep.sources.tables import store_table
from doorstep.sources.workspace import materialize, result_folder


def feature_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the feature layout and encode each listing as a vector of scaled numeric and one-hot features."""
    catalog = materialize(
        read_catalog(
            spark, tables, *features.SCALED_FEATURES, *features.ONE_HOT_FEATURES
        ),
        "catalog",
    )
    with result_folder(spark, output, "slots") as folder:
        feature_layout = store_table(features.fit_feature_layout(catalog), folder)
    return features.encode(catalog, feature_layout)


def next_listing_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on pre-cutoff sessions and evaluate the top 10 predictions for each test session's last listing."""
    with result_folder(spark, output, "next-listing") as folder:
        events = read_events(spark, tables)
        compact = CompactViews.of(events)
        train_steps, test_steps = _split_steps(compact.views)
        model = NextListingModel.train(train_steps, folder, listings=compact.listings)
        decoded_test_steps = compact.with_text(
            test_steps, events.filter(F.col("event_ts") >= CUTOFF)
        )
        return store_table(evaluate(model, decoded_test_steps), f"{folder}/evaluation")


def train_neural_recommender(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate an attention network over session steps on the same task as :func:`next_listing_model`."""
    with result_folder(spark, output, "attention") as folder:
        train_steps, test_steps = _split_steps(read_events(spark, tables))
        model = AttentionRecommender.train(
            train_steps, read_catalog(spark, tables), folder
        )
        return store_table(evaluate(model, test_steps), f"{folder}/evaluation")


def user_listing_recommender(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unseen listings to each user who logged in before the cutoff."""
    train_events = read_events(spark, tables).filter(F.col("event_ts") < CUTOFF)
    with result_folder(spark, output, "taste") as folder:
        return store_table(
            TasteModel.train(train_events, folder).recommend(),
            f"{folder}/recommendations",
        )


def listing_embeddings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return an embedding for each listing that appears in at least five training sessions."""
    with result_folder(spark, output, "embeddings") as folder:
        train_steps, _ = _split_steps(read_events(spark, tables))
        return store_table(embeddings.compute_listing_embeddings(train_steps), folder)


def listing_segments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster listings into eight market segments by price and size."""
    with result_folder(spark, output, "segments") as folder:
        catalog = materialize(
            read_catalog(
                spark, tables, "price", "usable_areas", "bedrooms", "bathrooms"
            ),
            "catalog",
        )
        segments.train_segments(catalog, f"{folder}/model")
        return store_table(
            segments.assign_segments(catalog, f"{folder}/model"), f"{folder}/segments"
        )


def estimate_listing_prices(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a price model on the training split and estimate prices for all listings, including the holdout set."""
    with result_folder(spark, output, "prices") as folder:
        catalog = materialize(
            read_catalog(spark, tables).withColumn(
                "split_name", prices.holdout_split()
            ),
            "catalog",
        )
        prices.train_prices(catalog.filter("split_name = 'train'"), folder)
        estimates = prices.estimate_prices(catalog, folder).select(
            LISTING_ID_COL, "split_name", "price", "estimated_price"
        )
        return store_table(estimates, f"{folder}/estimates")


def _split_steps(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    steps = materialize(sessions.split_steps(events, CUTOFF), "steps")
    return steps.filter("split_name = 'train'"), steps.filter("split_name = 'test'")
