"""Session datasets for sequential recommenders, and listing metrics derived from sessions."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL, USER_ID_COL
from doorstep.functions.text import digest
from doorstep.operators import co_views, graph, identity, reports, sessions
from doorstep.operators.joins import hash_id_columns
from doorstep.queries.inputs import CUTOFF, read_catalog, read_events
from doorstep.sources.tables import store_table
from doorstep.sources.workspace import result_folder


def session_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each session's listings and event types in chronological order."""
    return sessions.session_sequences(read_events(spark, tables))


def user_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and read back each user's numbered session history, including anonymous visits."""
    with result_folder(spark, output, "user-sessions") as folder:
        return store_table(
            sessions.user_sessions(identity.unify_users(read_events(spark, tables))),
            folder,
        )


def train_test_split(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split events by session start time and write them to train and test partitions."""
    events = read_events(spark, tables).select(
        SESSION_ID_COL, LISTING_ID_COL, USER_ID_COL, "event_type", "event_ts"
    )
    with result_folder(spark, output, "splits") as folder:
        return store_table(
            sessions.split_by_session(events, CUTOFF), folder, "split_name"
        )


def session_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return the events of a reproducible 10% sample of sessions."""
    sampled_events = sessions.sample_sessions(
        read_events(spark, tables), fraction=0.1, seed=42
    )
    return sampled_events.select(
        SESSION_ID_COL, LISTING_ID_COL, USER_ID_COL, "event_type", "dt", "event_ts"
    )


def listing_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute listing-to-listing transitions and their probabilities."""
    return sessions.listing_transitions(read_events(spark, tables))


def listing_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Score listings by PageRank on the transition graph, weighted by transition count."""
    events = read_events(spark, tables)
    transitions = hash_id_columns(
        sessions.as_moves(sessions.steps(events)), "from_id", "to_id"
    )
    edges = (
        transitions.groupBy("from_id", "to_id")
        .count()
        .withColumnRenamed("count", "weight")
    )
    listings = (
        events.select(LISTING_ID_COL)
        .distinct()
        .withColumn("id", digest(LISTING_ID_COL))
    )
    return graph.pagerank(edges).join(listings, "id").select(LISTING_ID_COL, "score")


def co_viewed_listings(spark: SparkSession, tables: str) -> DataFrame:
    """For each listing, find the ten listings most often viewed in the same sessions."""
    return co_views.co_viewed_listings(read_events(spark, tables))


def listing_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute engagement metrics for each listing in the catalog."""
    return reports.listing_engagement(
        read_events(spark, tables), read_catalog(spark, tables, "dt")
    )


def top_listings_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most visited listings per city and week."""
    return reports.weekly_top_listings(
        read_events(spark, tables), read_catalog(spark, tables, "state", "city")
    )
