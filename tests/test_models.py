"""Tests that models beat simple baselines on held-out data and handle very small datasets."""

import math
import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from doorstep.columns import (
    EVENT_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.models import attention, prices
from doorstep.operators import features
from doorstep.operators.listings import current_listings
from doorstep.queries import models, monitoring, sessions, similarity
from doorstep.queries.inputs import CUTOFF
from doorstep.sources.workspace import materialize
from tests.compare import defined_rows, collect_dicts, collect_sorted_tuples
from tests.tables import raw_listings, write_text_table

NAIVE_CUTOFF = CUTOFF.replace(tzinfo=None)


@pytest.fixture(scope="module")
def paths(medium_tables):
    """Return listing sequences by session, split into train and test sets at the cutoff."""
    train_sessions, test_sessions = {}, {}
    for row in defined_rows(medium_tables, "session_sequences"):
        sequence = [listing for listing, _ in groupby(row["listing_ids"])]
        (train_sessions if row["started_at"] < NAIVE_CUTOFF else test_sessions)[
            row[SESSION_ID_COL]
        ] = sequence
    return train_sessions, test_sessions


@pytest.fixture(scope="module")
def tiny_tables(tmp_path_factory):
    """Write tables with three listings viewed before the cutoff and a fourth after. Two share a price and attributes."""
    tables_dir = tmp_path_factory.mktemp("tiny")
    cutoff_ms = int(CUTOFF.timestamp() * 1000)
    visits = [
        ("ann", "early", "ab", -9),
        ("bob", "alone", "c", -9),
        ("ann", "late", "dc", 0),
        ("eve", "single", "a", 0),
    ]
    events = [
        {
            USER_ID_COL: user,
            SESSION_ID_COL: session,
            LISTING_ID_COL: listing,
            "collector_timestamp": str(cutoff_ms + offset_ms + step),
        }
        for user, session, listings, offset_ms in visits
        for step, listing in enumerate(listings)
    ]
    base_listing = {
        "status": "ACTIVE",
        "price": "100",
        "usable_areas": "50",
        "bedrooms": "1",
        "bathrooms": "1",
    }
    write_text_table(tables_dir, "raw_events", [*events, {}], EVENT_COLUMNS)
    listings = [
        {**base_listing, LISTING_ID_COL: "b"},
        {**base_listing, LISTING_ID_COL: "c"},
        {"status": "ACTIVE", LISTING_ID_COL: "d"},
    ]
    write_text_table(tables_dir, "raw_listings", listings, LISTING_COLUMNS)
    return str(tables_dir)


def most_common(counts: Counter) -> list[str]:
    return sorted(counts, key=lambda listing: (-counts[listing], listing))


@pytest.mark.parametrize(
    "query", [models.next_listing_model, models.train_neural_recommender]
)
def test_session_models_beat_popularity_baseline(spark, medium_tables, paths, query):
    train_sessions, test_sessions = paths
    session_counts = Counter(
        listing for sequence in train_sessions.values() for listing in set(sequence)
    )
    rows = collect_dicts(query(spark, medium_tables))
    assert {
        row[SESSION_ID_COL]: [row["last_seen_id"], row["target_id"]] for row in rows
    } == {
        session: sequence[-2:]
        for session, sequence in test_sessions.items()
        if len(sequence) > 1
    }
    for row in rows:
        assert (
            len(row["recommended_ids"])
            == len(set(row["recommended_ids"]) & session_counts.keys())
            == 10
        )
        assert row["hit"] == (row["target_id"] in row["recommended_ids"])
    popular = most_common(session_counts)[:10]
    assert sum(row["hit"] for row in rows) >= 2 * sum(
        row["target_id"] in popular for row in rows
    )


@pytest.mark.parametrize(
    "query", [models.next_listing_model, models.train_neural_recommender]
)
def test_session_models_recommend_all_training_listings_on_tiny_dataset(
    spark, tiny_tables, query
):
    assert collect_sorted_tuples(query(spark, tiny_tables)) == [
        ("late", "d", "c", ["a", "b", "c"], True)
    ]


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(11)
    n_inputs = len(attention._INPUT_EXPRS)
    n_heads = len(attention._HEADS)
    examples = [rng.random((length, n_inputs + n_heads)) for length in (1, 3, 6)]
    weights = rng.normal(size=n_inputs * 2 + (n_inputs + 2) * n_heads)

    def compute_loss(params):
        attention_weights = [
            np.exp(attention._forward(params, rows[:, :n_inputs])[0])
            for rows in examples
        ]
        likelihoods = [
            np.average(rows[:, n_inputs:], weights=attn)
            for rows, attn in zip(examples, attention_weights)
        ]
        return -np.log(likelihoods).mean()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    gradient = attention._compute_gradient(
        weights, pa.array([rows.tolist() for rows in examples])
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_user_recommendations_beat_popularity_baseline(spark, medium_tables):
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    for row in defined_rows(medium_tables, "standardize_events"):
        if row[USER_ID_COL] and row[LISTING_ID_COL] and row["event_ts"]:
            (train_views if row["event_ts"] < NAIVE_CUTOFF else test_views)[
                row[USER_ID_COL]
            ].add(row[LISTING_ID_COL])
    popular = most_common(
        Counter(listing for listings in train_views.values() for listing in listings)
    )

    rows = collect_sorted_tuples(models.user_listing_recommender(spark, medium_tables))
    hits = 0
    baseline_hits = 0
    assert [row[:2] for row in rows] == sorted(
        (user, len(listings)) for user, listings in train_views.items()
    )
    for user, _, recommended in rows:
        unseen = [listing for listing in popular if listing not in train_views[user]]
        assert len(recommended) == len(set(recommended) & set(unseen)) == 10
        hits += bool(test_views[user] & set(recommended))
        baseline_hits += bool(test_views[user] & set(unseen[:10]))
    assert hits >= 2 * baseline_hits


def test_user_recommender_returns_all_unseen_listings_and_ignores_post_cutoff_views(
    spark, tiny_tables
):
    assert collect_sorted_tuples(
        models.user_listing_recommender(spark, tiny_tables)
    ) == [("ann", 2, ["c"]), ("bob", 1, ["a", "b"])]


def test_listings_co_viewed_after_cutoff_have_similar_embeddings(
    spark, medium_tables, paths
):
    train_sessions, test_sessions = paths
    session_counts = Counter(
        listing for sequence in train_sessions.values() for listing in set(sequence)
    )
    rows = collect_sorted_tuples(models.listing_embeddings(spark, medium_tables))
    assert {row[0]: row[1] for row in rows} == {
        listing: count for listing, count in session_counts.items() if count >= 5
    }

    vectors = {listing: np.array(vector) for listing, _, vector in rows}
    assert all(
        len(vector) == 32 and vector @ vector == pytest.approx(1)
        for vector in vectors.values()
    )
    rng = random.Random(9)
    all_vectors = list(vectors.values())
    closer_than_random = [
        vectors[a] @ vectors[b] > vectors[a] @ rng.choice(all_vectors)
        for sequence in test_sessions.values()
        for a, b in pairwise(sequence)
        if a in vectors and b in vectors
    ]
    assert np.mean(closer_than_random) >= 0.78


def test_segments_explain_most_of_the_variance(spark, medium_tables):
    features_by_listing = {
        row[LISTING_ID_COL]: [
            math.log(row["price"]),
            math.log(row["usable_areas"]),
            row["bedrooms"],
            row["bathrooms"],
        ]
        for row in defined_rows(medium_tables, "current_listings")
        if row["price"]
        and row["usable_areas"]
        and None not in (row["bedrooms"], row["bathrooms"])
    }
    listings, segments, distances = zip(
        *collect_sorted_tuples(models.listing_segments(spark, medium_tables))
    )
    assert list(listings) == sorted(features_by_listing) and set(segments) == set(
        range(8)
    )

    points, segments = np.array(
        [features_by_listing[listing] for listing in listings]
    ), np.array(segments)
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(8)])
    assert distances == pytest.approx(((points - centroids[segments]) ** 2).sum(1))
    assert sum(distances) <= 0.35 * (points**2).sum()


def test_identical_listings_share_one_segment(spark, tiny_tables):
    assert collect_sorted_tuples(models.listing_segments(spark, tiny_tables)) == [
        ("b", 0, 0.0),
        ("c", 0, 0.0),
    ]


def test_price_estimates_beat_median_baseline(spark, medium_tables):
    rows = collect_dicts(models.estimate_listing_prices(spark, medium_tables))
    assert all(0 < row["estimated_price"] < math.inf for row in rows)
    assert all((row["split_name"] == "missing") == (not row["price"]) for row in rows)
    median_price = statistics.median(
        row["price"] for row in rows if row["split_name"] == "train"
    )
    held_out = [row for row in rows if row["split_name"] == "test"]
    error = statistics.median(
        abs(math.log(row["estimated_price"] / row["price"])) for row in held_out
    )
    assert error <= 0.5 * statistics.median(
        abs(math.log(median_price / row["price"])) for row in held_out
    )


def test_price_model_fits_expensive_city_and_large_homes_despite_data_entry_errors(
    spark, tmp_path
):
    rng, rows, true_prices = random.Random(12), [], {}
    for i in range(400):
        city = "dear" if i % 10 == 0 else "usual"
        area = rng.choice([40, 55, 70, 100, 150, 9_000])
        true_prices[str(i)] = area * (250_000 if city == "dear" else 5_000)
        # Simulate data entry errors by dividing some prices by 1,000.
        price = true_prices[str(i)] // (1_000 if i % 13 == 0 else 1)
        address = {"state": "s", "city": city, "neighborhood": "n"}
        rows.append(
            {
                LISTING_ID_COL: str(i),
                **address,
                "usable_areas": str(area),
                "price": str(price),
            }
        )
    catalog_df = materialize(current_listings(raw_listings(spark, rows)))
    prices.train_prices(catalog_df, str(tmp_path))
    estimates_df = prices.estimate_prices(catalog_df, str(tmp_path)).select(
        LISTING_ID_COL, "estimated_price"
    )
    assert dict(collect_sorted_tuples(estimates_df)) == pytest.approx(
        true_prices, rel=0.1
    )


def test_estimates_price_for_listing_without_attributes(spark, tiny_tables):
    estimates = collect_sorted_tuples(
        models.estimate_listing_prices(spark, tiny_tables).drop("price")
    )
    assert estimates == [
        (*row, pytest.approx(100))
        for row in (("b", "train"), ("c", "train"), ("d", "missing"))
    ]


def test_new_listings_are_encoded_with_fitted_feature_layout(spark):
    train_rows = [
        {LISTING_ID_COL: "a", "price": "100", "amenities": "['GYM']"},
        {LISTING_ID_COL: "b", "price": "300", "state": "XA"},
    ]
    new_rows = [
        {
            LISTING_ID_COL: "c",
            "price": "150",
            "state": "new",
            "amenities": "['SPA', 'GYM']",
        }
    ]
    feature_layout = features.fit_feature_layout(
        current_listings(raw_listings(spark, train_rows))
    )
    encoded_df = features.encode(
        current_listings(raw_listings(spark, new_rows)), feature_layout
    )
    assert collect_sorted_tuples(encoded_df) == [("c", [0.25, 0, 0, 0, 0, 1])]


@pytest.mark.parametrize(
    "query",
    [
        models.next_listing_model,
        models.train_neural_recommender,
        models.user_listing_recommender,
        models.listing_embeddings,
        models.listing_segments,
        models.estimate_listing_prices,
        monitoring.approx_heavy_hitters,
        monitoring.approx_rolling_reach,
        monitoring.approx_viewed_price_quantiles,
        sessions.listing_pagerank,
        similarity.approx_similar_listings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert collect_dicts(query(spark, empty_tables)) == []
