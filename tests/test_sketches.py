"""Sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from doorstep.columns import DEVICE_ID_COL, ID_COLUMNS_BY_ENTITY, LISTING_ID_COL
from doorstep.operators import sketches
from doorstep.queries import monitoring
from tests.compare import defined_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def events(awkward_tables):
    """Return standardized events, attaching the listing's catalog row when it has both a state and a city."""
    catalog = {
        row[LISTING_ID_COL]: row
        for row in defined_rows(awkward_tables, "current_listings")
    }
    listings_with_location = {
        listing_id: row
        for listing_id, row in catalog.items()
        if None not in (row["state"], row["city"])
    }
    return [
        {**row, "listing": listings_with_location.get(row[LISTING_ID_COL])}
        for row in defined_rows(awkward_tables, "clean_events")
    ]


def approx_count(values: set):
    """Return a matcher for the number of non-null values, with a 3% relative tolerance."""
    return pytest.approx(len(values - {None}), rel=0.03)


def test_daily_and_overall_distinct_counts_are_within_tolerance(
    spark, awkward_tables, events
):
    days = {row["dt"] for row in events} - {None}
    groups = {("day", day): [row for row in events if row["dt"] == day] for day in days}
    groups["all", None] = events
    for row in collect_dicts(monitoring.approx_session_stats(spark, awkward_tables)):
        group_events = groups.pop((row["grain"], row["dt"]))
        assert row["n_events"] == len(group_events)
        for entity, column in ID_COLUMNS_BY_ENTITY.items():
            assert row[f"n_{entity}s"] == approx_count(
                {event[column] for event in group_events}
            )
    assert not groups


def test_empty_input_returns_overall_row_with_zero_counts(spark, empty_tables):
    assert collect_sorted_tuples(
        monitoring.approx_session_stats(spark, empty_tables)
    ) == [("all", None, 0, 0, 0, 0, 0)]


def test_rolling_reach_is_within_tolerance(spark, awkward_tables, events):
    devices = defaultdict(set)
    for row in events:
        if row["listing"] and row[DEVICE_ID_COL] and row["event_date"]:
            devices[
                row["listing"]["state"], row["listing"]["city"], row["event_date"]
            ].add(row[DEVICE_ID_COL])
    expected = {}
    for (state, city, day), daily_devices in devices.items():
        window_device_sets = (
            devices.get((state, city, day - timedelta(offset)), ())
            for offset in range(7)
        )
        expected[state, city, day] = (
            approx_count(daily_devices),
            approx_count(set().union(*window_device_sets)),
        )
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            monitoring.approx_rolling_reach(spark, awkward_tables)
        )
    } == expected


def test_viewed_price_quantiles_are_within_rank_error(spark, awkward_tables, events):
    prices_by_city = defaultdict(list)
    for listing in (row["listing"] for row in events):
        if listing and listing["price"]:
            prices_by_city[listing["state"], listing["city"]].append(listing["price"])
    for row in collect_dicts(
        monitoring.approx_viewed_price_quantiles(spark, awkward_tables)
    ):
        prices = prices_by_city.pop((row["state"], row["city"]))
        assert row["n_events"] == len(prices)
        for column, quantile in sketches.PRICE_QUANTILES.items():
            assert row[column] in prices
            assert sum(price < row[column] for price in prices) <= (
                quantile + 0.01
            ) * len(prices)
            assert sum(price <= row[column] for price in prices) >= (
                quantile - 0.01
            ) * len(prices)
    assert not prices_by_city


def test_heavy_hitters_match_exact_counts(spark, awkward_tables, events):
    exact_counts = Counter(
        (entity, row[column])
        for row in events
        for entity, column in ID_COLUMNS_BY_ENTITY.items()
        if row[column]
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            monitoring.approx_heavy_hitters(spark, awkward_tables)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(events)
    } <= estimates.keys()
    assert all(
        exact_counts[key] == count >= 0.005 * len(events)
        for key, count in estimates.items()
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    n_rows = 200_000
    id_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' WHEN id % 3 > 0 THEN string(id) END"
    id_columns = (f"{id_expr} AS {name}" for name in ID_COLUMNS_BY_ENTITY.values())
    events_df = spark.range(n_rows).selectExpr("DATE '2024-01-01' AS dt", *id_columns)
    expected = [
        (entity, "heavy", pytest.approx(n_rows / 100, abs=n_rows / 400))
        for entity in sorted(ID_COLUMNS_BY_ENTITY)
    ]
    assert collect_sorted_tuples(sketches.heavy_hitters(events_df)) == expected
    exact_count = events_df.select(DEVICE_ID_COL).dropna().distinct().count()
    assert sketches.distinct_ids_by_day(events_df).first().n_devices == pytest.approx(
        exact_count, rel=0.03
    )
