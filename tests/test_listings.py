"""Tests for listing version selection, as-of joins and geocoding."""

from datetime import date, datetime

import pytest

from doorstep.columns import (
    GEO_COLUMNS,
    LISTING_ID_COL,
    LISTING_KEY_COL,
    build_string_schema,
)
from doorstep.operators import geocoding, history, listings
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.tables import make_df, raw_listings

DEFAULT_ADDRESS = {"state": "s", "city": "c", "neighborhood": "n"}


@pytest.fixture
def versions(spark):
    def make_version(
        listing_id: str, day: int, status: str, price: int, **overrides
    ) -> dict:
        date_fields = dict.fromkeys(["dt", "updated_at"], f"2024-01-{day:02}")
        return {
            LISTING_ID_COL: listing_id,
            "status": status,
            "price": str(price),
            **date_fields,
            **DEFAULT_ADDRESS,
            **overrides,
        }

    return raw_listings(
        spark,
        [
            make_version("a", 10, "ACTIVE", 120),
            make_version("a", 2, "ACTIVE", 100),
            make_version("b", 2, "ACTIVE", 200, city=None),
            make_version("c", 2, "ACTIVE", 300),
            make_version("c", 10, "DELETED", 310),
            make_version("d", 2, "DRAFT", 400),
        ],
    )


def test_keyed_listings_include_deleted_and_missing_address_listings(versions):
    keyed_df = listings.keyed_listings(versions).select(
        LISTING_ID_COL, LISTING_KEY_COL, "price", listings.has_address()
    )
    assert collect_sorted_tuples(keyed_df) == [
        ("a", 1, 120.0, True),
        ("b", 2, 200.0, False),
        ("c", 3, 300.0, True),
    ]


def test_as_of_join_never_matches_future_snapshot(spark, versions):
    days = [
        None,
        date(2024, 1, 1),
        date(2024, 1, 9),
        date(2024, 1, 10),
        date(2024, 1, 10),
    ]
    events_df = make_df(
        spark,
        [("a", day, "own") for day in days],
        f"{LISTING_ID_COL} string, event_date date, price string",
    )
    joined_df = history.join_as_of(events_df, history.build_listing_history(versions))
    expected = list(zip(days, ["own"] * 5, [None, None, 100.0, 120.0, 120.0]))
    assert (
        collect_sorted_tuples(joined_df.select("event_date", "price", "listing_price"))
        == expected
    )


def test_as_of_join_matches_correct_snapshot_across_history_lengths(spark):
    lengths, days = range(1, 10), range(1, 21)
    snapshots = [
        (length, date(2024, 1, 2 * version), version)
        for length in lengths
        for version in range(1, length + 1)
    ]
    events_df = make_df(
        spark,
        [(length, date(2024, 1, day)) for length in lengths for day in days],
        "id int, day date",
    )
    joined_df = history.join_as_of(
        events_df,
        make_df(spark, snapshots, "id int, valid_from date, number int"),
        "id",
        "day",
    )
    expected = [
        (length, date(2024, 1, day), min(day // 2, length) or None)
        for length in lengths
        for day in days
    ]
    assert collect_sorted_tuples(joined_df.select("id", "day", "number")) == expected


def test_tie_breaking_is_independent_of_row_and_column_order(spark):
    rows = [
        {
            LISTING_ID_COL: "a",
            "updated_at": "2024-01-01T09:00:00-03:00",
            "city": "",
            "price": "1",
        },
        {
            LISTING_ID_COL: "a",
            "updated_at": "2024-01-01T09:00:00-03:00",
            "city": None,
            "price": "2",
        },
        {LISTING_ID_COL: "a", "updated_at": "2024-01-01 12:00:00", "price": "3"},
        {LISTING_ID_COL: "a", "updated_at": "31/12/2030", "price": "4"},
    ]
    for raw_df in (raw_listings(spark, rows), raw_listings(spark, rows[::-1])):
        assert (
            listings.current_listings(raw_df.select(raw_df.columns[::-1])).first().price
            == 2.0
        )


def test_missing_columns_are_skipped_and_extra_columns_preserved(spark):
    raw_df = make_df(
        spark,
        [("R$ 1.234,56", "x", "1/3/2024")],
        "price string, `a.b` string, seen string",
    )
    typed_df = listings.standardize_listings(raw_df, decimal_comma=True)
    parsed_df = listings.parse_time_columns(typed_df, ["seen", "absent"], lenient=True)
    assert collect_dicts(parsed_df) == [
        {"price": 1234.56, "a.b": "x", "seen": datetime(2024, 3, 1)}
    ]


@pytest.mark.parametrize("retry_failed, healed_city", [(False, ""), (True, "New")])
def test_refresh_cache_adds_new_postal_codes_and_optionally_retries_failures(
    spark, retry_failed, healed_city
):
    cache_df = make_df(
        spark,
        [{"cep": "01", "city": "Old"}, {"cep": "02"}],
        build_string_schema(GEO_COLUMNS),
    )
    addresses_df = make_df(
        spark,
        [{**DEFAULT_ADDRESS, "cep": f"0{code}"} for code in range(1, 6)],
        build_string_schema([*DEFAULT_ADDRESS, "cep"]),
    )
    statuses = {"01": 200, "02": 200, "03": 200, "04": 404, "unused": 200}
    responses_df = make_df(
        spark,
        [
            (response_id, code, None, status, '{"city": "New"}')
            for response_id, (code, status) in enumerate(statuses.items())
        ],
        "response_id bigint, cep string, fetched_at timestamp, http_status int, body string",
    )
    refreshed_df = geocoding.refresh_cache(
        cache_df, addresses_df, responses_df, retry_failed
    )
    assert dict(collect_sorted_tuples(refreshed_df.select("cep", "city"))) == {
        "01": "Old",
        "02": healed_city,
        "03": "New",
        "04": "",
    }
    assert collect_sorted_tuples(
        geocoding.refresh_cache(refreshed_df, addresses_df, responses_df, retry_failed)
    ) == collect_sorted_tuples(refreshed_df)
