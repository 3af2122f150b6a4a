"""Check queries on small inputs against hand-computed results that are independent of the reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from doorstep.columns import (
    DEVICE_ID_COL,
    EVENT_COLUMNS,
    GEO_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.queries import (
    events,
    geo,
    inspection,
    listings,
    monitoring,
    preparation,
    sessions,
    similarity,
)
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.tables import make_df, write_text_table

# A Sunday, the following Monday and the cutoff date.
SUN = date(2024, 2, 25)
MON = date(2024, 2, 26)
CUT = date(2024, 3, 1)
LEAP_DAY = date(2024, 2, 29)


def at_hour(day: date, hour: int) -> datetime:
    return datetime(day.year, day.month, day.day, hour)


def make_event(
    listing_id, user_id, device_id, session_id, day, hour, **overrides
) -> dict:
    epoch_ms = (
        None
        if hour is None
        else str(int(at_hour(day, hour).replace(tzinfo=UTC).timestamp() * 1000))
    )
    ids = {
        LISTING_ID_COL: listing_id,
        USER_ID_COL: user_id,
        DEVICE_ID_COL: device_id,
        SESSION_ID_COL: session_id,
    }
    return {
        **ids,
        "collector_timestamp": epoch_ms,
        "dt": day and str(day),
        "event_date": day and str(day),
        **overrides,
    }


def make_listing_version(listing_id, day, price, **overrides) -> dict:
    address = {"state": "SP", "city": "Rio ", "neighborhood": "N"}
    dates = {"dt": str(day), "updated_at": str(day)}
    return {
        LISTING_ID_COL: listing_id,
        "status": "ACTIVE",
        "price": price,
        **dates,
        **address,
        **overrides,
    }


# The catalog contains a, b, c and x, with keys 1 to 4. The price range is 400 and bedrooms are constant, so with default
# weights a and b score (2 * 0.5 + 1 + 1 + 4 * 0.5) / 8 = 0.625, a and c score 0.25, and b and c score 0.125.
VERSIONS = [
    make_listing_version("a", MON, "100"),
    make_listing_version("a", date(2024, 2, 27), "0"),
    make_listing_version("a", date(2024, 2, 28), "100"),
    make_listing_version("a", CUT, "200", zip_code="1-1", amenities="['GYM', 'POOL']"),
    make_listing_version("b", SUN, "400", zip_code="22", amenities="['GYM']"),
    make_listing_version("b", date(2024, 2, 27), "400", status="DELETED"),
    make_listing_version("c", LEAP_DAY, None, zip_code="33", state="MG", city="Ouro"),
    make_listing_version("d", SUN, "9", status="DRAFT"),
    make_listing_version("d", MON, "9", status=None),
    make_listing_version("x", CUT, "300", state=None, city=None),
]
EVENTS = [
    make_event("a", None, "phone", "s1", SUN, 9),
    *[make_event("b", "zoe", "phone", "s1", SUN, 10)] * 2,
    make_event("a", "ann", "phone", "s2", MON, 8),
    make_event("c", "ann", "phone", "s2", MON, 9, dt=str(LEAP_DAY)),
    make_event("a", " zoe ", "phone ", "s3", CUT, 0),
    make_event("a", None, "laptop", "s4", CUT, None, is_bot=" TRUE "),
    make_event(" b", None, "laptop", "s4", CUT, 5),
    make_event("x", None, "laptop", "s4", CUT, 6),
    make_event("a", None, None, "s5", CUT, 7),
    make_event("a", "bob", None, None, None, None),
]
CACHE = [
    {
        "cep": "11",
        "state": "SP",
        "city": " SANTOS",
        "neighborhood": "",
        "latitude": " -23.5",
        "longitude": "+46",
    },
    {"cep": "22", "latitude": "1", "longitude": "181"},
]
LISTS = [
    (1, "m", "s1", at_hour(SUN, 8), "a", ["c", None, "b", "b", "a", "gone"]),
    (2, "m", "s2", at_hour(MON, 8), "b", ["a"]),
    (3, None, "s2", at_hour(MON, 9), "a", None),
]
PROFILES = [
    ("amenities", None, 2.0),
    ("cancelling", 1.0, -1.0),
    ("negative", 2.0, -1.0),
    ("price", 3.0, float("nan")),
]

EXPECTED = {
    preparation.build_sequence_dataset: [
        (1, 1, at_hour(SUN, 9), [1, 2, 2], [None, 400.0, 400.0], "train"),
        (2, 1, at_hour(MON, 8), [1, 3], [100.0, None], "train"),
        (3, 4, at_hour(CUT, 0), [1], [200.0], "test"),
    ],
    preparation.session_stats: [(7, 4, 3, 1.33)],
    events.device_user_counts: [
        ("laptop", [], [], 3),
        ("phone", ["ann", "zoe"], [2, 3], 1),
    ],
    events.device_collision_report: [(0, 1, 3, 3, 0), (2, 1, 6, 1, 1)],
    events.identity_pick_accuracy: [
        ("earliest", 1, 1, 1.0),
        ("most_frequent", 1, 0, 0.0),
        ("smallest", 1, 0, 0.0),
    ],
    events.misattributed_sessions: [("s1", "zoe", 3, 1)],
    inspection.status_exclude: [
        ("a", "ACTIVE", MON, at_hour(MON, 0), 100.0),
        ("a", "ACTIVE", date(2024, 2, 27), datetime(2024, 2, 27), 0.0),
        ("a", "ACTIVE", date(2024, 2, 28), datetime(2024, 2, 28), 100.0),
        ("a", "ACTIVE", CUT, at_hour(CUT, 0), 200.0),
        ("b", "ACTIVE", SUN, at_hour(SUN, 0), 400.0),
        ("b", "DELETED", date(2024, 2, 27), datetime(2024, 2, 27), 400.0),
        ("c", "ACTIVE", LEAP_DAY, at_hour(LEAP_DAY, 0), None),
        ("x", "ACTIVE", CUT, at_hour(CUT, 0), 300.0),
    ],
    inspection.ordered_preview: [(SUN, 3), (MON, 1), (LEAP_DAY, 1), (CUT, 5)],
    inspection.row_counts: [
        *[("raw_events", 11), ("raw_listings", 10), ("catalog", 4), ("identities", 2)],
        *[
            ("listing_keys", 4),
            ("user_keys", 3),
            ("device_keys", 2),
            ("session_keys", 5),
        ],
    ],
    listings.price_changes: [("a", CUT, 100.0, 200.0, 2.0, 4)],
    listings.daily_active_listings: [
        (SUN, "sp", 1, 400.0),
        (MON, "sp", 2, 250.0),
        (date(2024, 2, 27), "sp", 1, 0.0),
        (date(2024, 2, 28), "sp", 1, 100.0),
        *[(LEAP_DAY, "sp", 1, 100.0), (LEAP_DAY, "mg", 1, None)],
        *[(CUT, "sp", 1, 200.0), (CUT, "mg", 1, None), (CUT, None, 1, 300.0)],
    ],
    monitoring.daily_feed_quality: [
        (SUN, 3, 1, 0, 1, 0, 0, 0),
        (MON, 1, 0, 0, 0, 0, 0, 0),
        (LEAP_DAY, 1, 0, 0, 0, 0, 1, 3),
        (CUT, 5, 0, 1, 4, 1, 0, 0),
        (None, 1, 0, 0, 0, 1, 0, None),
    ],
    monitoring.leakage_audit: [
        (SUN, 3, 1, 1, 0, 0.0),
        (MON, 2, 1, 2, 1, 100.0),
        (CUT, 5, 0, 0, 0, 0.0),
    ],
    monitoring.event_loss_audit: [
        *[
            (SUN, "kept", 3),
            (MON, "kept", 1),
            (LEAP_DAY, "kept", 1),
            (None, "no_session", 1),
        ],
        *[
            (CUT, "kept", 2),
            (CUT, "unknown_listing", 1),
            (CUT, "no_address", 1),
            (CUT, "no_user", 1),
        ],
    ],
    monitoring.listing_loss_audit: [
        ("a", 4, 4, "kept", "ACTIVE", False, 6),
        ("b", 2, 1, "kept", "DELETED", True, 2),
        ("c", 1, 1, "kept", "ACTIVE", False, 1),
        ("d", 2, 0, "never_active", None, False, 0),
        ("x", 1, 1, "no_address", "ACTIVE", False, 1),
    ],
    geo.geocode_with_fallback: [
        ("a", "11", "found", "sp", "santos", "n", True, -23.5, 46.0),
        ("b", "22", "failed", "sp", "rio", "n", False, None, None),
        ("c", "33", "uncached", "mg", "ouro", "n", False, None, None),
        ("x", None, "no_code", None, None, "n", False, None, None),
    ],
    geo.geocode_coverage: [
        ("sp", "santos", 1, 1, 0, 0, 0, 1, 1.0),
        ("sp", "rio", 1, 0, 1, 0, 0, 0, 0.0),
        ("mg", "ouro", 1, 0, 0, 1, 0, 0, 0.0),
        (None, None, 1, 0, 0, 0, 1, 0, 0.0),
    ],
    similarity.score_weight_profiles: [
        (profile, base_id, candidate_id, score)
        for base_id, candidate_id, scores in [
            ("a", "a", (1.0, 0.0, 1.0, 1.0)),
            ("a", "b", (0.5, 0.0, 0.5, 0.5)),
            ("a", "c", (0.0, 0.0, 1.0, 0.5)),
            ("b", "a", (0.5, 0.0, 0.5, 0.5)),
        ]
        for (profile, _, _), score in zip(PROFILES, scores)
    ],
    similarity.recommendation_quality: [
        ("m", 2, 7, 4, 2, (0.5 + 0.625) / 2, 0.75),
        (None, 1, 0, 0, 0, None, 0.0),
    ],
    similarity.recommendation_hit_rate: [("m", 2, 1, 0.5, 1 / 6)],
    similarity.session_coherence: [
        ("s1", 1, 0.625, 0.625, 1),
        ("s2", 1, 0.25, 0.25, 0),
        ("s4", 2, 0.46875, 0.3125, 1),
    ],
    sessions.user_sessions: [
        ("ann", "s1", 1, at_hour(SUN, 9), at_hour(SUN, 9), 1, 1, None),
        ("ann", "s2", 2, at_hour(MON, 8), at_hour(MON, 9), 2, 2, 23 * 3_600_000),
        ("laptop", "s4", 1, at_hour(CUT, 0), at_hour(CUT, 6), 3, 3, None),
        ("zoe", "s1", 1, at_hour(SUN, 10), at_hour(SUN, 10), 2, 1, None),
        ("zoe", "s3", 2, at_hour(CUT, 0), at_hour(CUT, 0), 1, 1, 110 * 3_600_000),
    ],
    sessions.listing_engagement: [
        ("a", 6, 1, 5, 2, 3, at_hour(SUN, 9), at_hour(CUT, 7)),
        ("b", 3, 0, 2, 2, 1, at_hour(SUN, 10), at_hour(CUT, 5)),
        ("c", 1, 0, 1, 1, 1, at_hour(MON, 9), at_hour(MON, 9)),
        ("x", 1, 0, 1, 1, 0, at_hour(CUT, 6), at_hour(CUT, 6)),
    ],
    sessions.top_listings_by_city: [
        *[
            (date(2024, 2, 19), "sp", "rio", 1, "a", 1),
            (date(2024, 2, 19), "sp", "rio", 2, "b", 1),
        ],
        *[
            (MON, "sp", "rio", 1, "a", 4),
            (MON, "sp", "rio", 2, "b", 1),
            (MON, "mg", "ouro", 1, "c", 1),
        ],
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future for each query's rows. Queries run concurrently because one small job leaves most cores idle."""
    input_dir = tmp_path_factory.mktemp("worked")
    write_text_table(input_dir, "raw_listings", VERSIONS, LISTING_COLUMNS)
    write_text_table(input_dir, "raw_events", EVENTS, EVENT_COLUMNS)
    write_text_table(input_dir, "cep_cache", CACHE, GEO_COLUMNS)
    recommendation_rows = [
        (*row[:3], row[3].replace(tzinfo=UTC), *row[4:]) for row in LISTS
    ]
    base_schema = f"list_id long, model string, {SESSION_ID_COL} string, served_at timestamp, base_id string"
    recommendations_df = make_df(
        spark, recommendation_rows, f"{base_schema}, recommended_ids array<string>"
    )
    recommendations_df.write.parquet(f"{input_dir}/recommendation_lists.parquet")
    profiles_df = make_df(
        spark, PROFILES, "profile_name string, w_price double, w_amenities double"
    )
    profiles_df.write.parquet(f"{input_dir}/weight_profiles.parquet")
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: collect_dicts(query_fn(spark, str(input_dir))), query
            )
            for query in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(results, query):
    rows = results[query].result()
    assert_same_rows(
        rows, [dict(zip(rows[0], values, strict=True)) for values in EXPECTED[query]]
    )


def test_row_counts_are_zero_for_empty_tables_and_key_maps(spark, empty_tables):
    assert [
        count
        for _, count in collect_sorted_tuples(
            inspection.row_counts(spark, empty_tables)
        )
    ] == [0] * 8
