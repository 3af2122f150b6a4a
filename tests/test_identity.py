"""Tests for identity resolution: attributing anonymous events to users."""

import pytest

from doorstep.columns import DEVICE_ID_COL, USER_ID_COL
from doorstep.operators.events import standardize_events
from doorstep.operators.identity import IdentityRule, resolve_identities, unify_users
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.tables import make_df, raw_events

LOGINS_IN_TIME_ORDER = {
    "d1": ["u2", "u2", "u2", "u1"],
    "d2": [],
    "d7": [f"u{i}" for i in range(7, 0, -1)],
    "d8": [f"u{i}" for i in range(8, 0, -1)],
    None: ["u9"],
}


@pytest.fixture
def events(spark):
    """Return each device's login events, followed by one anonymous event."""
    rows = [
        {
            DEVICE_ID_COL: device,
            USER_ID_COL: user,
            "collector_timestamp": str(timestamp),
        }
        for device, users in LOGINS_IN_TIME_ORDER.items()
        for timestamp, user in enumerate([*users, None])
    ]
    return standardize_events(raw_events(spark, rows))


def test_resolves_devices_with_at_most_seven_users(events):
    assert collect_sorted_tuples(resolve_identities(events)) == [
        ("d1", "u1", 2),
        ("d2", None, 0),
        ("d7", "u1", 7),
    ]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (IdentityRule(), {"d1": "u1", "d2": "d2", "d7": "u1", "d8": "u8", None: None}),
        (
            IdentityRule(pick="most_frequent"),
            {"d1": "u2", "d2": "d2", "d7": "u1", "d8": "u8", None: None},
        ),
        (
            IdentityRule(pick="earliest"),
            {"d1": "u2", "d2": "d2", "d7": "u7", "d8": "u8", None: None},
        ),
        (
            IdentityRule(max_users=2, fill_shared=False),
            {"d1": "u1", "d2": "d2", "d7": "d7", "d8": "d8", None: None},
        ),
    ],
)
def test_anonymous_events_are_attributed_by_identity_rule(events, rule, expected):
    anonymous_df = unify_users(events, rule).filter(f"{USER_ID_COL} IS NULL")
    assert (
        dict(
            collect_sorted_tuples(anonymous_df.select(DEVICE_ID_COL, "unified_user_id"))
        )
        == expected
    )


def test_unknown_pick_strategy_is_rejected():
    with pytest.raises(ValueError, match="latest"):
        IdentityRule(pick="latest")


def test_standardize_events_allows_missing_and_extra_columns(spark):
    standardized_df = standardize_events(
        make_df(spark, [(" u ", "kept")], f"{USER_ID_COL} string, `utm.source` string")
    )
    assert collect_dicts(standardized_df) == [
        {USER_ID_COL: "u", "utm.source": "kept", "collector_ts": None, "event_ts": None}
    ]
