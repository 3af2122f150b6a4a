"""Tests that incremental loads produce the same result as a full rebuild."""

from pyspark.sql import functions as F

from doorstep.columns import DEVICE_ID_COL, LISTING_ID_COL, USER_ID_COL
from doorstep.operators.events import standardize_events
from doorstep.operators.identity import unify_users
from doorstep.operators.listings import VERSION, current_listings
from doorstep.plans import incremental
from doorstep.queries.inputs import read_events
from doorstep.sources.tables import read_input
from tests.compare import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.tables import raw_events, raw_listings


def split_into_deliveries(df, n_batches):
    """Split a DataFrame into batches by row hash, ignoring time order."""
    return [
        df.filter(F.pmod(F.hash(*df.columns), n_batches) == batch_id)
        for batch_id in range(n_batches)
    ]


def test_incremental_listing_merge_matches_full_rebuild(
    spark, awkward_tables, tmp_path
):
    raw_df = read_input(spark, awkward_tables, "raw_listings")
    catalog = incremental.catalog_table(spark, str(tmp_path))
    for batch_df in split_into_deliveries(raw_df, 3):
        incremental.merge_listings(batch_df, catalog)
    folders_before_replay = catalog.live_folders()
    incremental.merge_listings(raw_df, catalog)
    assert_same_rows(
        collect_dicts(catalog.read().drop(VERSION)),
        collect_dicts(current_listings(raw_df)),
    )
    assert catalog.live_folders() == folders_before_replay


def test_merge_allows_missing_columns_in_later_batch(spark, tmp_path):
    catalog = incremental.catalog_table(spark, str(tmp_path))
    incremental.merge_listings(
        raw_listings(
            spark, [{LISTING_ID_COL: "a", "updated_at": "2024-01-01", "price": "1"}]
        ),
        catalog,
    )
    incremental.merge_listings(
        raw_listings(spark, [{LISTING_ID_COL: "a", "updated_at": "2024-01-02"}]).drop(
            "price"
        ),
        catalog,
    )
    assert collect_dicts(catalog.read().select(LISTING_ID_COL, "price")) == [
        {LISTING_ID_COL: "a", "price": None}
    ]


def test_incremental_event_attribution_matches_full_rebuild(
    spark, awkward_tables, tmp_path
):
    events_df = read_events(spark, awkward_tables)
    table = incremental.attributed_event_table(spark, str(tmp_path))
    batches = split_into_deliveries(events_df, 4)
    for batch_id in (0, 2, 2, 3, 1, 0, 1):
        incremental.add_attributed_events(batches[batch_id], table, batch_id)
    expected_df = unify_users(events_df)
    assert_same_rows(
        collect_dicts(table.read().select(expected_df.columns)),
        collect_dicts(expected_df),
    )
    assert "Exchange" not in physical_plan(table.read())


def test_batch_rewrites_only_affected_date_partitions(spark, tmp_path):
    table = incremental.attributed_event_table(spark, str(tmp_path))
    initial_rows = [
        {DEVICE_ID_COL: device, "dt": f"2024-01-0{day}"}
        for device, day in (("phone", 1), ("laptop", 1), ("laptop", 2))
    ]
    login_rows = [{DEVICE_ID_COL: "phone", USER_ID_COL: "ann", "dt": "2024-01-02"}]
    incremental.add_attributed_events(
        standardize_events(raw_events(spark, initial_rows)), table, 0
    )
    folders_before = table.live_folders()
    changes_df = incremental.add_attributed_events(
        standardize_events(raw_events(spark, login_rows)), table, 1
    )
    assert collect_sorted_tuples(changes_df) == [("phone", "phone", "ann", 1)]
    assert [
        partition
        for partition, folders in table.live_folders().items()
        if folders == folders_before.get(partition)
    ] == ["2024-01-02_0"]
