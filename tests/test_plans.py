"""Check physical plans for the optimizations that keep the jobs efficient at scale."""

import re
from datetime import date

import pytest

from doorstep.columns import DEVICE_ID_COL, LISTING_ID_COL, USER_ID_COL
from doorstep.frames import top_k_per_group
from doorstep.operators import history
from doorstep.operators.events import filter_by_delivery_date
from doorstep.queries import events, listings
from doorstep.sources.tables import read_table, write_by_day
from tests.compare import physical_plan
from tests.tables import make_df, raw_listings

# AQE skew join thresholds, scaled down for test data.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))),
        )
    )


def as_of_join(views_df):
    versions_df = raw_listings(
        views_df.sparkSession, [{LISTING_ID_COL: "hot", "dt": "2024-01-01"}]
    )
    return history.join_as_of(views_df, history.build_listing_history(versions_df))


def test_listing_lookup_pushes_down_filter_without_shuffle(spark, small_tables):
    plan = physical_plan(listings.lookup_listing(spark, small_tables, "wanted"))
    assert f"EqualTo({LISTING_ID_COL},wanted)" in plan and "Exchange" not in plan


def test_catalog_prunes_description_and_partially_aggregates_before_single_shuffle(
    spark, small_tables
):
    catalog_df = listings.current_listings(spark, small_tables)
    plan = physical_plan(catalog_df)
    assert "price" in scanned_columns(
        catalog_df
    ) and "description" not in scanned_columns(catalog_df)
    assert "EqualTo(status,ACTIVE)" in plan and "partial_max" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_identity_resolution_scans_only_user_and_device_ids(spark, small_tables):
    assert scanned_columns(events.resolve_identities(spark, small_tables)) == {
        USER_ID_COL,
        DEVICE_ID_COL,
    }


def test_date_range_filter_prunes_partitions(spark, tmp_path):
    write_by_day(
        make_df(spark, [(date(2024, 1, 1), 1)], "dt date, n int"), str(tmp_path)
    )
    plan = physical_plan(
        filter_by_delivery_date(
            read_table(spark, str(tmp_path)), date(2024, 2, 1), date(2024, 3, 1)
        )
    )
    assert re.search(r"PartitionFilters: .*>= 2024-02-01.*<= 2024-03-01", plan)


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = physical_plan(
        top_k_per_group(
            spark.range(9).selectExpr("id", "id % 2 AS parity"), ["parity"], ["id"], 3
        )
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)
