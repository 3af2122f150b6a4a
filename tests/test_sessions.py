"""Tests for sessions that are long, contain ties or span many tasks."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep.columns import EVENT_COLUMNS, LISTING_ID_COL, SESSION_ID_COL
from doorstep.operators import co_views
from doorstep.operators.events import standardize_events
from doorstep.queries.inputs import read_events
from tests.compare import assert_same_rows, defined_rows, collect_dicts
from tests.tables import raw_events, write_text_table


@pytest.mark.parametrize("long_session, block_size", [(1, 512), (1, 16), (10, 7)])
def test_co_view_counts_match_reference_for_long_and_short_sessions(
    spark, tmp_path, long_session, block_size
):
    rng = random.Random(4)
    session_lengths = [80, 70, 40, 40, 25, *(rng.randrange(1, 9) for _ in range(60))]
    rows = [
        {SESSION_ID_COL: f"s{session_index}", LISTING_ID_COL: f"listing{listing_index}"}
        for session_index, length in enumerate(session_lengths)
        for listing_index in rng.sample(range(90), length)
    ]
    write_text_table(tmp_path, "raw_events", rows + rows[:30], EVENT_COLUMNS)
    events_df = read_events(spark, str(tmp_path))
    result_df = co_views.co_viewed_listings(
        events_df, long_session=long_session, block_size=block_size
    )
    assert_same_rows(
        collect_dicts(result_df), defined_rows(str(tmp_path), "co_viewed_listings")
    )


def test_overlapping_long_sessions_do_not_materialize_all_pairs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    row_counts = []
    for length in (300, 1_200):
        views_df = spark.range(40 * length).filter("hash(id) > 0")
        events_df = views_df.selectExpr(
            f"string(id % 20) AS {SESSION_ID_COL}",
            f"string(id DIV 20) AS {LISTING_ID_COL}",
            "false AS is_bot",
        )
        existing_dirs = set(checkpoint_dir.glob("*/*"))
        assert co_views.co_viewed_listings(events_df).count() == 20 * length
        new_files = (
            file
            for folder in set(checkpoint_dir.glob("*/*")) - existing_dirs
            for file in folder.glob("*.parquet")
        )
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in new_files))
    assert row_counts[1] < 4.5 * row_counts[0]
