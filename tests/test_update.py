"""Tests for incrementally loading deliveries into a prepared dataset and reporting on it."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from doorstep import cli
from doorstep.columns import (
    DEVICE_ID_COL,
    EVENT_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.plans.prepare import PreparationJob
from doorstep.plans.report import report_prepared
from doorstep.plans.update import add_delivery
from doorstep.queries import preparation
from doorstep.sources.raw_inputs import RawTables
from doorstep.sources.tables import UnfinishedTableError, read_table
from tests.compare import (
    assert_same_rows,
    defined_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.tables import write_text_table

BASE_LISTING = {"status": "ACTIVE", "state": "s", "city": "c", "neighborhood": "n"}
KEYS = ("listing_id", "user_id", "session_id")
# The second delivery updates m's price, nulls n's city, adds listing a and links the phone device to a user.
DELIVERIES = {
    "first": (
        [
            {**BASE_LISTING, LISTING_ID_COL: "m", "price": "1"},
            {**BASE_LISTING, LISTING_ID_COL: "n"},
        ],
        [
            ("m", None, "s5", "2024-01-01"),
            ("n", None, "s6", "2024-01-01"),
            ("a", None, "s2", "2024-01-01"),
        ],
    ),
    "second": (
        [
            {
                **BASE_LISTING,
                LISTING_ID_COL: "m",
                "price": "2",
                "updated_at": "2024-01-02",
            },
            {
                **BASE_LISTING,
                LISTING_ID_COL: "n",
                "city": None,
                "updated_at": "2024-01-02",
            },
            {**BASE_LISTING, LISTING_ID_COL: "a", "price": "3"},
        ],
        [("m", "ann", "s1", "2024-01-02")],
    ),
}


def modification_times(folder: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*")}


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory) -> dict[str, PreparationJob]:
    """Return one job per delivery, all sharing the same output directory."""
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    jobs = {}
    for name, (listing_versions, event_rows) in DELIVERIES.items():
        input_dir = tmp_path_factory.mktemp(name)
        events = [
            {
                DEVICE_ID_COL: "phone",
                **dict(zip((LISTING_ID_COL, USER_ID_COL, SESSION_ID_COL, "dt"), row)),
            }
            for row in event_rows
        ]
        write_text_table(input_dir, "raw_listings", listing_versions, LISTING_COLUMNS)
        write_text_table(input_dir, "raw_events", events, EVENT_COLUMNS)
        jobs[name] = PreparationJob(RawTables(spark, str(input_dir)), output_dir)
    return jobs


@pytest.fixture(scope="module")
def prepared(spark, jobs, tmp_path_factory) -> str:
    """Return the output directory after both deliveries; the second is interrupted, then retried without its input files."""

    def interrupt(*_):
        raise InterruptedError

    add_delivery(jobs["first"], "first")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("doorstep.plans.prepare.write_by_day", interrupt)
        add_delivery(jobs["second"], "second")
    with pytest.raises(UnfinishedTableError):
        report_prepared(
            spark, jobs["second"].output_folder, str(tmp_path_factory.mktemp("refused"))
        )
    add_delivery(
        replace(
            jobs["second"],
            inputs=RawTables(spark, str(tmp_path_factory.mktemp("gone"))),
        ),
        "second",
    )
    return jobs["second"].output_folder


def test_incremental_load_reprocesses_earlier_events_and_preserves_keys(
    spark, prepared
):
    key_maps = {
        entity: collect_sorted_tuples(read_table(spark, f"{prepared}/{entity}_keys"))
        for entity in ("listing", "user", "session")
    }
    assert key_maps == {
        "listing": [("a", 3), ("m", 1), ("n", 2)],
        "user": [("ann", 2), ("phone", 1)],
        "session": [("s1", 3), ("s2", 4), ("s5", 1), ("s6", 2)],
    }
    enriched_df = read_table(spark, f"{prepared}/enriched_events").select(
        *KEYS, "price"
    )
    assert collect_sorted_tuples(enriched_df) == [
        (1, 2, 1, 2.0),
        (1, 2, 3, 2.0),
        (3, 2, 4, 3.0),
    ]


def test_replayed_delivery_modifies_no_files(jobs, prepared):
    mtimes_before = modification_times(prepared)
    assert add_delivery(jobs["first"], "first") == {}
    assert modification_times(prepared) == mtimes_before


def test_incremental_load_matches_full_load_except_for_surrogate_keys(
    spark, awkward_tables
):
    incremental_rows = collect_dicts(
        preparation.update_prepared_data(spark, awkward_tables)
    )
    full_load_rows = defined_rows(awkward_tables, "merge_enriched_events")
    assert_same_rows(
        *(
            [{**row, **dict.fromkeys(KEYS)} for row in rows]
            for rows in (incremental_rows, full_load_rows)
        )
    )
    assert all(
        len({row[key] for row in incremental_rows})
        == len({row[key] for row in full_load_rows})
        for key in KEYS
    )


def test_add_delivery_rejects_output_without_retained_input(jobs, tmp_path):
    (tmp_path / "listing_keys").mkdir()
    with pytest.raises(FileExistsError, match="without a delivery name"):
        add_delivery(replace(jobs["first"], output_folder=str(tmp_path)), "first")


def test_full_load_rejects_incrementally_loaded_output(jobs, prepared):
    with pytest.raises(FileExistsError, match="deliveries"):
        jobs["first"].run()


def test_report_needs_no_raw_input_and_leaves_prepared_data_unchanged(
    spark, prepared, tmp_path, capsys, monkeypatch
):
    def read_export(name: str) -> list[dict]:
        return [
            row
            for file in sorted((tmp_path / name).glob("*.csv"))
            for row in csv.DictReader(file.open())
        ]

    mtimes_before = modification_times(prepared)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main([prepared, str(tmp_path), "--report", "--listing", "a"])
    report = json.loads(capsys.readouterr().out)

    assert report["rows"] == {
        "listings": 2,
        "listing_key_map": 3,
        "events": 3,
        "enriched": 3,
    }
    assert report["distinct"] == {"listing_id": 2, "user_id": 1, "session_id": 3}
    assert (report["daily"], report["lookup"]) == (
        {"2024-01-01": 2, "2024-01-02": 1},
        {"a": 3},
    )
    assert (report["day_nulls"]["price"], report["day_nulls"]["cep"]) == (0, 1)
    assert read_export("daily_counts") == [
        {"dt": "2024-01-01", "n_events": "2"},
        {"dt": "2024-01-02", "n_events": "1"},
    ]
    assert [row["dt"] for row in read_export("preview")] == ["2024-01-02"]
    assert [list(row) for row in read_export("listing")] == [
        [row["column_name"] for row in read_export("listing_columns")]
    ]
    assert collect_sorted_tuples(
        preparation.session_stats(spark, None, prepared=prepared)
    ) == [(3, 3, 1, 3.0)]
    assert preparation.daily_event_counts(spark, None, prepared=prepared).isEmpty()
    assert modification_times(prepared) == mtimes_before
