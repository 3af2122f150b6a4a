"""End-to-end tests for the preparation job: CLI, reruns, restarts and skipped stages."""

import gzip
import json
import re
from datetime import date

import pytest

from doorstep import cli
from doorstep.plans.prepare import PreparationJob
from doorstep.sources.raw_inputs import DeliveredFiles, RawTables
from doorstep.sources.tables import UnfinishedTableError, read_table
from tests.compare import executed_plans, collect_dicts, collect_sorted_tuples

LISTING_HEADER = (
    "anonymized_listing_id,status,updated_at,state,city,neighborhood,price,source\n"
)
EVENT_HEADER = "anonymized_listing_id,anonymized_user_id,anonymized_anonymous_id,anonymized_session_id,event_type,dt"

FILES = {
    "listings/1.csv.gz": LISTING_HEADER
    + 'b,ACTIVE,,s,,n,1,x\nc,ACTIVE,,s,c,n,"1.000,5","two\nlines"\n',
    "events/1.csv.gz": EVENT_HEADER
    + "\nb,ann,phone,s1,VIEW,2024-01-01\nunknown,bob,laptop,s0,VIEW,2024-01-01\n",
    "events/2.csv.gz": f"source,{EVENT_HEADER}\nad,c,,phone,s2,LEAD,2024-01-02\nmail,c,,laptop,s3,VIEW,\n",
    "events/3.csv.gz.tmp": EVENT_HEADER + "\nc,eve,tablet,s4,VIEW,2024-01-03\n",
}


@pytest.fixture
def job(spark, tmp_path):
    """Return a job whose inputs omit all optional columns, share an unknown column and have no geocoding data."""
    for name, text in FILES.items():
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(gzip.compress(text.encode()))
    return PreparationJob(
        DeliveredFiles(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )


def test_job_runs_end_to_end_and_reruns_without_listings_stage(
    spark, job, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main([job.inputs.folder, job.output_folder, "--decimal-comma"])
    counts = json.loads(capsys.readouterr().out)
    assert counts == {
        "n_listings": 1,
        "n_resolved_devices": 2,
        "n_users": 2,
        "n_sessions": 2,
    }

    enriched_df = read_table(spark, job.output("enriched_events"))
    columns = [
        "listing_id",
        "user_id",
        "session_id",
        "dt",
        "price",
        "source",
        "listing_source",
    ]
    assert collect_sorted_tuples(enriched_df.select(columns)) == [
        (2, 1, 1, date(2024, 1, 2), 1000.5, "ad", "two\nlines"),
        (2, 2, 2, None, 1000.5, "mail", "two\nlines"),
    ]
    assert collect_sorted_tuples(read_table(spark, job.output("listing_keys"))) == [
        ("b", 1),
        ("c", 2),
    ]
    assert collect_sorted_tuples(read_table(spark, job.output("user_keys"))) == [
        ("ann", 1),
        ("laptop", 2),
    ]
    assert collect_sorted_tuples(read_table(spark, job.output("session_keys"))) == [
        ("s2", 1),
        ("s3", 2),
    ]

    first_run_rows = collect_dicts(enriched_df.orderBy("user_id"))
    with pytest.raises(FileNotFoundError):
        PreparationJob(
            DeliveredFiles(spark, f"{job.inputs.folder}-mistyped"), job.output_folder
        ).run()
    job.run(["merge", "events"])
    assert (
        collect_dicts(
            read_table(spark, job.output("enriched_events")).orderBy("user_id")
        )
        == first_run_rows
    )

    # Regenerating listing keys makes the events table stale, even though it was fully written.
    job.run(["listings"])
    with pytest.raises(UnfinishedTableError, match="events stage"):
        job.run(["merge"])


def test_job_runs_on_hadoop_filesystem_and_propagates_appended_columns(
    spark, job, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri()
    )
    viewfs_job = PreparationJob(
        DeliveredFiles(spark, "viewfs://mounted/data/in"), "viewfs://mounted/data/out"
    )
    viewfs_job.run(["listings", "events"])
    campaign_df = (
        read_table(spark, viewfs_job.output("events"))
        .dropna(subset=["dt"])
        .selectExpr("*", "'x' AS campaign")
    )
    campaign_df.write.parquet(viewfs_job.output("events"), "append", partitionBy="dt")
    viewfs_job.run(["merge"])
    assert collect_sorted_tuples(
        read_table(spark, job.output("enriched_events")).select("campaign")
    ) == [(None,), (None,), ("x",)]


def test_events_are_joined_once_and_never_shuffled_with_description(
    spark, like_a_cluster, small_tables, tmp_path
):
    with executed_plans(spark) as plans:
        PreparationJob(RawTables(spark, small_tables), str(tmp_path)).run()
    shuffle_inputs = [
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput .*", plan)
    ]
    assert sum("raw_events.parquet" in plan for plan in plans) == 1
    assert any("event_type#" in columns for columns in shuffle_inputs)
    assert not [
        columns
        for columns in shuffle_inputs
        if "event_type#" in columns and "description#" in columns
    ]


def test_interrupted_stage_is_not_marked_complete(job, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr("doorstep.plans.prepare.replace_addresses", interrupt)
    with pytest.raises(InterruptedError):
        job.run()
    with pytest.raises(UnfinishedTableError, match="listings stage"):
        job.run(["events"])


def test_missing_required_column_raises_instead_of_producing_empty_table(job, tmp_path):
    (tmp_path / "in/listings/1.csv.gz").write_bytes(
        gzip.compress(LISTING_HEADER.replace("status", "phase").encode())
    )
    with pytest.raises(ValueError, match="status"):
        job.run()


def test_unknown_operations_are_rejected_before_any_stage_runs(job, tmp_path, capsys):
    with pytest.raises(ValueError, match="train"):
        job.run(["listings", "train"])
    with pytest.raises(SystemExit):
        cli.main(
            [job.inputs.folder, job.output_folder, "--operations", "listings,train"]
        )
    assert "train" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
