"""Stored tables stay consistent when a job is rerun or interrupted."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from doorstep.columns import GEO_COLUMNS
from doorstep.queries import geo, preparation, sessions
from doorstep.sources import files, geo_cache, tables, workspace
from doorstep.sources.versioned import VersionedTable
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.tables import make_df

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DAY_SCHEMA = "dt date, n int"
KEYED_SCHEMA = "id string, n bigint"


def inject_failure(df):
    """Return a DataFrame that fails on evaluation, to simulate an interrupted job."""
    return df.repartition(2).filter(F.assert_true(F.rand() < 0).isNull())


def test_overwrite_removes_stale_partitions_in_dynamic_mode(
    spark, configured, tmp_path
):
    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        tables.write_by_day(make_df(spark, [(MONDAY, 1)], DAY_SCHEMA), str(tmp_path))
        tables.write_by_day(make_df(spark, [(None, 2)], DAY_SCHEMA), str(tmp_path))
    stored_df = tables.read_table(spark, str(tmp_path))
    assert collect_sorted_tuples(stored_df) == [(None, 2)]
    assert stored_df.dtypes == [("dt", "date"), ("n", "int")]


def test_non_table_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_rejects_partially_written_table(spark, tmp_path):
    with pytest.raises(Exception, match="USER_RAISED"):
        tables.write_table(
            inject_failure(make_df(spark, [(MONDAY, 1)], DAY_SCHEMA)), str(tmp_path)
        )
    with pytest.raises(tables.UnfinishedTableError):
        tables.read_table(spark, str(tmp_path))


def test_read_merges_schemas_of_externally_written_files(spark, tmp_path):
    make_df(spark, [(1,)], "a int").write.parquet(str(tmp_path), mode="append")
    make_df(spark, [(2, 3)], "a int, b int").write.parquet(str(tmp_path), mode="append")
    assert collect_sorted_tuples(tables.read_table(spark, str(tmp_path))) == [
        (1, None),
        (2, 3),
    ]


def test_read_merges_appended_columns_with_stored_schema(spark, tmp_path):
    tables.write_by_day(make_df(spark, [(MONDAY, 1)], DAY_SCHEMA), str(tmp_path))
    make_df(spark, [(TUESDAY, "x")], "dt date, extra string").write.parquet(
        str(tmp_path), "append", partitionBy="dt"
    )
    assert collect_sorted_tuples(tables.read_table(spark, str(tmp_path))) == [
        (MONDAY, 1, None),
        (TUESDAY, None, "x"),
    ]


def test_read_days_scans_only_requested_partitions(spark, tmp_path):
    tables.write_by_day(
        make_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], DAY_SCHEMA),
        str(tmp_path),
    )
    selected_df = tables.read_days(spark, str(tmp_path), [MONDAY, None])
    assert collect_sorted_tuples(selected_df) == [(None, 3), (MONDAY, 1)]
    assert len(selected_df.inputFiles()) == 2
    assert tables.read_days(spark, str(tmp_path), [date(2030, 1, 1)]).isEmpty()


def test_add_delivery_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    tables.add_delivery(
        make_df(spark, [(MONDAY, 1), (TUESDAY, 2)], DAY_SCHEMA), str(tmp_path), 0
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    late_df = make_df(
        spark, [(TUESDAY, 2, "x"), (None, 3, "y")], f"{DAY_SCHEMA}, added string"
    )
    for _ in range(2):
        tables.add_delivery(late_df, str(tmp_path), 1)
    stored_df = tables.read_table(spark, str(tmp_path)).select("dt", "n", "added")
    assert collect_sorted_tuples(stored_df) == [
        (None, 3, "y"),
        (MONDAY, 1, None),
        (TUESDAY, 2, None),
        (TUESDAY, 2, "x"),
    ]
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before


def test_merge_and_compaction_match_in_memory_reference(spark, tmp_path):
    table, expected = (
        VersionedTable(spark, str(tmp_path), ["id"], part="id = 'a'", max_changes=2),
        {},
    )
    for increment, keys in enumerate(
        [["a", None], ["a", "b"], [None, "a"], ["c"], ["b", "a"]], 1
    ):
        table.merge(
            make_df(spark, [(key, increment) for key in keys], KEYED_SCHEMA),
            [F.sum("n").alias("n")],
        )
        expected |= {key: expected.get(key, 0) + increment for key in keys}
        assert collect_sorted_tuples(table.read()) == sorted(
            expected.items(), key=lambda item: item[0] or ""
        )
    assert {
        partition: len(folders) for partition, folders in table.live_folders().items()
    } == {"true": 1, "false": 3, "none": 2}


def test_merge_reads_and_writes_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], max_changes=0)
    table.put(spark.range(200).selectExpr("string(id)", "1L AS n"))
    update_df = make_df(spark, [("7", 1)], KEYED_SCHEMA)
    folders_before = table.live_folders()
    (affected_partition,) = table.parts_of(update_df)
    # Corrupt the other partitions so that reading any of them fails the test.
    for partition in folders_before.keys() - {affected_partition}:
        for file in Path(folders_before[partition][0]).glob("*.parquet"):
            file.write_bytes(b"unreadable")
    table.merge(update_df, [F.sum("n").alias("n")])
    assert [
        partition
        for partition, folders in table.live_folders().items()
        if folders != folders_before[partition]
    ] == [affected_partition]
    assert ("7", 2) in collect_sorted_tuples(table.read([affected_partition]))


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.put(make_df(spark, [("a", 1)], KEYED_SCHEMA), 0)
    with pytest.raises(Exception, match="USER_RAISED"):
        table.replace_parts(inject_failure(make_df(spark, [("a", 2)], KEYED_SCHEMA)), 1)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert not table.has(1)
    with pytest.raises(ValueError, match="already has"):
        table.put(make_df(spark, [("a", 3)], KEYED_SCHEMA), 0)


def test_geo_cache_conforms_to_schema_and_is_saved_sorted(spark, tmp_path):
    cache_dir = str(tmp_path / "cache")
    seed_path = tmp_path / "seed.csv"
    assert geo_cache.read_cache_csv(spark, str(seed_path)).isEmpty()
    assert geo_cache.load_cache(spark, cache_dir).isEmpty()

    seed_path.write_text("extra,city,cep\nx,,09\ny,Town,007\n")
    blank_row = dict.fromkeys(GEO_COLUMNS, "")
    expected = [{**blank_row, "cep": "007", "city": "Town"}, {**blank_row, "cep": "09"}]
    geo_cache.save_cache(geo_cache.read_cache_csv(spark, str(seed_path)), cache_dir)
    with pytest.raises(Exception, match="USER_RAISED"):
        geo_cache.save_cache(
            inject_failure(geo_cache.load_cache(spark, cache_dir)), cache_dir
        )
    assert collect_dicts(geo_cache.load_cache(spark, cache_dir)) == expected


def test_invalid_cache_file_raises_instead_of_loading_as_empty(spark, tmp_path):
    (tmp_path / "cache.csv").write_text("<html>\n")
    with pytest.raises(ValueError, match="not a postal-code cache"):
        geo_cache.read_cache_csv(spark, str(tmp_path / "cache.csv"))


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_file = workspace.materialize(spark.range(3)).inputFiles()[0]
    assert Path(spark.conf.get("spark.checkpoint.dir")).name in scoped_file
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "query", [geo.geo_cache_misses, preparation.prepare_events, sessions.user_sessions]
)
def test_query_writes_to_output_dir_and_cleans_up_scratch_tables(
    spark, small_tables, tmp_path, query
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/*"))
    result_df = query(spark, small_tables, str(tmp_path))
    assert set(checkpoint_dir.glob("*/*")) == existing_dirs
    with pytest.raises(FileExistsError, match="not empty"):
        query(spark, small_tables, str(tmp_path))
    assert result_df.count() > 0 and all(
        str(tmp_path) in file for file in result_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
