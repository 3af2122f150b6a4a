"""Tests for shuffle volume and storage, and that optimized code paths return the same rows as naive ones."""

import gzip
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from doorstep.columns import (
    DEVICE_ID_COL,
    EVENT_COLUMNS,
    LISTING_ID_COL,
    LISTING_COLUMNS,
    SESSION_ID_COL,
    USER_ID_COL,
)
from doorstep.models import attention
from doorstep.models.neighbors import score_and_rank_candidates
from doorstep.models.next_listing import NextListingModel
from doorstep.operators import ordering
from doorstep.operators.events import standardize_events
from doorstep.operators.graph import make_message_aggregator
from doorstep.operators.joins import materialize_lookup
from doorstep.operators.listings import current_listings
from doorstep.operators.similar_listings import approximately_most_similar
from doorstep.plans import incremental
from doorstep.plans.prepare import PreparationJob
from doorstep.queries import preparation
from doorstep.queries.inspection import known_listing_join
from doorstep.queries.models import (
    listing_embeddings,
    next_listing_model,
    user_listing_recommender,
)
from doorstep.queries.sessions import co_viewed_listings
from doorstep.queries.similarity import session_coherence
from doorstep.sources import files
from doorstep.sources.csv_files import read_feed
from doorstep.sources.raw_inputs import RawTables
from doorstep.sources.tables import read_parquet_folders, write_table
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import materialize
from tests.compare import executed_plans, physical_plan, collect_sorted_tuples
from tests.tables import make_df, raw_events, raw_listings, write_text_table

N_EVENTS, ID_LENGTH = 3_000, 4_000


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory) -> str:
    """Write synthetic tables with IDs long enough to dominate the shuffle size."""
    rng = random.Random(1)
    tables_dir = tmp_path_factory.mktemp("long-ids")
    listing_ids = [rng.randbytes(ID_LENGTH // 2).hex() for _ in range(200)]
    visits = [
        {
            name: rng.randbytes(ID_LENGTH // 2).hex()
            for name in (SESSION_ID_COL, USER_ID_COL, DEVICE_ID_COL)
        }
        for _ in range(100)
    ]
    events = [
        {
            **rng.choice(visits),
            LISTING_ID_COL: rng.choice(listing_ids),
            "collector_timestamp": str(timestamp),
            "dt": "2024-02-02",
        }
        for timestamp in range(N_EVENTS)
    ]
    base_listing = {
        "status": "ACTIVE",
        "state": "s",
        "city": "c",
        "neighborhood": "n",
        "dt": "2024-01-01",
    }
    write_text_table(tables_dir, "raw_events", events, EVENT_COLUMNS)
    write_text_table(
        tables_dir,
        "raw_listings",
        [{**base_listing, LISTING_ID_COL: listing_id} for listing_id in listing_ids],
        LISTING_COLUMNS,
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def short_sessions(tmp_path_factory) -> str:
    """Write synthetic tables with ten users, one session per event and the same ID length as ``long_ids``."""
    rng = random.Random(2)
    tables_dir = tmp_path_factory.mktemp("short-sessions")
    logins = [
        {
            name: rng.randbytes(ID_LENGTH // 2).hex()
            for name in (USER_ID_COL, DEVICE_ID_COL)
        }
        for _ in range(10)
    ]
    events = [
        {
            **rng.choice(logins),
            SESSION_ID_COL: rng.randbytes(ID_LENGTH // 2).hex(),
            LISTING_ID_COL: "home",
            "dt": "2024-02-02",
        }
        for _ in range(N_EVENTS)
    ]
    listing = {
        LISTING_ID_COL: "home",
        "status": "ACTIVE",
        "state": "s",
        "city": "c",
        "neighborhood": "n",
    }
    write_text_table(tables_dir, "raw_events", events, EVENT_COLUMNS)
    write_text_table(tables_dir, "raw_listings", [listing], LISTING_COLUMNS)
    return str(tables_dir)


@pytest.fixture
def ids_per_event(spark, like_a_cluster):
    """Return a function that reports the test's shuffle write volume so far, in IDs per ``long_ids`` event."""

    def get_shuffle_write_bytes() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsc.sc().statusStore().executorList(True).head().totalShuffleWrite()
        )

    baseline_bytes = get_shuffle_write_bytes()
    return lambda: (get_shuffle_write_bytes() - baseline_bytes) / (N_EVENTS * ID_LENGTH)


def test_examples_are_expanded_in_task_with_out_of_fold_links(spark):
    sequences = {0: [1, 2, 1], 1: [1, 2], 2: [1, 3], 3: [1, 2]}
    rows = [
        (
            min(sequence_id, 1),
            sequence_id,
            position,
            10 * sequence_id + position,
            item,
            next_item,
        )
        for sequence_id, sequence in sequences.items()
        for position, (item, next_item) in enumerate(
            zip(sequence, [*sequence[1:], None])
        )
    ]
    steps_df = make_df(
        spark,
        rows,
        "fold int, stretch long, slot int, example long, item long, next_item long",
    )
    vectors = [(1, [0.0] * 6, 7), (2, [0.25, 3.0, None, 0.0, 0.0, 0.0], 7)]
    listings_df = make_df(spark, vectors, "item long, vector array<double>, place long")
    links_df = attention._build_out_of_fold_links(
        steps_df, listings_df, attention.TrainingConfig(folds=2, links_per_source=1)
    )
    training_df = attention._build_training_rows(
        steps_df.filter("stretch = 0 AND next_item IS NOT NULL"), listings_df, links_df
    )
    (examples,) = attention._iter_example_batches(
        iter(training_df.orderBy("slot", "head").toArrow().to_batches())
    )
    first, second = examples["steps"].to_pylist()
    assert first == [
        pytest.approx([1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 2 / 3, 0, 0, 0, 0])
    ]
    assert second == [
        pytest.approx([1, 0, 1, 0, 1, 0, 0, 1, 0, 0, 0, 0, 1, 0, 0.6, 0.5]),
        pytest.approx([1, 0.69314718, 0, 1, 0, 0.25, 1, 1, 0, 0, 0, 0, 0, 1, 0.6, 0.5]),
    ]


def test_file_listing_uses_fewer_tasks_than_directories_without_session_config(
    spark, tmp_path
):
    write_table(spark.range(0, 1, 1, 1), str(tmp_path / "one"))
    content = next((tmp_path / "one").glob("*.parquet")).read_bytes()
    n_dirs = 40 + 4 * spark.sparkContext.defaultParallelism
    sc = spark.sparkContext
    for i in range(n_dirs):
        (tmp_path / f"{i}.parquet").mkdir()
        (tmp_path / f"{i}.parquet/part-0.parquet").write_bytes(content)
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert read_parquet_folders(spark, str(tmp_path)).count() == n_dirs
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < n_dirs
    )
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_rows_sorted_by_partition_are_written_without_shuffle(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=(), part="id DIV 5")
    with executed_plans(spark) as plans:
        table.replace_parts(spark.range(10), "first", rebalance=False)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert collect_sorted_tuples(table.read(["1"])) == [(i,) for i in range(5, 10)]


@pytest.mark.parametrize("large_group", [8, 1_000])
def test_candidate_ranking_matches_reference_implementation(
    spark, monkeypatch, large_group
):
    monkeypatch.setattr(ordering, "LARGE_GROUP", large_group)
    rng = random.Random(5)
    links = [
        (a, b, rng.choice([0.25, 0.5]))
        for a in range(12)
        for b in rng.sample(range(20), 15 if a == 0 else 3)
    ]
    history = [
        (owner, item, 2.0)
        for owner, size in (("busy", 12), ("calm", 2))
        for item in range(size)
    ]
    excluded = [("busy", links[0][1]), ("calm", links[1][1]), ("calm", 99)]
    expected = []
    for owner in ("busy", "calm"):
        scores = Counter()
        for source, candidate, affinity in links:
            if (owner, source, 2.0) in history and (owner, candidate) not in excluded:
                scores[candidate] += affinity
        top_candidates = sorted(
            scores, key=lambda candidate: (-scores[candidate], candidate)
        )[:19]
        expected += [
            (owner, rank, candidate) for rank, candidate in enumerate(top_candidates, 1)
        ]
    input_dfs = (
        make_df(spark, history, f"owner string, {LISTING_ID_COL} long, weight double"),
        make_df(
            spark, links, f"{LISTING_ID_COL} long, candidate long, affinity double"
        ),
        make_df(spark, excluded, "owner string, candidate long"),
    )
    assert (
        collect_sorted_tuples(score_and_rank_candidates(*input_dfs, "owner", 19))
        == expected
    )


def test_user_recommendations_are_scored_without_string_ids(
    spark, long_ids, ids_per_event
):
    assert user_listing_recommender(spark, long_ids).count() == 100
    assert ids_per_event() < 5


def test_embeddings_link_listings_without_string_ids(spark, long_ids, ids_per_event):
    assert listing_embeddings(spark, long_ids).count() > 190
    assert ids_per_event() < 4


def test_event_stage_shuffles_string_ids_per_visit_not_per_event(
    spark, long_ids, ids_per_event, tmp_path
):
    assert (
        PreparationJob(RawTables(spark, long_ids), str(tmp_path)).run(
            ["listings", "events"]
        )["n_sessions"]
        == 100
    )
    assert ids_per_event() < 2


def test_large_graph_sends_each_node_one_partial_aggregate_per_core(
    spark, like_a_cluster, configured, monkeypatch
):
    monkeypatch.setattr("doorstep.operators.graph._FEW_LINKS", 0)
    aggregate_messages = make_message_aggregator(
        spark.range(50).selectExpr(
            "id AS node", "0 AS part", "0L AS target", "1 AS target_parts"
        )
    )
    n_cores = spark.sparkContext.defaultParallelism
    with configured({"spark.sql.shuffle.partitions": str(4 * n_cores)}):
        aggregated_df = aggregate_messages(
            spark.range(50).selectExpr("id AS node", "1 AS parts"), ["count(*) AS n"]
        )
        assert collect_sorted_tuples(aggregated_df) == [
            (0, 1, 50)
        ] and "Coalesce" in physical_plan(aggregated_df)


def test_daily_counts_shuffle_string_ids_per_visit(spark, long_ids, ids_per_event):
    assert preparation.daily_event_counts(spark, long_ids).first().n_events == N_EVENTS
    assert ids_per_event() < 2


@pytest.mark.parametrize("mounted", [True, False])
def test_write_texts_supports_any_filesystem_and_skips_staging_on_mounted_disk(
    spark, tmp_path, mounted
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.texts.link./data", tmp_path.as_uri()
    )
    output_dir = f"{tmp_path}/out" if mounted else "viewfs://texts/data/out"
    with executed_plans(spark) as plans:
        for text in ("old", "é\r\nx"):
            texts_df = make_df(
                spark, [("a/b.gz", text), ("c.gz", None)], "name string, text string"
            )
            files.write_texts(texts_df, output_dir, "gzip")
    assert (
        gzip.decompress((tmp_path / "out/a/b.gz").read_bytes()).decode() == "é\r\nx\n"
    )
    assert gzip.decompress((tmp_path / "out/c.gz").read_bytes()) == b"\n"
    assert any("_drafts" in plan for plan in plans) != mounted


def test_sequence_dataset_shuffles_string_ids_per_visit(spark, long_ids, ids_per_event):
    assert preparation.build_sequence_dataset(spark, long_ids).count() == 100
    assert ids_per_event() < 2


def test_tables_with_string_columns_use_zstd_compression(spark, tmp_path):
    write_table(
        spark.range(0, 9, 1, 1).selectExpr("md5(string(id)) AS text"), str(tmp_path)
    )
    assert (
        pq.read_metadata(next(tmp_path.glob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_similarity_ranking_partitions_scale_with_pair_count(spark, monkeypatch):
    catalog_df = current_listings(
        raw_listings(
            spark, [{LISTING_ID_COL: f"l{n:02}", "price": str(2**n)} for n in range(12)]
        )
    )
    monkeypatch.setattr("doorstep.operators.similar_listings._PAIRS_PER_TASK", 10)
    similar_df = approximately_most_similar(catalog_df, k=1, n_orders=2)
    assert (
        f", {max(77, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in physical_plan(similar_df)
    )
    expected = [(f"l{n:02}", f"l{abs(n - 1):02}") for n in range(12)]
    assert (
        collect_sorted_tuples(similar_df.select("base_id", "recommended_id"))
        == expected
    )


def test_corrected_partitions_are_rewritten_in_one_pass_without_shuffle(
    spark, tmp_path
):
    table = incremental.attributed_event_table(spark, str(tmp_path))
    initial_rows = [
        {DEVICE_ID_COL: device, "dt": "2024-01-01"}
        for device in ("phone", "laptop", None)
    ]
    incremental.add_attributed_events(
        standardize_events(raw_events(spark, initial_rows)), table, 0
    )
    login_df = standardize_events(
        raw_events(
            spark, [{DEVICE_ID_COL: "phone", USER_ID_COL: "ann", "dt": "2024-01-02"}]
        )
    )
    with executed_plans(spark) as plans:
        incremental.add_attributed_events(login_df, table, 1)
    assert not any("hashpartitioning(table_part" in plan for plan in plans)
    expected = [
        (None, "none"),
        ("ann", "device"),
        ("ann", "login"),
        ("laptop", "anonymous"),
    ]
    assert (
        collect_sorted_tuples(table.read().select("unified_user_id", "user_source"))
        == expected
    )


def test_coherence_shuffles_string_ids_only_to_sort_views(
    spark, long_ids, ids_per_event
):
    assert len(session_coherence(spark, long_ids).collect()) == 100
    assert ids_per_event() < 3


def test_session_stats_shuffle_string_ids_per_visit(spark, long_ids, ids_per_event):
    assert collect_sorted_tuples(preparation.session_stats(spark, long_ids)) == [
        (N_EVENTS, 100, 100, 1.0)
    ]
    assert ids_per_event() < 2


@pytest.mark.parametrize("bound, broadcast", [(10_000, True), (1_000, False)])
def test_lookup_is_broadcast_based_on_actual_size(
    spark, configured, monkeypatch, bound, broadcast
):
    monkeypatch.setattr("doorstep.operators.joins.BROADCAST_BYTES", bound)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        lookup_df = materialize_lookup(
            spark.range(10).selectExpr("id", "repeat('x', 500) AS text")
        )
        assert (
            "BroadcastHashJoin" in physical_plan(spark.range(99).join(lookup_df, "id"))
        ) == broadcast


def test_co_views_shuffle_string_ids_per_listing(spark, long_ids, ids_per_event):
    assert len(co_viewed_listings(spark, long_ids).collect()) == 2_000
    assert ids_per_event() < 1.5


def test_next_listing_model_trains_without_shuffling_string_ids_per_view(
    spark, long_ids, ids_per_event, tmp_path
):
    next_listing_model(spark, long_ids, str(tmp_path))
    assert NextListingModel.load(spark, str(tmp_path)).reach.count() == 200
    assert ids_per_event() < 0.5


def test_multiline_records_are_parsed_without_shuffle(spark, tmp_path):
    # Deliberately malformed synthetic data: an unclosed quote and an invalid UTF-8 byte.
    contents = {
        "a": b'\nid,text\n1,"x\n\ny"\r\n\r\n2,"open\nend',
        "b": b"text,id\n\xff,3\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(content))
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    session = spark.newSession()
    for name, value in single_task_conf.items():
        session.conf.set(name, value)
    with executed_plans(session) as plans:
        records = (
            read_feed(session, str(tmp_path), multi_line=True)
            .selectExpr("id", "binary(text)")
            .collect()
        )
    assert dict(records) == {"1": b"x\n\ny", "2": b'"open\nend', "3": "\ufffd".encode()}
    assert not any("Scan text" in plan and "Exchange" in plan for plan in plans)


def test_session_stats_shuffle_string_ids_per_login(
    spark, short_sessions, ids_per_event
):
    assert collect_sorted_tuples(preparation.session_stats(spark, short_sessions)) == [
        (N_EVENTS, N_EVENTS, 10, 300.0)
    ]
    assert ids_per_event() < 0.2


@pytest.mark.parametrize("bound, most_shuffled", [(1, 1.2), (400, 0.2)])
def test_join_to_large_key_table_skips_shuffle_for_hot_keys(
    spark, configured, ids_per_event, monkeypatch, tmp_path, bound, most_shuffled
):
    monkeypatch.setattr("doorstep.operators.joins.BROADCAST_BYTES", bound)
    rng = random.Random(4)
    base_listing = {"status": "ACTIVE", "state": "s", "city": "c", "neighborhood": "n"}
    # Skewed synthetic views: 90% reference the first listing, and some of the rest reference unknown listings.
    views = [
        (1 if n % 10 else rng.randrange(2, 60), rng.randbytes(ID_LENGTH // 2).hex())
        for n in range(N_EVENTS)
    ]
    events = [
        {LISTING_ID_COL: f"l{key:02}", SESSION_ID_COL: session_id}
        for key, session_id in views
    ]
    listings = [{**base_listing, LISTING_ID_COL: f"l{key:02}"} for key in range(1, 51)]
    write_text_table(
        tmp_path, "raw_events", [*events, {SESSION_ID_COL: "no listing"}], EVENT_COLUMNS
    )
    write_text_table(tmp_path, "raw_listings", listings, LISTING_COLUMNS)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        matched_rows = (
            known_listing_join(spark, str(tmp_path))
            .select("listing_id", SESSION_ID_COL)
            .collect()
        )
    assert Counter(map(tuple, matched_rows)) == Counter(
        view for view in views if view[0] <= 50
    )
    assert ids_per_event() < most_shuffled


def test_event_stage_shuffles_session_ids_only_to_assign_surrogate_keys(
    spark, configured, short_sessions, ids_per_event, tmp_path
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        counts = PreparationJob(RawTables(spark, short_sessions), str(tmp_path)).run(
            ["listings", "events"]
        )
    assert (counts["n_sessions"], counts["n_users"]) == (N_EVENTS, 10)
    assert ids_per_event() < 2.5
