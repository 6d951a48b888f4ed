"""Test that streaming jobs match batch results regardless of file boundaries, arrival order or interruptions."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.odd_tables import (
    make_edge_case_archives,
    make_edge_case_models,
    make_edge_case_sessions,
    make_edge_case_shards,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    session,
    stop_before_publishing,
    write_table,
)
from visitcast.plans import shared_sql, streams, streams_sql
from visitcast.sources.manifests import Load
from visitcast.sources.tables import stream_table, get_table_path
from visitcast.sources.versioned import VersionedTable
from visitcast.streaming.aggregates import update_hourly_conversions
from visitcast.streaming.runner import StreamRun
from visitcast.streaming.sinks import UpsertSink
from visitcast.workspace import create_small_dataframe


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "job"))


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "tables")


def run_incrementally_with_interruption(
    spark, job, data_dir, run, table_name, rows, stop_at=1
):
    """Write shuffled rows in three batches and run the job after each, interrupting the second run."""
    rows = random.Random(1).sample(rows, len(rows))
    write_table(data_dir, table_name, rows[0::3], part=0)
    job(spark, data_dir, run)
    write_table(data_dir, table_name, rows[1::3], part=1)
    with stop_before_publishing(stop_at):
        job(spark, data_dir, run)
    write_table(data_dir, table_name, rows[2::3], part=2)
    return job(spark, data_dir, run)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_hourly_conversions, streams_sql.STREAM_HOURLY_CONVERSIONS),
        (streams.stream_return_buyers, streams_sql.STREAM_RETURN_BUYERS),
        (streams.stream_purchase_scoring, streams_sql.STREAM_PURCHASE_SCORING),
    ],
    ids=["hourly", "return buyers", "scoring"],
)
def test_aggregates_resume_after_interruption(spark, data_dir, run, job, statement):
    write_table(data_dir, "stored_models", make_edge_case_models())
    result_df = run_incrementally_with_interruption(
        spark, job, data_dir, run, "web_sessions", make_edge_case_sessions(600, seed=7)
    )
    assert_matches_sql(result_df, data_dir, statement)


def test_ingest_resumes_and_deduplicates_across_batches(spark, data_dir, run):
    rows = make_edge_case_shards(300, seed=7)
    result_df = run_incrementally_with_interruption(
        spark, streams.stream_shard_ingest, data_dir, run, "session_shards", rows
    )
    assert_matches_sql(result_df, data_dir, streams_sql.STREAM_SHARD_INGEST)


def test_ingest_distinguishes_null_from_zero_and_empty(spark, data_dir, run):
    variants = [
        {},
        {"bounces": None},
        {"bounces": 0},
        {"actions": []},
        {"actions": None},
        {"actions": [None]},
    ]
    for part, batch in enumerate([variants[:1], variants]):
        write_table(
            data_dir,
            "session_shards",
            [session(table_suffix="1", **fields) for fields in batch],
            part,
        )
        result_df = streams.stream_shard_ingest(spark, data_dir, run)
    assert result_df.first().sessions == len(variants)


def test_archives_load_exactly_once_when_interrupted_between_report_and_totals(
    spark, data_dir, run
):
    job = streams.stream_archive_load
    result_df = run_incrementally_with_interruption(
        spark, job, data_dir, run, "name_archives", make_edge_case_archives(), stop_at=2
    )
    assert_rows(result_df, brute_force.name_totals(data_dir))
    expected_failures = [
        (archive_id, status)
        for archive_id, _, _, status, _ in brute_force.year_files(data_dir)
        if status != "loaded"
    ]
    assert_rows(
        VersionedTable(spark, run.path("faults")).read().select("archive_id", "status"),
        expected_failures,
    )


def test_retraining_uses_latest_shards(spark, data_dir, run):
    def retrain():
        return streams.stream_purchase_retrain(spark, data_dir, run, shard_count=3)

    rows = make_edge_case_shards(500, seed=7)
    initial_rows = [row for row in rows[::2] if row["table_suffix"] <= "20170728"]
    write_table(data_dir, "session_shards", initial_rows, part=0)
    retrain()
    write_table(data_dir, "session_shards", rows[1::2], part=1)
    with stop_before_publishing(number=2):
        retrain()
    write_table(data_dir, "session_shards", [session(table_suffix="20170707")], part=2)

    latest_features_sql = shared_sql.build_purchase_features_sql(
        "session_shards", "table_suffix IN ('20170728', '20170801', '20170802')"
    )
    statement = f"SELECT feature, feature_level, weight, train_rows FROM {shared_sql.build_gradient_descent_sql(latest_features_sql)}"
    assert_matches_sql(retrain(), data_dir, statement)
    # The last batch predates the training window, so it does not produce a third model version.
    assert VersionedTable(spark, run.path("models/purchase")).manifest().version == 2


def test_late_arriving_first_visit_updates_existing_row(spark, data_dir, run):
    purchase = session(transactions=1, visit_start_time=50)
    batches = [
        ([purchase], []),
        ([session(new_visits=1, visit_start_time=90)], [("1", 90, 50, 1)]),
        ([session(new_visits=1, visit_start_time=10), purchase], [("1", 10, 50, 1)]),
    ]
    for part, (rows, expected) in enumerate(batches):
        write_table(data_dir, "web_sessions", rows, part)
        assert_rows(streams.stream_return_buyers(spark, data_dir, run), expected)


def test_late_arriving_file_with_old_mtime_is_processed(spark, data_dir, run):
    write_table(data_dir, "web_sessions", [session(visit_start_time=1)])
    streams.stream_hourly_conversions(spark, data_dir, run)
    write_table(data_dir, "web_sessions", [session(visit_start_time=2)], part=1)
    os.utime(
        f"{get_table_path(data_dir, 'web_sessions')}/part-1.parquet",
        (1_000_000, 1_000_000),
    )
    assert streams.stream_hourly_conversions(spark, data_dir, run).first().sessions == 2


def test_different_jobs_can_share_run_directory(spark, odd_dir, run):
    streams.stream_purchase_scoring(spark, odd_dir, run)
    hourly_df = streams.stream_hourly_conversions(spark, odd_dir, run)
    assert_matches_sql(hourly_df, odd_dir, streams_sql.STREAM_HOURLY_CONVERSIONS)


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, data_dir, run, monkeypatch
):
    original_upsert = UpsertSink.upsert

    def upsert_then_fail(sink, changes, load):
        original_upsert(sink, changes, load)
        if load.number == 1:
            raise OSError("stopped for the test")

    for part in range(3):
        write_table(
            data_dir, "web_sessions", make_edge_case_sessions(50, seed=part), part
        )
    sessions_df = stream_table(spark, data_dir, "web_sessions", files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(UpsertSink, "upsert", upsert_then_fail)
        update_hourly_conversions(sessions_df, run)
    assert_matches_sql(
        update_hourly_conversions(sessions_df, run),
        data_dir,
        streams_sql.STREAM_HOURLY_CONVERSIONS,
    )


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    batches = [[("a", 1), (None, 1)], [("a", None), ("b", 2)], [(None, 3)], [("b", 4)]]
    batch_dfs = [
        create_small_dataframe(spark, rows, "key STRING, value INT") for rows in batches
    ]
    sink = UpsertSink(
        spark, str(tmp_path), batch_dfs[0].schema, ["key"], compact_after=2
    )
    for batch_id, batch_df in enumerate(batch_dfs):
        sink.upsert(batch_df, Load("stream", batch_id))
    assert len(sink.table.manifest().folders) == 2
    assert_rows(sink.read(), [("a", None), ("b", 4), (None, 3)])


def test_processing_time_trigger_picks_up_new_files_until_stopped(spark, data_dir, run):
    write_table(data_dir, "web_sessions", [session(visit_start_time=1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_hourly_conversions,
            spark,
            data_dir,
            StreamRun(run.folder, every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            frame(spark, "web_sessions", [session(visit_start_time=2)]).write.parquet(
                get_table_path(data_dir, "web_sessions"), mode="append"
            )
            # The first call may return after a directory listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [(0, None, 2, 0, 0, 0)])


def test_stream_without_files_returns_empty_table(spark, tmp_path, run):
    (tmp_path / "web_sessions.parquet").mkdir()
    assert streams.stream_hourly_conversions(spark, str(tmp_path), run).collect() == []
