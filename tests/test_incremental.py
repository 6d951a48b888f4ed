"""Tests for versioned tables and the incrementally updated tables built on them."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.odd_tables import make_edge_case_shards
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    get_physical_plan,
    collect_rows,
    session,
    stop_before_publishing,
    write_table,
)
from visitcast.functions.periods import Period
from visitcast.functions.sessions import SESSION_KEY
from visitcast.operators.incremental import (
    CurrentSessions,
    DailySessions,
    ReturnLabels,
    best_export,
)
from visitcast.plans import features, features_sql, shards, shards_sql
from visitcast.sources.manifests import Load
from visitcast.sources.versioned import (
    DeduplicatedTable,
    IncrementalAggregateTable,
    VersionedTable,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), partition_by=col("day"))


def days(spark, *rows):
    return spark.createDataFrame(rows, "day STRING, value INT")


def test_read_raises_if_table_does_not_exist(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_partitions_overwrites_only_incoming_partitions(spark, table):
    edge_case_days = [None, "a/b=c", "é %41*[x]"]
    table.replace(days(spark, ("kept", 1), *((day, 1) for day in edge_case_days)))
    folders_before = table.manifest().folders
    snapshot_df = table.read()
    table.replace_partitions(days(spark, *((day, 2) for day in edge_case_days)))
    assert_rows(table.read(), [("kept", 1), *((day, 2) for day in edge_case_days)])
    assert [
        folder.rpartition("=")[2]
        for folder in table.manifest().folders
        if folder in folders_before
    ] == ["kept"]
    assert collect_rows(snapshot_df.select("value").distinct()) == [(1,)]


def test_append_is_idempotent_per_load(spark, table):
    for load in (Load("a", 0), Load("a", 1), Load("a", 0), Load("a", 1), Load("b", 0)):
        table.append(days(spark, ("x", 1)), load)
    assert table.read().count() == 3


def test_superseded_and_uncommitted_writes_are_listed_for_cleanup(spark, table):
    table.replace(days(spark, ("x", 1)))
    table.replace(days(spark, ("x", 2)))
    with stop_before_publishing():
        table.append(days(spark, ("x", 3)))
    assert sorted(
        spark.read.parquet(folder).first().value for folder in table.unlisted_folders()
    ) == [1, 3]


def test_append_rejects_schema_mismatch(spark, table):
    table.append(days(spark, ("x", 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(days(spark, ("x", 1)).drop("value"))


def test_second_concurrent_writer_fails_to_commit(spark, table):
    def merge_with_concurrent_append(df):
        table.append(days(spark, ("first", 1)))
        return df

    with pytest.raises(FileExistsError):
        table.merge(days(spark, ("second", 2)), merge_with_concurrent_append)
    assert_rows(table.read(), [("first", 1)])


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a versioned table."""
    original_write, plans = VersionedTable._write, []
    monkeypatch.setattr(
        VersionedTable,
        "_write",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_write(table, df),
    )
    return plans


def test_aggregate_append_does_not_read_or_rewrite_table_until_compaction(
    spark, tmp_path, written_plans
):
    def aggregate_daily_max(df):
        return df.groupBy("day").agg(F.max("value").alias("value"))

    table = IncrementalAggregateTable(
        spark, str(tmp_path), aggregate_daily_max, compact_after=2
    )
    table.append(days(spark, ("x", 1), ("y", 5)), Load("a", 0))
    initial_folders = table.manifest().folders
    table.append(days(spark, ("x", 3)), Load("a", 1))
    assert table.manifest().folders[:1] == initial_folders
    assert "FileScan" not in written_plans[-1]
    assert_rows(table.read(), [("x", 3), ("y", 5)])
    for value in (4, 9):
        table.append(days(spark, ("x", value)), Load("a", 2))
    assert len(table.manifest().folders) == 1
    assert_rows(table.read(), [("x", 4), ("y", 5)])


def test_deduplicating_late_rows_reads_only_stored_digests(
    spark, tmp_path, written_plans
):
    table = DeduplicatedTable(spark, str(tmp_path), partition_by=col("day"))
    table.append(days(spark, ("x", 1), ("x", 1), ("x", None)))
    table.append(days(spark, ("x", None), ("x", 0)))
    assert_rows(table.read(), [("x", 1), ("x", None), ("x", 0)])
    assert re.findall("ReadSchema: (.*)", written_plans[-1]) == [
        "struct<_row_digest:binary>"
    ]


def test_late_intraday_shard_does_not_overwrite_finalized_day(spark, tmp_path):
    def make_shards_df(*suffixes):
        return frame(
            spark,
            "session_shards",
            [session(table_suffix=suffix) for suffix in suffixes],
        )

    sessions = DailySessions(spark, str(tmp_path))
    sessions.apply_intraday(make_shards_df("intraday_20170101", "intraday_20170102"))
    sessions.apply_daily(make_shards_df("20170101"))
    sessions.apply_intraday(
        make_shards_df("intraday_20170101", "intraday_20170102", "intraday_20170102")
    )
    assert_rows(
        sessions.table.read(),
        collect_rows(
            make_shards_df("20170101", "intraday_20170102", "intraday_20170102")
        ),
    )


def test_session_upsert_is_independent_of_batching(spark, tmp_path):
    rows = make_edge_case_shards(300, seed=5)
    single_batch, multi_batch = (
        CurrentSessions(spark, str(tmp_path / name)) for name in ("at_once", "in_parts")
    )
    single_batch.upsert(frame(spark, "session_shards", rows), Load("all"))
    for part in (1, 0, 1):
        multi_batch.upsert(
            frame(spark, "session_shards", rows[part::2]), Load(f"part_{part}")
        )
    assert_rows(multi_batch.table.read(), collect_rows(single_batch.table.read()))
    null_key_rows = [
        row for row in rows if any(row[column] is None for column in SESSION_KEY)
    ]
    assert_rows(
        multi_batch.unkeyed.read(),
        collect_rows(frame(spark, "session_shards", null_key_rows)),
    )


def test_sessions_are_partially_deduplicated_before_shuffle(spark):
    plan = get_physical_plan(
        best_export(
            frame(spark, "session_shards", [session(table_suffix="20170101")] * 3)
        )
    )
    assert plan.index("Exchange") < plan.index("1, Partial")


def test_positive_label_is_preserved_across_out_of_order_loads(spark, tmp_path):
    labels = ReturnLabels(spark, str(tmp_path))
    loads = {
        2: [session(transactions=1)],
        3: [session(), session("2")],
        1: [session(new_visits=1)],
    }
    for load_number, rows in loads.items():
        labels.upsert(frame(spark, "web_sessions", rows), load_number)
    assert_rows(labels.table.read(), [("1", 3, 1, 1, 2), ("2", 1, 0, 3, None)])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (shards.shard_daily_refresh, shards_sql.SHARD_DAILY_REFRESH),
        (shards.session_upsert, shards_sql.SESSION_UPSERT),
        (features.return_labels_upsert, features_sql.RETURN_LABELS_UPSERT),
    ],
    ids=["daily refresh", "sessions", "labels"],
)
def test_interrupted_job_recovers_on_rerun(spark, odd_dir, tmp_path, job, statement):
    with stop_before_publishing(number=2):
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, statement)


def test_daily_refresh_rewrites_only_partitions_in_period(spark, odd_dir, tmp_path):
    shards.shard_daily_refresh(spark, odd_dir, str(tmp_path))
    table = DailySessions(spark, str(tmp_path)).table
    folders_before = set(table.manifest().folders)
    report = shards.shard_daily_refresh(
        spark, odd_dir, str(tmp_path), Period("20170802", "20170803")
    )
    assert_matches_sql(
        report,
        odd_dir,
        f"FROM ({shards_sql.SHARD_DAILY_REFRESH}) WHERE shard_day >= '20170802'",
    )
    assert sorted(
        folder[-8:] for folder in set(table.manifest().folders) - folders_before
    ) == ["20170802", "20170803"]


def test_incremental_upserts_match_full_load(spark, odd_dir, tmp_path):
    shards.upsert_shards(
        spark,
        odd_dir,
        str(tmp_path),
        Period("20170101", "intraday_20171231"),
        "this_year",
    )
    current_df = shards.upsert_shards(
        spark, odd_dir, str(tmp_path), Period("20160101", "20170115"), "overlapping"
    )
    assert_matches_sql(current_df, odd_dir, shards_sql.SESSION_UPSERT)


def test_label_upsert_for_later_period_is_idempotent(spark, tmp_path):
    data_dir = str(tmp_path / "tables")
    labels_dir = str(tmp_path / "labels")
    write_table(data_dir, "web_sessions", [session(date="20170101", new_visits=1)])
    features.return_labels_upsert(spark, data_dir, labels_dir)
    write_table(
        data_dir, "web_sessions", [session(date="20170905", transactions=1)], part=1
    )
    for _ in range(2):
        labels = features.upsert_labels(
            spark, data_dir, labels_dir, Period("20170901", "20170930"), load_number=4
        )
        assert_rows(labels, [("1", 2, 1, 1, 4)])
