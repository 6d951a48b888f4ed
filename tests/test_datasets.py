"""Tests for datasets, table writes, and sharded tables."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    arrow_table,
    assert_rows,
    frame,
    collect_rows,
    session,
    settings,
    stop_before_publishing,
)
from visitcast.functions.periods import Period
from visitcast.plans import catalog, names
from visitcast.sources import datasets
from visitcast.sources.datasets import AlreadyExistsError, Dataset, temporary_dataset
from visitcast.sources.shards import read_shard_tables, read_shards, write_shards

JANUARY = Period("20170101", "20170131")


def test_drop_removes_data_and_preserves_other_datasets(spark, dataset, tmp_path):
    other = Dataset.create(
        spark, f"{dataset.name}_other", "It's \\ kept", str(tmp_path)
    )
    for target in (dataset, other):
        target.write("numbers", spark.range(3))
    dataset.drop()
    assert not dataset.exists()
    assert [folder.name for folder in tmp_path.iterdir()] == [f"{other.name}.db"]
    assert (other.description(), other.table("numbers").count()) == ("It's \\ kept", 3)


def test_cannot_drop_dataset_created_by_another_run(spark, dataset, tmp_path):
    (tmp_path / "earlier.db").mkdir()
    from_existing_folder = Dataset.create(
        spark, "earlier", warehouse=str(tmp_path), exist_ok=True
    )
    reopened = Dataset.create(spark, dataset.name, exist_ok=True)
    for handle in (Dataset.open(spark, dataset.name), reopened, from_existing_folder):
        with pytest.raises(PermissionError):
            handle.drop()


def test_temporary_dataset_is_dropped_on_failure(spark):
    with pytest.raises(KeyError), temporary_dataset(spark, "doomed", "") as dataset:
        raise KeyError
    assert not dataset.exists()


@pytest.mark.parametrize("name", ["", "a b", "../up", "a;drop", "_hidden"])
def test_rejects_invalid_dataset_names(spark, name):
    with pytest.raises(ValueError, match="no valid name"):
        Dataset.create(spark, name)


def test_write_modes(spark, dataset):
    dataset.write("numbers", spark.range(3))
    with pytest.raises(AlreadyExistsError):
        dataset.write("numbers", spark.range(9))
    with pytest.raises(ValueError, match="columns"):
        dataset.write("numbers", spark.range(9).toDF("other"), "append")
    assert dataset.write("numbers", spark.range(2), "append").count() == 5
    assert dataset.write("numbers", spark.range(1), "replace").count() == 1
    assert dataset.write(
        "numbers", spark.range(1).toDF("other"), "replace"
    ).columns == ["other"]


def test_later_run_recovers_tables_without_persistent_catalog(spark, dataset, tmp_path):
    dataset.write("numbers", spark.range(9))
    dataset.write("numbers", spark.range(3), "replace")
    dataset.write("numbers", spark.range(2), "append")
    unregistered_name = f"{dataset.name}_copy"
    shutil.copytree(
        tmp_path / f"{dataset.name}.db", tmp_path / f"{unregistered_name}.db"
    )
    with pytest.raises(AlreadyExistsError):
        Dataset.create(spark, unregistered_name, warehouse=str(tmp_path))
    reopened = Dataset.create(
        spark, unregistered_name, "Another description", str(tmp_path), exist_ok=True
    )
    assert (reopened.description(), reopened.table("numbers").count()) == (
        "For one test",
        5,
    )


def test_later_run_describes_and_ranks_table_by_qualified_name(
    spark, dataset, tmp_path
):
    births_df = spark.sql(
        "VALUES ('Al', 'M', 9L), ('Bo', 'M', 5L), ('Cy', 'F', 7L) AS born(name, gender, count)"
    )
    dataset.write("born", births_df)
    table_name = f"{dataset.name}_copy.born"
    shutil.copytree(
        tmp_path / f"{dataset.name}.db", tmp_path / f"{dataset.name}_copy.db"
    )
    description_df = catalog.describe_table(spark, str(tmp_path), table_name).select(
        "column_path", "row_count"
    )
    assert collect_rows(description_df) == [("name", 3), ("gender", 3), ("count", 3)]
    assert collect_rows(
        names.names_least_common(spark, str(tmp_path), table=table_name)
    ) == [("Bo", 5), ("Al", 9)]
    with pytest.raises(LookupError, match="no dataset"):
        names.names_most_common(spark, str(tmp_path), table="never_made.born")


def test_create_job_accepts_name_and_description(spark, odd_dir, tmp_path):
    for description in ("First", "Second"):
        status_df = catalog.create_names_dataset(
            spark, odd_dir, "chosen", description, str(tmp_path), exist_ok=True
        )
        assert collect_rows(status_df) == [(True, "First", 1, 500)]


def test_appends_are_atomic_and_trigger_compaction(spark, dataset, monkeypatch):
    monkeypatch.setattr(datasets, "MAX_FOLDERS", 3)
    dataset.write("numbers", spark.range(3))
    with stop_before_publishing():
        dataset.write("numbers", spark.range(99), "append")
    spark.catalog.refreshTable(f"{dataset.name}.numbers")
    assert dataset.table("numbers").count() == 3
    for folder_count, row_count in [(2, 4), (1, 5), (2, 6)]:
        df = dataset.write("numbers", spark.range(1), "append")
        assert (
            len({file.rpartition("/")[0] for file in df.inputFiles()}),
            df.count(),
        ) == (folder_count, row_count)


def test_opens_dataset_by_catalog_qualified_name(spark, dataset):
    dataset.write("numbers", spark.range(3))
    assert (
        Dataset.open(spark, f"spark_catalog.{dataset.name}").table("numbers").count()
        == 3
    )


def test_replace_never_deletes_managed_table_files(spark, dataset):
    spark.range(3).write.saveAsTable(f"{dataset.name}.numbers")
    with pytest.raises(ValueError, match="would remove its files"):
        dataset.write("numbers", spark.range(1).toDF("other"), "replace")
    assert dataset.table("numbers").count() == 3


def test_failed_replace_preserves_table(spark, dataset):
    dataset.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="midway"):
        dataset.write(
            "numbers",
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('midway')) AS id"),
            "replace",
        )
    assert dataset.table("numbers").count() == 3


def test_write_split_creates_all_tables_including_empty_ones(spark, dataset):
    df = spark.range(4).selectExpr("id", "-id AS negated")
    columns_by_table = {"low": ["id"], "high": ["id", "negated"], "unused": ["id"]}
    dataset.write_split(df, expr("IF(id < 3, 'low', 'high')"), columns_by_table)
    assert [
        sorted(collect_rows(dataset.table(table))) for table in columns_by_table
    ] == [[(0,), (1,), (2,)], [(3, -3)], []]


def test_shard_round_trip_preserves_rows_and_string_suffixes(spark, tmp_path):
    suffixes = ["20170101", "007", "intraday_20170101", "a b/c%41+", ""]
    shards_df = frame(
        spark,
        "session_shards",
        [session(table_suffix=suffix, pageviews=3) for suffix in suffixes * 2],
    )
    prefix = write_shards(shards_df, str(tmp_path / "export"), "sessions")
    spark.range(1).write.parquet(str(tmp_path / "export" / "orders=20170101"))
    assert_rows(read_shards(spark, prefix), collect_rows(shards_df))
    assert (
        read_shards(spark, prefix, Period("1999", "2000"), shards_df.schema).count()
        == 0
    )


def test_only_large_shards_are_split_across_write_tasks(spark, tmp_path):
    suffix_expr = "IF(id % 3 = 0, 'large', string(id % 20)) AS table_suffix"
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        suffix_expr, "md5(string(id)) AS filling"
    )
    # Shards that share a shuffle partition are split together, so use enough partitions to isolate each shard.
    partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k",
        "spark.sql.shuffle.partitions": "1000",
    }
    with settings(spark, partition_conf):
        write_shards(skewed_df, str(tmp_path / "export"), "sessions")
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("export/*/*.parquet")
    )
    assert file_counts.pop("sessions=large") > 2
    assert set(file_counts.values()) == {1}


@pytest.mark.parametrize("stem", ["sessions_", "sessions="])
def test_prunes_shards_outside_period(spark, tmp_path, stem):
    export_dir = tmp_path / "an export+1"
    for suffix in ("20161231", "20170101", "20170131", "20170201", "intraday_20170115"):
        file = export_dir / f"{stem}{suffix}" / "part.parquet"
        file.parent.mkdir(parents=True)
        if suffix in JANUARY:
            pq.write_table(arrow_table("web_sessions", [session()]), file)
        else:
            # Simulate a corrupt Parquet file so that opening this shard would fail.
            file.write_text("corrupt")
    january_df = read_shards(spark, f"{export_dir}/{stem}", JANUARY)
    assert_rows(
        january_df.select("table_suffix", "visit_id"),
        [("20170101", 1), ("20170131", 1)],
    )


def test_unions_catalog_tables_by_prefix(spark, dataset):
    dataset.write("visits_20170101", spark.range(1))
    dataset.write("visits_20170102", spark.range(1).withColumn("added", lit("x")))
    dataset.write("visits_20170201", spark.range(1))
    dataset.write("orders_20170101", spark.range(1))
    assert_rows(
        read_shard_tables(dataset, "visits_", JANUARY),
        [("20170101", 0, None), ("20170102", 0, "x")],
    )
    with pytest.raises(FileNotFoundError):
        read_shard_tables(dataset, "missing_")
