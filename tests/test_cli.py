"""Tests for the job CLI and Spark session configuration."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_matches_sql, settings
from visitcast.cli import build_parser, discover_jobs, main
from visitcast.ml.store import ModelStore
from visitcast.plans.streams_sql import STREAM_HOURLY_CONVERSIONS
from visitcast.workspace import make_unique_path, session_settings, get_shared_folder


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert "purchase_model_job" in parser.format_help()
    for name in discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_readme_lists_every_main_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    main_jobs = {
        name
        for name, job in discover_jobs().items()
        if not job.__module__.endswith(("explore", "experiments"))
    }
    assert (
        set(
            re.findall(r"^\| `(\w+)`", readme.partition("## The jobs")[2], re.MULTILINE)
        )
        == main_jobs
    )


def test_options_are_passed_to_job(spark, odd_dir, tmp_path, capsys):
    assert (
        main(
            [
                "purchase_train",
                odd_dir,
                "--store",
                str(tmp_path),
                "--train",
                "20170115:20170115",
            ]
        )
        == 0
    )
    assert "(intercept)" in capsys.readouterr().out
    train_count_df = (
        ModelStore(spark, str(tmp_path))
        .load("purchase")
        .weights()
        .select("train_rows")
        .distinct()
    )
    query = "SELECT count(*) AS train_rows FROM session_shards WHERE table_suffix = '20170115'"
    assert_matches_sql(train_count_df, odd_dir, query)


def test_output_option_writes_result(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "stream_hourly_conversions",
                odd_dir,
                "--run",
                str(tmp_path / "job"),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), odd_dir, STREAM_HOURLY_CONVERSIONS)


def test_fails_fast_when_output_folder_exists(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "purchase_train",
                odd_dir,
                "--store",
                str(tmp_path / "models"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert list(tmp_path.iterdir()) == []


def test_failed_job_logs_step_and_exits_with_1(spark, empty_dir, tmp_path, caplog):
    assert (
        main(
            [
                "purchase_model_job",
                empty_dir,
                "--dataset",
                "from_the_shell",
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "train and store the purchase model" in caplog.text
    assert spark.catalog.getDatabase("from_the_shell").description


def test_intermediate_data_uses_configured_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(
        spark
    )
    assert make_unique_path(spark, "work").startswith(
        f"{shared_folder.rstrip('/')}/work_"
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_preserve_user_config_and_revert_on_exit(spark):
    user_key = "spark.sql.files.maxPartitionNum"
    unset_key = "spark.sql.files.minPartitionNum"
    with settings(spark, {user_key: "7"}):
        with session_settings(spark, {user_key: "1", unset_key: "1"}):
            assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("7", "1")
        assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == (
            "7",
            None,
        )
