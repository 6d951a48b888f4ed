"""Tests for loading text files and zip archives. All malformed lines and corrupt archives here are synthetic."""

import re
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests import brute_force
from tests.support import (
    assert_rows,
    frame,
    collect_rows,
    settings,
    stop_before_publishing,
    write_table,
    make_zip,
)
from visitcast.functions.delimited import LineFormat
from visitcast.plans import names
from visitcast.plans.files import load_text_files, load_zip_files
from visitcast.plans.steps import StepFailed
from visitcast.plans.streams import stream_archive_load
from visitcast.sources.archives import unpack_archives
from visitcast.sources.datasets import AlreadyExistsError
from visitcast.sources.tables import read_table
from visitcast.sources.text import load_whole_files, read_lines
from visitcast.sources.unzip import ZipExtractor

NAME_SCHEMA = "name:string,gender:string,count:integer"


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.mark.parametrize("schema", ["", "a:money", "a b:string", "a,A"])
def test_line_format_rejects_invalid_schema(schema):
    with pytest.raises(ValueError):
        LineFormat.declare(schema)


def test_line_numbers_are_continuous_across_file_splits(spark, inbox):
    for file_name in ("a.txt", "b.txt"):
        (inbox / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_rows(read_lines(spark, str(inbox)))
    assert len(lines) == 4000
    assert all(int(text) == line_no for _, line_no, text in lines)


def test_file_with_malformed_line_is_rejected_and_reported(spark, dataset, inbox):
    (inbox / "good.txt").write_bytes(b"Ann,F,3\r\n\r\nBo,M,")
    (inbox / "bad.txt").write_bytes(b"Cy,M,1\nDi,F,x\nEd\n")
    (inbox / "latin.txt").write_bytes("Zoë,F,1".encode("latin-1"))
    rejected_df = load_text_files(spark, str(inbox), dataset, "names", NAME_SCHEMA)
    assert_rows(
        dataset.table("names").drop("file_path"), [("Ann", "F", 3), ("Bo", "M", None)]
    )
    assert_rows(
        rejected_df.drop("file_path"),
        [(2, "Di,F,x", "bad_count", 2), (1, "Zo�,F,1", "encoding", 1)],
    )


def test_quarantine_load_supports_custom_schema_and_delimiter(spark, dataset, inbox):
    (inbox / "items.txt").write_text(
        "a,b|1.5e1|true\nc|.5|false\nd|1,5|true\ne|1|yes\n"
    )
    schema = "item,price:float,sold:boolean"
    quarantined_df = load_text_files(
        spark, str(inbox), dataset, "items", schema, "|", quarantine=True
    )
    assert_rows(
        dataset.table("items").drop("file_path"),
        [(1, "a,b", 15.0, True), (2, "c", 0.5, False)],
    )
    assert_rows(
        quarantined_df.select("line_no", "line_fault"),
        [(3, "bad_price"), (4, "bad_sold")],
    )


@pytest.mark.parametrize("load", [names.load_csv, names.names_load_quarantine])
def test_loading_into_existing_table_requires_append_or_replace_mode(
    spark, dataset, odd_dir, load
):
    row_count = load(spark, odd_dir, dataset).count()
    with pytest.raises(AlreadyExistsError):
        load(spark, odd_dir, dataset)
    assert load(spark, odd_dir, dataset, "append").count() == 2 * row_count
    assert load(spark, odd_dir, dataset, "replace").count() == row_count


def test_loads_zip_files_from_directory(spark, dataset, inbox):
    (inbox / "a.zip").write_bytes(
        make_zip(
            [("good.csv", "Ann,F,3"), ("bad.csv", "Bo,M,1\n\nBo"), ("note.md", "x")]
        )
    )
    rejected_df = load_zip_files(
        spark, str(inbox), dataset, "names", NAME_SCHEMA, r".*\.csv"
    )
    assert_rows(
        dataset.table("names").select("member", "name", "count"),
        [("good.csv", "Ann", 3)],
    )
    assert_rows(
        rejected_df.select("member", "reason"), [("bad.csv", "bad line 3: 'Bo'")]
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_multi_block_member_loads_atomically(spark):
    text = "".join(f"Zoë{number},F,{number}\r\n" for number in range(500))
    content = make_zip([("a", text), ("a", text + "broken"), ("a", text)])
    archives = frame(spark, "name_archives", [{"archive_id": 1, "content": content}])
    unpacked = unpack_archives(archives, "a", names.NAME_FORMAT, block_bytes=3)
    expected = [
        (member_no, f"Zoë{number}", number)
        for member_no in (0, 2)
        for number in range(500)
    ]
    assert_rows(unpacked.rows.select("member_no", "name", "count"), expected)
    assert_rows(
        unpacked.faults.select("member_no", "reason"), [(1, "bad line 501: 'broken'")]
    )


def test_pickled_zip_extractor_runs_without_package_installed(tmp_path):
    extractor = ZipExtractor(
        re.compile("a"),
        re.compile("bad"),
        pa.schema([("status", pa.string())]),
        block_bytes=100,
    )
    batch = pa.RecordBatch.from_pylist(
        [{"archive_id": 1, "content": make_zip([("a", "bad")])}]
    )
    script = "import pickle, sys; task, batch = pickle.load(sys.stdin.buffer); print(next(task([batch]))[0][0])"
    command = [sys.executable, "-I", "-c", script]
    assert (
        subprocess.check_output(
            command, input=cloudpickle.dumps((extractor, batch)), cwd=tmp_path
        ).strip()
        == b"refused"
    )


def test_load_zip_member_matches_brute_force_for_every_member(spark, dataset, data_dir):
    files = list(brute_force.year_files(data_dir))
    expected = [
        (*member, len(rows), sum(count or 0 for _, _, count in rows))
        for *member, rows in files
    ]
    assert_rows(names.load_zip_member(spark, data_dir, dataset), expected)
    stored_df = dataset.table("names").select(
        "archive_id", "birth_year", "name", "gender", "count"
    )
    assert_rows(
        stored_df,
        [
            (archive_id, year, *row)
            for archive_id, _, year, _, rows in files
            for row in rows
        ],
    )


def test_stream_archive_load_matches_brute_force_totals(spark, data_dir):
    assert_rows(stream_archive_load(spark, data_dir), brute_force.name_totals(data_dir))


def test_names_job_ranks_loaded_rows_and_drops_temporary_dataset(spark, data_dir):
    rows = [
        row
        for _, _, year, _, loaded_rows in brute_force.year_files(data_dir)
        if year == 2010
        for row in loaded_rows
    ]

    def build_ranking(title, gender, direction):
        def sort_key(row):
            name, _, count = row
            return direction * (float("-inf") if count is None else count), name or ""

        top_rows = sorted((row for row in rows if row[1] == gender), key=sort_key)[:5]
        return [
            (title, rank, name, count)
            for rank, (name, _, count) in enumerate(top_rows, start=1)
        ]

    databases_before = spark.catalog.listDatabases()
    result_df = names.names_load_and_rank(spark, data_dir)
    assert_rows(
        result_df,
        build_ranking("most_common", "F", -1) + build_ranking("least_common", "M", 1),
    )
    assert spark.catalog.listDatabases() == databases_before


def test_names_job_reports_errors_and_cleans_up_after_failure(spark, odd_dir, tmp_path):
    archives = read_table(spark, odd_dir, "name_archives")
    errors_path = str(tmp_path / "faults")
    names.rank_archived_names(archives, errors_path)
    files = brute_force.year_files(odd_dir)
    expected = [
        (archive_id, status)
        for archive_id, _, year, status, _ in files
        if status != "loaded" and year in (2010, None)
    ]
    assert_rows(
        spark.read.parquet(errors_path).select("archive_id", "status"), expected
    )

    databases_before = spark.catalog.listDatabases()
    with pytest.raises(StepFailed, match="unpack and validate"):
        names.rank_archived_names(archives, errors_path)
    assert spark.catalog.listDatabases() == databases_before


def test_zero_byte_archive_is_reported_and_append_preserves_report(
    spark, dataset, tmp_path
):
    files_by_folder = {
        "first +%": {"em pty.zip": b"", "göod.zip": make_zip([("a.txt", "Al,M,5")])}
    }
    files_by_folder["second"] = {"later.zip": make_zip([("a.txt", "Bo,M,6")])}
    for folder, files in files_by_folder.items():
        (tmp_path / folder).mkdir()
        for file_name, content in files.items():
            (tmp_path / folder / file_name).write_bytes(content)
        report = load_zip_files(
            spark,
            str(tmp_path / folder),
            dataset,
            "born",
            NAME_SCHEMA,
            "a.txt",
            mode="append",
        )
        assert_rows(
            report.select("archive_id", "status"),
            [(f"file:{tmp_path}/first +%/em pty.zip", "unreadable")],
        )
    assert_rows(dataset.table("born").select("name"), [("Al",), ("Bo",)])


def test_append_keeps_prior_rejections_without_duplicates_and_loads_corrected_file(
    spark, dataset
):
    def append_lines(*lines):
        return load_whole_files(
            frame(spark, "name_lines", lines),
            names.NAME_FORMAT,
            dataset,
            "born",
            "append",
        )

    append_lines(("a.txt", 1, "broken"), ("b.txt", 1, "Bo,M,6"))
    second_batch = ("a.txt", 1, "Al,M,5"), ("c.txt", 1, "broken")
    with stop_before_publishing(number=2):
        append_lines(*second_batch)
    loaded_df, report = append_lines(*second_batch)
    assert_rows(loaded_df.select("name"), [("Al",), ("Bo",)])
    assert_rows(report.select("file_path"), [("a.txt",), ("c.txt",)])


def test_names_catalog_job_builds_expected_yearly_tables(spark, dataset, tmp_path):
    files = {
        "a/yob2010.txt": ["Eve,F,9", "Ann,F,9", "Zoe,F,", "Al,M,5", "Bo,M,"],
        "b/yob2010.txt": ["Ann,F,2", "Flo,f,99"],
        "c/yob2010.txt": ["Ida,F,50", "name,gender,count"],
        "a/yob2011.txt": ["Ida;F;50"],
        "a/yob2012.txt": [""],
        "a/yob2013.txt.bak": ["Ida,F,50"],
    }
    write_table(
        tmp_path,
        "name_lines",
        [(path, *line) for path, lines in files.items() for line in enumerate(lines)],
    )
    table_metadata = "For one test", "name:string,gender:string,count:bigint"
    assert sorted(
        collect_rows(names.names_catalog_job(spark, str(tmp_path), dataset.name))
    ) == [
        ("names2010", *table_metadata, 7, 1, "Ann", 9, "Bo", None),
        ("names2011", *table_metadata, 0, 1, None, None, None, None),
        ("names2012", *table_metadata, 0, 0, None, None, None, None),
    ]
    assert_rows(
        dataset.table("refused_files").select("line_text"),
        [("name,gender,count",), ("Ida;F;50",)],
    )
