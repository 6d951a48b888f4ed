"""Helpers for building small test tables and comparing results."""

import io
import itertools
import math
import zipfile
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.sources.filesystem import Folder
from visitcast.sources.tables import SCHEMAS

_PARENT_STRUCT_BY_FIELD = {
    **dict.fromkeys(
        ("new_visits", "bounces", "time_on_site", "pageviews", "transactions"), "totals"
    ),
    "transaction_revenue": "totals",
    **dict.fromkeys(
        ("operating_system", "is_mobile", "device_category", "browser"), "device"
    ),
    **dict.fromkeys(("country", "city"), "geo_network"),
    **dict.fromkeys(("source", "medium", "campaign"), "traffic_source"),
}


def session(visitor="1", visit=1, date="20170101", actions=("0",), **fields):
    """Build a nested session record from flat field names. Unspecified fields without a default are null."""
    row = {"full_visitor_id": visitor, "visit_id": visit, "session_date": date}
    if actions is not None:
        row["hits"] = [
            {
                "hit_number": 9 - index,
                "time_ms": index,
                "ecommerce_action": {"action_type": action},
            }
            for index, action in enumerate(actions)
        ]
    for name, value in fields.items():
        (
            row.setdefault(_PARENT_STRUCT_BY_FIELD[name], {})
            if name in _PARENT_STRUCT_BY_FIELD
            else row
        )[name] = value
    return row


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a zip archive built from ``(name, content)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples using the named table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_table(data_dir, table_name, rows, part=0):
    """Write one Parquet part file to a table in ``data_dir``."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path / f"part-{part}.parquet")


def write_day_tables(data_dir, output_dir, damaged=()):
    """Write each session shard in ``data_dir`` to its own directory and return their common path prefix."""
    shards = run_sql(data_dir, "FROM session_shards")
    for suffix in {*shards["table_suffix"].to_pylist(), *damaged}:
        file = Path(output_dir) / f"sessions_{suffix}" / "part.parquet"
        file.parent.mkdir(parents=True)
        if suffix in damaged:
            # Simulate a corrupt Parquet file.
            file.write_text("corrupt")
        else:
            pq.write_table(
                shards.filter(pc.field("table_suffix") == suffix).drop_columns(
                    "table_suffix"
                ),
                file,
            )
    return f"{output_dir}/sessions_"


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result, expected):
    """Assert that a result has the expected rows in any order. Floats use a relative tolerance of 1e-9."""
    actual = result if isinstance(result, list) else collect_rows(result)
    assert len(actual) == len(expected)
    float_indices = {
        index
        for row in actual
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values, [
            math.inf if row[index] is None else round(row[index], 7)
            for index in sorted(float_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same columns, types and rows as the result of a SQL query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(number=1):
    """Inject a failure between writing and publishing the n-th table change, and expect the block to raise."""
    original_publish = Folder.publish_text
    call_counter = itertools.count(1)

    def publish_or_fail(folder, name, text):
        if next(call_counter) == number:
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
