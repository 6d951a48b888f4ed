"""Load delimited text files into typed tables.

The loaders take ``(file_path, line_no, line_text)`` rows, as produced by ``read_lines``.
A file's lines may span any number of partitions; no step requires them in a single partition.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from visitcast.functions.delimited import LineFormat
from visitcast.operators.joins import skewed_join
from visitcast.sources.datasets import Dataset
from visitcast.workspace import checkpoint_dataframe


class LoadResult(NamedTuple):
    """The output of a load: parsed rows, and the rejected files or quarantined lines."""

    rows: DataFrame
    set_aside: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines. Large files are split, and line numbers are computed per input split."""
    split_keys = ["file_path", "split_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, (running_count - col("count")).alias("lines_before"))
    )
    split_line_no = row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    line_no = (col("lines_before") + split_line_no).alias("line_no")
    return lines.join(offsets_df, split_keys).select("file_path", line_no, "line_text")


def load_whole_files(
    lines: DataFrame,
    line_format: LineFormat,
    dataset: Dataset,
    table: str,
    mode: str = "create",
) -> LoadResult:
    """Load files into a table, rejecting any file that contains an invalid line.

    ``<table>_refused`` lists the rejected files from all loads that make up the table.
    """
    dataset.check_writable(table, mode)
    parsed_df, rejected_df = parse_valid_files(lines, line_format)
    report_df = dataset.report(f"{table}_refused", rejected_df, mode)
    return LoadResult(dataset.write(table, parsed_df, mode), report_df)


def parse_valid_files(lines: DataFrame, line_format: LineFormat) -> LoadResult:
    """Parse fully valid files, and report the first invalid line and invalid line count of each rejected file."""
    rejected_df = checkpoint_dataframe(
        _validate_lines(lines, line_format)
        .filter("line_fault IS NOT NULL")
        .groupBy("file_path")
        .agg(
            F.min(struct("line_no", "line_text", "line_fault")).alias("first"),
            count("*").alias("bad_lines"),
        )
        .select("file_path", "first.*", "bad_lines")
    )
    valid_df = skewed_join(
        drop_empty_lines(lines),
        rejected_df.select("file_path"),
        "file_path",
        "left_anti",
    )
    return LoadResult(
        valid_df.select("file_path", *line_format.values(col("line"))), rejected_df
    )


def load_good_lines(
    lines: DataFrame,
    line_format: LineFormat,
    dataset: Dataset,
    table: str,
    mode: str = "create",
) -> LoadResult:
    """Load valid lines, and write invalid ones to ``<table>_quarantine`` with their source location and error."""
    quarantine_table = f"{table}_quarantine"
    location_cols = ["file_path", "line_no"]
    is_valid = isnull("line_fault")
    parsed_df = _validate_lines(lines, line_format).select(
        *location_cols,
        *line_format.values(when(is_valid, col("line"))),
        when(~is_valid, col("line_text")).alias("line_text"),
        "line_fault",
    )
    columns = {
        table: [*location_cols, *line_format.names],
        quarantine_table: [*location_cols, "line_text", "line_fault"],
    }
    return LoadResult(
        *dataset.write_split(
            parsed_df, when(is_valid, table).otherwise(quarantine_table), columns, mode
        )
    )


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``line`` column with one trailing CR stripped, to normalize LF and CRLF endings."""
    line = expr(
        r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )
    return lines.filter(~col("line_text").isin("", "\r")).withColumn("line", line)


def _validate_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return non-empty lines with ``line_fault`` added and ``line_text`` sanitized to valid UTF-8 for storage."""
    validation_cols = {
        "line_fault": line_format.fault(col("line")),
        "line_text": make_valid_utf8("line_text"),
    }
    return drop_empty_lines(lines).withColumns(validation_cols)
