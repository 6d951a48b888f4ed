"""Jobs that load files into a dataset using a declared schema. Each job returns a report of rejected input."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.delimited import LineFormat
from visitcast.sources.archives import read_archives, unpack_archives
from visitcast.sources.datasets import Dataset
from visitcast.sources.text import load_good_lines, load_whole_files, read_lines


def load_text_files(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    table: str,
    schema: str,
    delimiter: str = ",",
    mode: str = "create",
    quarantine: bool = False,
) -> DataFrame:
    """Load a directory of delimited text files using a schema of name:type pairs.

    A file with a malformed line is rejected entirely. With ``quarantine``, only the malformed lines are rejected.
    """
    loader = load_good_lines if quarantine else load_whole_files
    return loader(
        read_lines(spark, data_dir),
        LineFormat.declare(schema, delimiter),
        dataset,
        table,
        mode,
    ).set_aside


def load_zip_files(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    table: str,
    schema: str,
    members: str,
    delimiter: str = ",",
    mode: str = "create",
) -> DataFrame:
    """Load members matching a regex from a directory of zip files. Each is loaded or rejected in full."""
    dataset.check_writable(table, mode)
    unpacked = unpack_archives(
        read_archives(spark, data_dir), members, LineFormat.declare(schema, delimiter)
    )
    rejection_report = dataset.report(f"{table}_refused", unpacked.faults, mode)
    dataset.write(table, unpacked.rows, mode)
    return rejection_report
