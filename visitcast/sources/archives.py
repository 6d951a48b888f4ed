"""Load delimited text from zip archives."""

import re
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.functions.delimited import LineFormat
from visitcast.sources.text import drop_empty_lines
from visitcast.sources.unzip import LOADED, ZipExtractor
from visitcast.workspace import checkpoint_dataframe, create_small_dataframe

MEMBER_KEY = ("archive_id", "member_no")
BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = "member_no INT, member STRING, status STRING, reason STRING, block_no INT, text STRING"


class UnpackResult(NamedTuple):
    """Parsed rows and load report for a set of archives. ``member_no`` distinguishes members with duplicate names.

    ``rows`` contains the parsed lines of valid members. ``report`` contains a status for each selected member,
    'loaded' or 'refused', and one 'unreadable' row for each archive that is not a complete zip file.
    """

    rows: DataFrame
    report: DataFrame

    @property
    def faults(self) -> DataFrame:
        """The rejected members and unreadable archives, with their failure reasons."""
        return self.report.where(col("status") != LOADED)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read zip files as ``(archive_id, content)`` rows, using the file path as the ID.

    Spark's scan skips zero-byte files, so they are added back from the file listing to be reported.
    """
    files_df = spark.read.format("binaryFile").load(path)
    paths_df = create_small_dataframe(
        spark,
        [(unquote(uri).replace(":///", ":/", 1),) for uri in files_df.inputFiles()],
        "path STRING",
    )
    empty_files_df = paths_df.join(
        files_df.select("path"), "path", "left_anti"
    ).withColumn("content", lit(b""))
    return (
        files_df.select("path", "content")
        .union(empty_files_df)
        .toDF("archive_id", "content")
    )


def unpack_archives(
    archives_df: DataFrame,
    member_pattern: str,
    line_format: LineFormat,
    tags: Mapping[str, Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> UnpackResult:
    """Extract members whose name fully matches ``member_pattern``, loading or rejecting each as a whole.

    Zip files are not splittable, so one task decompresses each archive. The text is emitted in blocks, which are
    rebalanced across the cluster before line splitting and parsing to limit skew from very large archives.
    ``tags`` defines extra columns for the rows and the report, derived from the ``member`` column.
    """
    tags = dict(tags or {})
    schema = StructType(
        [archives_df.schema["archive_id"], *StructType.fromDDL(_BLOCK_SCHEMA)]
    )
    invalid_line_regex = re.compile(
        rf"^(?!(?:{line_format.pattern})?\r?$).*", re.MULTILINE
    )
    extractor = ZipExtractor(
        re.compile(member_pattern),
        invalid_line_regex,
        to_arrow_schema(schema),
        block_bytes,
    )
    extracted_df = archives_df.select("archive_id", "content").mapInArrow(
        extractor, schema
    )
    blocks_df = checkpoint_dataframe(
        extracted_df.hint("rebalance", *MEMBER_KEY, "block_no").withColumns(tags)
    )
    metadata_cols = [*MEMBER_KEY, "member", *tags]

    lines_df = blocks_df.select(
        *metadata_cols, explode(split("text", "\n")).alias("line_text")
    )
    parsed_df = drop_empty_lines(lines_df).select(
        *metadata_cols, *line_format.values(col("line"))
    )
    return UnpackResult(
        parsed_df,
        blocks_df.where(isnotnull("status")).select(*metadata_cols, "status", "reason"),
    )
