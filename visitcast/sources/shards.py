"""Sharded tables: tables that share a name prefix and are read as a single DataFrame.

The rest of each shard's name becomes the string column ``table_suffix``. Shards are pruned by name,
so those outside the requested period are neither listed nor opened.
"""

from collections.abc import Container
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from visitcast.functions.periods import PeriodUnion, Period
from visitcast.functions.sessions import TABLE_SUFFIX_COL
from visitcast.sources.datasets import Dataset, validate_name
from visitcast.sources.filesystem import Folder, read_folders, write_partitioned
from visitcast.sources.tables import SCHEMAS, read_table


def write_shards(df: DataFrame, folder: str, base_name: str) -> str:
    """Write one partition per ``table_suffix`` into a new ``folder``, and return their common path prefix."""
    write_partitioned(
        df.withColumnRenamed(TABLE_SUFFIX_COL, validate_name(base_name)),
        base_name,
        folder,
    )
    return f"{folder}/{base_name}="


def read_shards(
    spark: SparkSession,
    prefix: str,
    period: Container[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the Parquet folders whose path starts with ``prefix``, such as ``/exports/sessions_``.

    If ``schema`` is omitted, infer it from the last shard, or raise ``FileNotFoundError`` if no shard matches.
    """
    parent_path, _, name_prefix = prefix.rpartition("/")
    parent = Folder(spark, parent_path)
    is_partitioned = name_prefix.endswith("=")
    suffixes = [
        name.removeprefix(name_prefix)
        for name in parent.names()
        if name.startswith(name_prefix)
    ]
    if period:
        suffixes = [
            suffix
            for suffix in suffixes
            if (unquote(suffix) if is_partitioned else suffix) in period
        ]
    folders = [prefix + suffix for suffix in suffixes]
    if schema is None:
        if not folders:
            raise FileNotFoundError(f"No shard matches {prefix}*.")
        schema = spark.read.parquet(folders[-1]).schema
    data_schema = StructType(
        [field for field in schema if field.name != TABLE_SUFFIX_COL]
    )

    if is_partitioned:
        # Declare the partition column as a string, or Spark would infer 20170101 as an integer.
        partition_field = StructField(name_prefix.removesuffix("="), StringType())
        reader = spark.read.schema(StructType([*data_schema, partition_field])).option(
            "basePath", parent_path
        )
        suffix = coalesce(partition_field.name, lit(""))
    else:
        reader = spark.read.schema(data_schema)
        relative_path = substr("_metadata.file_path", lit(len(parent.uri) + 2))
        name = url_decode(
            replace(substring_index(relative_path, "/", 1), lit("+"), lit("%2B"))
        )
        suffix = substr(name, lit(len(name_prefix) + 1))
    return read_folders(spark, reader, folders).select(
        suffix.alias(TABLE_SUFFIX_COL), *data_schema.names
    )


def read_shard_tables(
    dataset: Dataset, prefix: str, period: Container[str] | None = None
) -> DataFrame:
    """Union the dataset's tables whose names start with ``prefix``, filling missing columns with nulls."""
    suffixes = [
        name.removeprefix(prefix)
        for name in dataset.table_names()
        if name.startswith(prefix)
    ]
    shard_dfs = [
        dataset.table(prefix + suffix).select(lit(suffix).alias(TABLE_SUFFIX_COL), "*")
        for suffix in suffixes
        if period is None or suffix in period
    ]
    if not shard_dfs:
        raise FileNotFoundError(f"No table matches {dataset.name}.{prefix}*.")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), shard_dfs
    )


def read_session_shards(
    spark: SparkSession, data_dir: str, prefix: str | None, *periods: Period
) -> DataFrame:
    """Read sessions covering at least ``periods``. With a ``prefix``, shards outside the periods are pruned.

    A ``prefix`` with a slash, such as ``/exports/sessions_``, selects folders. One like ``export.sessions_`` selects
    tables of a dataset in the catalog, falling back to ``data_dir``. Without a prefix, ``session_shards`` is read.
    """
    if prefix is None:
        return read_table(spark, data_dir, "session_shards")
    if "/" in prefix:
        return read_shards(
            spark,
            prefix,
            PeriodUnion(*periods),
            StructType.fromDDL(SCHEMAS["session_shards"]),
        )
    dataset, _, table_prefix = prefix.rpartition(".")
    return read_shard_tables(
        Dataset.open(spark, dataset, data_dir), table_prefix, PeriodUnion(*periods)
    )
