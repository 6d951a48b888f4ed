"""Streaming ingestion of files into tables.

Each table commits its latest batch ID atomically with the data, so a batch replayed after a restart
is skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from visitcast.functions.columns import total
from visitcast.functions.sessions import TABLE_SUFFIX_COL
from visitcast.sources.archives import UnpackResult
from visitcast.sources.manifests import Load
from visitcast.sources.versioned import (
    DeduplicatedTable,
    IncrementalAggregateTable,
    VersionedTable,
)
from visitcast.streaming.runner import StreamRun

_NAME_KEY = ("birth_year", "gender", "name")
_NAME_TOTALS_SCHEMA = (
    "birth_year INT, gender STRING, name STRING, row_count BIGINT, births BIGINT"
)


def ingest_shards(shards_df: DataFrame, run: StreamRun) -> DataFrame:
    """Append incoming sessions to a deduplicated table and return that table.

    Duplicates can arrive arbitrarily far apart, so stateful deduplication would retain every row forever. They
    share a table suffix, however, so checking a batch against the digests of its affected shards finds them all.
    """
    table = DeduplicatedTable(
        shards_df.sparkSession,
        run.path("sessions"),
        partition_by=col(TABLE_SUFFIX_COL),
        schema=shards_df.schema,
    )
    run.process("sessions", shards_df, table.append)
    return table.read()


def update_name_totals(
    archives_df: DataFrame, unpack: Callable[[DataFrame], UnpackResult], run: StreamRun
) -> DataFrame:
    """Update and return the table of row counts and births by year, gender and name from incoming archives.

    Rejected members and unreadable archives are recorded in the job's ``faults`` table.
    """
    spark = archives_df.sparkSession
    totals_table = IncrementalAggregateTable(
        spark,
        run.path("name_totals"),
        _aggregate_name_totals,
        schema=StructType.fromDDL(_NAME_TOTALS_SCHEMA),
    )
    faults_table = VersionedTable(spark, run.path("faults"))

    def load_batch(batch_df: DataFrame, load: Load) -> None:
        unpacked = unpack(batch_df)
        faults_table.append(unpacked.faults, load)
        totals_table.append(
            unpacked.rows.selectExpr(*_NAME_KEY, "1L AS row_count", "count AS births"),
            load,
        )

    run.process("name_totals", archives_df.select("archive_id", "content"), load_batch)
    return totals_table.read()


def _aggregate_name_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_NAME_KEY).agg(
        F.sum("row_count").alias("row_count"), total("births").alias("births")
    )
