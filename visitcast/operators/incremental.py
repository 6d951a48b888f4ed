"""Incrementally loaded tables.

Each load is atomic and idempotent, so it is safe to retry, including after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from visitcast.functions import sessions as S
from visitcast.functions.columns import indicator
from visitcast.functions.sessions import SESSION_KEY, TABLE_SUFFIX_COL, VISITOR_COL
from visitcast.operators.features import RETURN_LABEL
from visitcast.operators.joins import SideTable
from visitcast.sources.manifests import Load
from visitcast.sources.versioned import IncrementalAggregateTable, VersionedTable


class DailySessions:
    """Sessions partitioned by shard date. A day's final shard overwrites its provisional intraday rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by=S.shard_day())

    def apply_intraday(self, shards: DataFrame) -> None:
        """Overwrite partitions with the intraday rows in ``shards``, skipping days that are already final."""
        intraday_df = shards.filter(S.is_intraday())
        if self.table.exists():
            shard_day = S.shard_day().alias("shard_day")
            existing_df = self.table.read_partitions_of(intraday_df)
            final_days = SideTable.of(
                existing_df.filter(~S.is_intraday()).select(shard_day).distinct()
            )
            intraday_df = final_days.join_to(
                intraday_df.select("*", shard_day), ["shard_day"], "left_anti"
            ).drop("shard_day")
        self.table.replace_partitions(intraday_df)

    def apply_daily(self, shards: DataFrame) -> None:
        """Overwrite partitions with the daily rows in ``shards``. Other partitions are neither read nor written."""
        self.table.replace_partitions(shards.filter(~S.is_intraday()))


class CurrentSessions:
    """Sessions deduplicated by visitor, visit and date, keeping the latest and most complete export of each.

    The date is part of the key, so an upsert rewrites only the affected date partitions. Rows with a null
    key column cannot be matched and are appended to ``unkeyed``.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_date = when(
            isnotnull(S.session_day()), col("session_date")
        ).otherwise("undated")
        self.table = VersionedTable(
            spark, f"{path}/current", partition_by=partition_date
        )
        self.unkeyed = VersionedTable(spark, f"{path}/unkeyed")

    def upsert(self, shards: DataFrame, load: Load) -> None:
        """Insert new keys and replace existing rows when the incoming row takes precedence."""
        has_key = expr(" AND ".join(f"{column} IS NOT NULL" for column in SESSION_KEY))
        self.unkeyed.append(shards.filter(~has_key), load)
        self.table.merge(shards.filter(has_key), best_export, load)


def best_export(shards: DataFrame) -> DataFrame:
    """Deduplicate sessions, preferring daily shards, then the latest shard, then the largest totals.

    Each task deduplicates locally first, so at most one row per session and task is shuffled.
    """
    precedence_window = Window.partitionBy(*SESSION_KEY).orderBy(
        S.is_intraday(),
        desc(TABLE_SUFFIX_COL),
        *(
            desc_nulls_last(f"totals.{name}")
            for name in ("pageviews", "time_on_site", "transactions")
        ),
        # Break remaining ties on row content, so the result does not depend on load order.
        *shards.drop(*SESSION_KEY, TABLE_SUFFIX_COL).columns,
    )
    return (
        shards.withColumn("_place", row_number().over(precedence_window))
        .filter("_place = 1")
        .drop("_place")
    )


class ReturnLabels:
    """Return-buyer labels per identified visitor, merged from numbered loads without rereading earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = IncrementalAggregateTable(spark, path, _aggregate_labels)

    def upsert(self, sessions: DataFrame, load_number: int) -> None:
        """Insert new visitors and update existing ones. Loads may arrive in any order."""
        updates_df = sessions.filter(S.has_visitor()).select(
            VISITOR_COL,
            expr("1L AS sessions"),
            indicator(S.is_return_purchase()).alias(RETURN_LABEL),
            lit(load_number).alias("first_load"),
            when(S.is_return_purchase(), load_number).alias("buyer_load"),
        )
        self.table.append(updates_df, Load(f"load_{load_number}"))


def _aggregate_labels(rows: DataFrame) -> DataFrame:
    return rows.groupBy(VISITOR_COL).agg(
        F.sum("sessions").alias("sessions"),
        F.max(RETURN_LABEL).alias(RETURN_LABEL),
        F.min("first_load").alias("first_load"),
        F.min("buyer_load").alias("buyer_load"),
    )
