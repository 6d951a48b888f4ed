"""Jobs that read daily shards as one table and load them incrementally into session tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from visitcast.functions import sessions as S
from visitcast.functions.periods import Period
from visitcast.functions.sessions import (
    INTRADAY_PREFIX,
    SESSION_KEY,
    TABLE_SUFFIX_COL,
    VISITOR_COL,
)
from visitcast.operators.incremental import CurrentSessions, DailySessions
from visitcast.sources.manifests import Load
from visitcast.sources.shards import read_shards, write_shards
from visitcast.sources.tables import read_table
from visitcast.workspace import make_unique_path

NEWEST_SHARDS = Period("20170701", "20170801")
LAST_BACKFILLED_SHARD = "20170131"

_SESSION_SUMMARY_COLUMNS = (
    *SESSION_KEY,
    TABLE_SUFFIX_COL,
    "totals.pageviews",
    "totals.time_on_site",
    "totals.transactions",
)


def scan_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions as shards, read them all back by prefix, and return per-shard counts.

    ``other_day_rows`` counts the sessions whose date differs from their shard's date.
    """
    aggregations = {
        "sessions": count("*"),
        "purchases": count_if(S.is_purchase()),
        "hits": F.sum(S.hit_count()),
        "other_day_rows": count_if(~S.shard_day().eqNullSafe(col("session_date"))),
    }
    visitor_counts = (
        _round_trip_shards(spark, data_dir)
        .groupBy(TABLE_SUFFIX_COL, VISITOR_COL)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    shard_counts = visitor_counts.groupBy(TABLE_SUFFIX_COL).agg(
        count(VISITOR_COL).alias("visitors"),
        *(F.sum(name).alias(name) for name in aggregations)
    )
    return shard_counts.select(
        TABLE_SUFFIX_COL, "sessions", "visitors", "purchases", "hits", "other_day_rows"
    )


def scan_suffix_range(
    spark: SparkSession, data_dir: str, period: Period = NEWEST_SHARDS
) -> DataFrame:
    """Write the sessions as shards, and read back only the shards in ``period``."""
    shards = _round_trip_shards(spark, data_dir, period)
    return shards.select(
        TABLE_SUFFIX_COL, *SESSION_KEY, "totals.pageviews", "totals.transactions"
    )


def shard_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    days: Period | None = None,
) -> DataFrame:
    """Load the intraday shards, overwrite each day that has a final shard, and return per-day counts.

    For a daily run, pass ``days`` to restrict reads, writes and results to that period.
    """
    shards = read_table(spark, data_dir, "session_shards")
    if days:
        intraday_suffixes = Period(
            INTRADAY_PREFIX + days.first, INTRADAY_PREFIX + days.last
        )
        shards = shards.filter(
            days.covers(TABLE_SUFFIX_COL) | intraday_suffixes.covers(TABLE_SUFFIX_COL)
        )
    sessions = DailySessions(spark, folder or make_unique_path(spark, "daily_sessions"))
    sessions.apply_intraday(shards)
    sessions.apply_daily(shards)

    shard_day = S.shard_day().alias("shard_day")
    intraday_counts = (
        shards.filter(S.is_intraday())
        .groupBy(shard_day)
        .agg(count("*").alias("intraday_rows"))
    )
    stored_sessions = (
        sessions.table.read_partitions_of(shards) if days else sessions.table.read()
    )
    daily_counts = stored_sessions.groupBy(
        shard_day, when(S.is_intraday(), "intraday").otherwise("daily").alias("origin")
    ).agg(count("*").alias("sessions"), count_if(S.is_purchase()).alias("purchases"))
    return daily_counts.join(intraday_counts, "shard_day", "left").selectExpr(
        *daily_counts.columns,
        "IF(origin = 'daily', coalesce(intraday_rows, 0), 0) AS replaced_rows"
    )


def session_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the backfill, intraday and later shards, keeping one current row per session and date.

    A rerun on the same ``folder`` only completes these three loads. Use ``upsert_shards`` for additional loads.
    """
    shards = read_table(spark, data_dir, "session_shards")
    is_backfill = col(TABLE_SUFFIX_COL) <= LAST_BACKFILLED_SHARD
    load_filters = {
        "backfill": is_backfill,
        "intraday": S.is_intraday(),
        "later": ~is_backfill & ~S.is_intraday(),
    }
    sessions = CurrentSessions(
        spark, folder or make_unique_path(spark, "current_sessions")
    )
    for load_name, condition in load_filters.items():
        sessions.upsert(shards.filter(condition), Load(load_name))
    return sessions.table.read().select(*_SESSION_SUMMARY_COLUMNS)


def upsert_shards(
    spark: SparkSession, data_dir: str, folder: str, suffixes: Period, load_name: str
) -> DataFrame:
    """Upsert a range of shards into the current sessions, and return the rows in the affected date partitions.

    ``load_name`` is the idempotency key: a load that has already been applied is skipped.
    """
    shards = read_table(spark, data_dir, "session_shards").filter(
        suffixes.covers(TABLE_SUFFIX_COL)
    )
    sessions = CurrentSessions(spark, folder)
    sessions.upsert(shards, Load(load_name))
    return sessions.table.read_partitions_of(shards).select(*_SESSION_SUMMARY_COLUMNS)


def _round_trip_shards(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    sessions = read_table(spark, data_dir, "session_shards")
    prefix = write_shards(sessions, make_unique_path(spark, "shards"), "sessions")
    return read_shards(spark, prefix, period, sessions.schema)
