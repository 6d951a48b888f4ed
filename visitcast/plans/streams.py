"""Streaming jobs. Each processes the available files of its source table and returns its output table.

Pass the same ``StreamRun`` again to resume: only files added since the previous run are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from visitcast.functions import sessions as S
from visitcast.functions.columns import total
from visitcast.functions.sessions import TABLE_SUFFIX_COL
from visitcast.ml.store import ModelStore
from visitcast.operators.features import PURCHASE_LABEL, build_purchase_features
from visitcast.plans.monitoring import LIVE, load_named_model
from visitcast.plans.names import unpack_year_files
from visitcast.plans.purchase import PURCHASE_MODEL, PURCHASE_SOLVER
from visitcast.sources.tables import stream_table
from visitcast.streaming.aggregates import (
    update_hourly_conversions,
    update_predictions_by_country,
    update_return_buyers,
)
from visitcast.streaming.ingest import ingest_shards, update_name_totals
from visitcast.streaming.retraining import retrain_on_latest_shards
from visitcast.streaming.runner import StreamRun


def stream_shard_ingest(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Ingest and deduplicate incoming shards, and return per-shard counts of the stored data."""
    stored_sessions = ingest_shards(
        stream_table(spark, data_dir, "session_shards"), run or StreamRun.fresh(spark)
    )
    return stored_sessions.groupBy(TABLE_SUFFIX_COL).agg(
        count("*").alias("sessions"),
        count_if(S.is_purchase()).alias("purchases"),
        total("totals.pageviews").alias("pageviews"),
        F.sum(S.hit_count()).alias("hits"),
    )


def stream_archive_load(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Load the yearly files from incoming archives into running totals per year, gender and name."""
    archives = stream_table(spark, data_dir, "name_archives")
    return update_name_totals(
        archives, unpack_year_files, run or StreamRun.fresh(spark)
    )


def stream_hourly_conversions(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Aggregate hourly sessions, first visits, purchases and revenue per channel, without dropping late data."""
    return update_hourly_conversions(
        stream_table(spark, data_dir, "web_sessions"), run or StreamRun.fresh(spark)
    )


def stream_return_buyers(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain a table of visitors with both a first visit and a purchase on a return visit."""
    return update_return_buyers(
        stream_table(spark, data_dir, "web_sessions"), run or StreamRun.fresh(spark)
    )


def stream_purchase_scoring(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    model_name: str = LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """Score incoming sessions with a stored model, and aggregate predicted purchases by country."""
    sessions = stream_table(spark, data_dir, "web_sessions")
    model = load_named_model(spark, data_dir, model_name, store)
    return update_predictions_by_country(sessions, model, run or StreamRun.fresh(spark))


def stream_purchase_retrain(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    store: ModelStore | None = None,
    shard_count: int = 31,
) -> DataFrame:
    """Retrain the stored purchase model on a sliding window of the latest final shards, and return its weights."""
    run = run or StreamRun.fresh(spark)
    store = store or ModelStore(spark, run.path("models"))
    feature_stream = build_purchase_features(
        stream_table(spark, data_dir, "session_shards").filter(~S.is_intraday()),
        TABLE_SUFFIX_COL,
    )
    retrain_on_latest_shards(
        feature_stream,
        PURCHASE_LABEL,
        shard_count,
        PURCHASE_SOLVER,
        store,
        PURCHASE_MODEL,
        run,
    )
    return store.load(PURCHASE_MODEL).weights()
