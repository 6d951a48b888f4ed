"""Running aggregates over a session stream.

Sessions can arrive weeks late and must still be counted, so there is no watermark. State has one row
per grouping key, not per session, and each micro-batch upserts only the keys it changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    pmod,
    spark_partition_id,
)

from visitcast.functions import sessions as S
from visitcast.functions.columns import total
from visitcast.functions.sessions import START_TIME_COL, VISITOR_COL
from visitcast.ml.model import LogisticModel
from visitcast.operators.features import build_purchase_features
from visitcast.streaming.runner import StreamRun
from visitcast.streaming.sinks import UpsertSink

SECONDS_PER_HOUR = 3600

_DEDUP_SALT_BUCKETS = 64


def update_hourly_conversions(sessions_df: DataFrame, run: StreamRun) -> DataFrame:
    """Update and return the table of sessions, first visits, purchases and revenue by hour and channel."""
    keys = ["hour_start", "channel_grouping"]
    conversions_df = (
        sessions_df.filter(isnotnull(START_TIME_COL))
        .withColumn(
            "hour_start",
            expr(f"{START_TIME_COL} - pmod({START_TIME_COL}, {SECONDS_PER_HOUR})"),
        )
        .groupBy(keys)
        .agg(
            count("*").alias("sessions"),
            count_if(S.is_first_visit()).alias("first_visits"),
            count_if(S.is_purchase()).alias("purchases"),
            total("totals.transaction_revenue").alias("revenue"),
        )
    )
    return _upsert_aggregate(conversions_df, keys, run, "hourly_conversions")


def update_predictions_by_country(
    sessions_df: DataFrame, model: LogisticModel, run: StreamRun
) -> DataFrame:
    """Score incoming sessions, then update and return the table of predicted and expected purchases by country."""
    prediction_col = f"predicted_{model.label}"
    totals_df = (
        model.predict(build_purchase_features(sessions_df))
        .groupBy("country")
        .agg(
            count("*").alias("sessions"),
            F.sum(prediction_col).alias("predicted_purchases"),
            F.sum(f"{prediction_col}_prob").alias("expected_purchases"),
        )
    )
    return _upsert_aggregate(totals_df, ["country"], run, "predictions_by_country")


def update_return_buyers(sessions_df: DataFrame, run: StreamRun) -> DataFrame:
    """Update and return the table of visitors who have both a first visit and a return purchase.

    Aggregation state is three numbers per visitor, regardless of session count. Purchases are
    deduplicated first under separate state keys, so no state row holds an unbounded set.
    """
    valid_df = sessions_df.filter(S.has_visitor() & isnotnull(START_TIME_COL))
    first_visits_df = valid_df.filter(S.is_first_visit()).select(
        VISITOR_COL, col(START_TIME_COL).alias("visit_time")
    )
    purchases_df = valid_df.filter(S.is_return_purchase()).select(
        VISITOR_COL, col(START_TIME_COL).alias("purchase_time")
    )
    buyers_df = (
        first_visits_df.unionByName(
            _deduplicate_stream(purchases_df), allowMissingColumns=True
        )
        .groupBy(VISITOR_COL)
        .agg(
            F.min("visit_time").alias("first_visit_time"),
            F.min("purchase_time").alias("first_purchase_time"),
            count("purchase_time").alias("return_purchases"),
        )
        .filter("first_visit_time IS NOT NULL AND return_purchases > 0")
    )
    return _upsert_aggregate(
        buyers_df, [VISITOR_COL], run, "return_buyers", state_on_disk=True
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate with a salted first pass to limit skew, since streaming shuffles all copies of a row to one task."""
    return (
        df.withColumn("_salt", pmod(spark_partition_id(), _DEDUP_SALT_BUCKETS))
        .distinct()
        .drop("_salt")
        .distinct()
    )


def _upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    run: StreamRun,
    table_name: str,
    state_on_disk: bool = False,
) -> DataFrame:
    sink = UpsertSink(
        aggregate_df.sparkSession, run.path(table_name), aggregate_df.schema, keys
    )
    run.process(table_name, aggregate_df, sink.upsert, "update", state_on_disk)
    return sink.read()
