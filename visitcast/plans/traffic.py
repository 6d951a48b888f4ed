"""Web traffic reports for the online store."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions import sessions as S
from visitcast.operators.traffic import (
    conversion_rollup,
    count_transitions,
    estimate_active_visitors,
    estimate_audience,
    estimate_quantiles,
    funnel_reach,
)
from visitcast.sources.tables import read_table

# Purchase funnel action codes: none, list click, product view, add to cart, checkout, purchase.
FUNNEL_STAGES = (0, 1, 2, 3, 5, 6)


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up conversion and revenue by channel, device and country, including a grand total."""
    segments = ["channel_grouping", "device.device_category", S.country()]
    return conversion_rollup(read_table(spark, data_dir, "web_sessions"), segments)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session drop-off at each purchase funnel stage by device category."""
    return funnel_reach(
        read_table(spark, data_dir, "web_sessions"),
        "device.device_category",
        FUNNEL_STAGES,
    )


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive actions, including session exits."""
    return count_transitions(read_table(spark, data_dir, "web_sessions"))


def approx_visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers in finalized shards by country and month, by country, and overall."""
    final_shards_df = read_table(spark, data_dir, "session_shards").filter(
        ~S.is_intraday()
    )
    audience_df = estimate_audience(final_shards_df, [S.country(), S.shard_month()])
    return audience_df.select(
        "shard_month", "country", "sessions", "visitors", "buyers"
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active visitors for each day over trailing 1-, 7- and 28-day windows."""
    return estimate_active_visitors(
        read_table(spark, data_dir, "web_sessions"), spans=(1, 7, 28)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of time on site and page views by channel and purchase status."""
    sessions_df = read_table(spark, data_dir, "web_sessions")
    segments = ["channel_grouping", S.is_purchase().alias("purchased")]
    return estimate_quantiles(
        sessions_df, segments, ["time_on_site", "pageviews"], percents=(50, 90, 99)
    )
