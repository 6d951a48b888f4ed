"""Exploratory queries for the source tables.

Each query uses one or two Spark relational operators directly, so the queries also serve as
templates for ad hoc analysis.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnull,
    length,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from visitcast.functions import sessions as S
from visitcast.functions.periods import Period
from visitcast.functions.sessions import SESSION_KEY, VISITOR_COL
from visitcast.operators.features import return_buyers, with_return_label
from visitcast.operators.ranking import top_rows
from visitcast.operators.sampling import sample_rows
from visitcast.plans.calendars import RETURN_PERIODS
from visitcast.sources.tables import read_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts with readable column names, converting unknown years from 0 to null."""
    year = nullif("corpus_date", lit(0)).alias("year")
    words = read_table(spark, data_dir, "word_counts")
    return words.select(
        "word", col("word_count").alias("uses"), col("corpus").alias("work"), year
    )


def anonymous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's scalar columns and totals, with visitor identifiers dropped for sharing."""
    flattened = _sessions(spark, data_dir).select("*", "totals.*")
    nested_cols = ("totals", "device", "geo_network", "traffic_source", "hits")
    return flattened.drop(VISITOR_COL, "visit_id", "visit_start_time", *nested_cols)


def session_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each session's source, medium, device and location from the nested structs."""
    origin_cols = [
        "traffic_source.source",
        "traffic_source.medium",
        "device.device_category",
        "geo_network.*",
    ]
    return _sessions(spark, data_dir).select(*SESSION_KEY, *origin_cols)


def first_visit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions flagged as first visits, with their channel."""
    return (
        _sessions(spark, data_dir)
        .filter(S.is_first_visit())
        .select(*SESSION_KEY, "channel_grouping")
    )


def words_like(
    spark: SparkSession, data_dir: str, pattern: str = "%rais_n%"
) -> DataFrame:
    """Filter word counts by a SQL LIKE pattern, where % matches any text and _ any single character."""
    return read_table(spark, data_dir, "word_counts").filter(col("word").like(pattern))


def sessions_of_period(
    spark: SparkSession, data_dir: str, period: Period = RETURN_PERIODS.evaluate
) -> DataFrame:
    """Return sessions within ``period``, including the start and end dates."""
    return (
        _sessions(spark, data_dir)
        .filter(period.covers("session_date"))
        .select(*SESSION_KEY, "totals.pageviews")
    )


def return_visit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select return visits, which have a null ``new_visits`` in the export."""
    return (
        _sessions(spark, data_dir)
        .filter(isnull("totals.new_visits"))
        .select(*SESSION_KEY, "visit_number")
    )


def paid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with at least one transaction, along with their revenue."""
    purchase_sessions = _sessions(spark, data_dir).filter(
        col("totals.transactions") > 0
    )
    return purchase_sessions.select(
        *SESSION_KEY, "totals.transactions", "totals.transaction_revenue"
    )


def return_purchase_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select return visits with a purchase, which qualify the visitor as a return buyer."""
    return (
        _sessions(spark, data_dir)
        .filter(S.is_return_purchase())
        .select(*SESSION_KEY, "totals.transactions")
    )


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by their number of sessions."""
    session_counts = (
        _sessions(spark, data_dir)
        .filter(S.has_visitor())
        .groupBy(VISITOR_COL)
        .agg(count("*").alias("sessions"))
    )
    return session_counts.groupBy("sessions").agg(count("*").alias("visitors"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and sessions per return-buyer label using Spark SQL."""
    return spark.sql(
        """
        WITH visitors AS (
            SELECT count(*) AS sessions, count_if(is_return_purchase) > 0 AS is_return_buyer
            FROM {sessions}
            WHERE full_visitor_id IS NOT NULL
            GROUP BY full_visitor_id
        )
        SELECT is_return_buyer, count(*) AS visitors, sum(sessions) AS sessions FROM visitors GROUP BY is_return_buyer
        """,
        sessions=_sessions(spark, data_dir).withColumn(
            "is_return_purchase", S.is_return_purchase()
        ),
    )


def labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session that has a visitor ID to that visitor's return-buyer label."""
    sessions = _sessions(spark, data_dir)
    return with_return_label(
        sessions.filter(S.has_visitor()).select(*SESSION_KEY), return_buyers(sessions)
    )


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per page."""
    pages = _sessions(spark, data_dir).select(
        explode("hits.page.page_path").alias("page_path")
    )
    return pages.groupBy("page_path").agg(count("*").alias("hits"))


def work_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total word count of each work."""
    return (
        read_table(spark, data_dir, "word_counts")
        .groupBy("corpus")
        .agg(F.sum("word_count").alias("words"))
    )


def return_purchases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first visits and return purchases per date."""
    return (
        _sessions(spark, data_dir)
        .groupBy("session_date")
        .agg(
            count_if(S.is_first_visit()).alias("first_visits"),
            count_if(S.is_return_purchase()).alias("return_purchases"),
        )
    )


def furthest_progress_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum funnel progress per traffic source."""
    by_source = _sessions(spark, data_dir).groupBy("traffic_source.source")
    return by_source.agg(F.max(S.funnel_progress()).alias("furthest_progress"))


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by channel, medium, device, country and bounce flag."""
    group_cols = [
        "channel_grouping",
        "traffic_source.medium",
        "device.device_category",
        S.country(),
    ]
    return (
        _sessions(spark, data_dir)
        .groupBy(*group_cols, S.filled_total("bounces"))
        .agg(count("*").alias("sessions"))
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` sessions by revenue."""
    orders = _sessions(spark, data_dir).select(
        *SESSION_KEY, "totals.transaction_revenue"
    )
    sort_cols = [desc("transaction_revenue"), *map(asc_nulls_first, SESSION_KEY)]
    return top_rows(orders.filter("transaction_revenue IS NOT NULL"), sort_cols, k)


def shortest_works(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` works with the fewest words."""
    return top_rows(
        work_lengths(spark, data_dir),
        [asc_nulls_first("words"), asc_nulls_first("corpus")],
        k,
    )


def session_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return a small random sample of sessions for manual inspection."""
    sample, _ = sample_rows(
        _sessions(spark, data_dir).select(*SESSION_KEY, "channel_grouping", "totals.*"),
        size,
    )
    return sample


def sessions_by_time_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort sessions by descending time on site. The session key breaks ties to avoid skew from the many bounces."""
    sessions = _sessions(spark, data_dir).select(*SESSION_KEY, "totals.time_on_site")
    return sessions.orderBy(
        desc_nulls_last("time_on_site"), *SESSION_KEY, spark_partition_id()
    )


def purchases_by_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and purchases for mobile and other devices. Unknown devices count as other."""
    screen = when(col("device.is_mobile"), "mobile").otherwise("other").alias("screen")
    agg_exprs = (
        count("*").alias("sessions"),
        count_if(S.is_purchase()).alias("purchases"),
    )
    return _sessions(spark, data_dir).groupBy(screen).agg(*agg_exprs)


def sessions_by_best_known_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per city, falling back to country when the city is null."""
    location = coalesce("geo_network.city", "geo_network.country", lit("")).alias(
        "place"
    )
    return (
        _sessions(spark, data_dir).groupBy(location).agg(count("*").alias("sessions"))
    )


def engagement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean bounces, time on site and page views per channel, treating nulls as 0."""
    agg_exprs = (
        avg(S.filled_total(name)).alias(name)
        for name in ("bounces", "time_on_site", "pageviews")
    )
    return _sessions(spark, data_dir).groupBy("channel_grouping").agg(*agg_exprs)


def purchases_by_visit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and purchases in four time-on-site buckets."""
    seconds = col("totals.time_on_site")
    bucket = (
        when(seconds > 600, "long")
        .when(seconds > 60, "medium")
        .when(seconds > 0, "short")
        .otherwise("instant")
    )
    agg_exprs = (
        count("*").alias("sessions"),
        count_if(S.is_purchase()).alias("purchases"),
    )
    return _sessions(spark, data_dir).groupBy(bucket.alias("length")).agg(*agg_exprs)


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's ID in the format used for scored first visits."""
    return _sessions(spark, data_dir).select(*SESSION_KEY, S.session_id("-"))


def visit_id_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by visit ID string length. If lengths vary, session IDs without a separator can collide."""
    digits = length(col("visit_id").cast("string")).alias("digits")
    return _sessions(spark, data_dir).groupBy(digits).agg(count("*").alias("sessions"))


def action_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct action type with its parsed numeric code and hit count."""
    actions = _sessions(spark, data_dir).select(
        explode(S.ACTION_TYPES).alias("action_type")
    )
    hit_counts = actions.groupBy("action_type").agg(count("*").alias("hits"))
    return hit_counts.select(
        "action_type", S.action_code(col("action_type")).alias("action"), "hits"
    )
