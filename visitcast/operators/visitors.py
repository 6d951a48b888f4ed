"""Reports on visitor behaviour over time.

A single visitor ID, such as a monitoring bot's, can account for a third of all sessions. To handle
this skew, the reports pre-aggregate by a secondary key or use salted joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lit,
    mode,
    pmod,
    size,
    sort_array,
    struct,
    trunc,
    when,
    zip_with,
)

from visitcast.functions import sessions as S
from visitcast.functions.columns import total
from visitcast.functions.sessions import START_TIME_COL, VISITOR_COL
from visitcast.operators.joins import find_hot_keys, skewed_join
from visitcast.workspace import get_shuffle_partitions

SECONDS_PER_DAY = 86_400

_VISIT_BLOCK_BITS = 17
# Visitors at or below this row count are not worth splitting.
_BUSY_ROWS = 10_000
# Above this many hot visitors, split all visitors instead of tracking individual keys.
_MAX_BUSY_VISITORS = 10_000


def profile_visitors(sessions: DataFrame) -> DataFrame:
    """Return one row per known visitor with visits, time span, longest gap, totals, funnel progress and main country.

    Aggregation runs in two stages. The first produces one partial aggregate per regular visitor, but splits
    hot visitors by country, by day and by visit ID block, each of which is bounded regardless of activity.
    The second merges the partial aggregates.
    """
    df = sessions.filter(S.has_visitor()).select(
        VISITOR_COL,
        START_TIME_COL,
        "visit_id",
        "totals.pageviews",
        "totals.transactions",
        S.funnel_progress().alias("progress"),
        S.country(),
    )
    facets = when(_is_hot_visitor(df), lit(["totals", "starts", "visits"])).otherwise(
        lit(["all"])
    )
    partial_df = (
        df.withColumn("facet", explode(facets))
        .groupBy(
            VISITOR_COL,
            expr("IF(facet = 'totals', country, NULL) AS split_country"),
            expr(
                f"IF(facet = 'starts', floor({START_TIME_COL} / {SECONDS_PER_DAY}), NULL) AS day"
            ),
            expr(
                f"IF(facet = 'visits', shiftright(visit_id, {_VISIT_BLOCK_BITS}), NULL) AS visit_block"
            ),
        )
        .agg(
            count(_mask_by_facet("totals", "country")).alias("sessions"),
            F.sum(_mask_by_facet("totals", "pageviews")).alias("pageviews"),
            F.sum(_mask_by_facet("totals", "transactions")).alias("transactions"),
            F.max(_mask_by_facet("totals", "progress")).alias("progress"),
            mode(_mask_by_facet("totals", "country"), deterministic=True).alias(
                "country"
            ),
            sort_array(collect_set(_mask_by_facet("starts", START_TIME_COL))).alias(
                "starts"
            ),
            size(collect_set(_mask_by_facet("visits", "visit_id"))).alias("visits"),
        )
    )
    span = struct(array_min("starts").alias("first"), array_max("starts").alias("last"))
    merged_df = partial_df.groupBy(VISITOR_COL).agg(
        F.sum("sessions").alias("sessions"),
        total("visits").alias("visits"),
        sort_array(collect_list(when(size("starts") > 0, span))).alias("spans"),
        F.max(_longest_gap("starts", "starts")).alias("gap_within_span"),
        total("pageviews").alias("pageviews"),
        total("transactions").alias("transactions"),
        F.max("progress").alias("best_progress"),
        expr("min(struct(-sessions AS rank, country)).country AS main_country"),
    )
    return merged_df.select(
        VISITOR_COL,
        "sessions",
        "visits",
        array_min("spans.first").alias("first_start"),
        array_max("spans.last").alias("last_start"),
        greatest("gap_within_span", _longest_gap("spans.last", "spans.first")).alias(
            "longest_gap"
        ),
        "pageviews",
        "transactions",
        "best_progress",
        "main_country",
    )


def _is_hot_visitor(rows: DataFrame) -> Column:
    """Flag visitors with over ``_BUSY_ROWS`` rows and 1% of a shuffle partition. False positives are possible.

    ``find_hot_keys`` uses a threshold of 1% of all rows, which in a large table is too many for one group.
    This check costs one scan of the visitor IDs and affects only the aggregation strategy, never the result.
    """
    visitor_hash = F.hash(VISITOR_COL)
    hot_keys = (
        rows.select(visitor_hash.alias("key"))
        .groupBy(pmod("key", lit(get_shuffle_partitions(rows.sparkSession))))
        .agg(expr("approx_top_k(key, 100, 500) AS leaders"))
        .select(inline("leaders"))
        .filter(col("count") > _BUSY_ROWS)
        .take(_MAX_BUSY_VISITORS + 1)
    )
    return (
        lit(True)
        if len(hot_keys) > _MAX_BUSY_VISITORS
        else visitor_hash.isin([row.item for row in hot_keys])
    )


def _mask_by_facet(facet: str, column: str) -> Column:
    """Return ``column`` where the row's facet is ``facet`` or 'all', and null otherwise."""
    return when(col("facet").isin(facet, "all"), col(column))


def _longest_gap(ends_col: str, starts_col: str) -> Column:
    """Return the longest gap in seconds between consecutive spans, which must be in chronological order."""
    return array_max(
        zip_with(
            ends_col,
            F.slice(starts_col, 2, size(starts_col)),
            lambda end, start: start - end,
        )
    )


def time_to_return_purchase(sessions: DataFrame) -> DataFrame:
    """Return buyer counts and mean visits, grouped by whole days from first visit to return purchase.

    A journey runs from a visitor's earliest first visit to the earliest return purchase at or after it.
    """
    valid_df = sessions.filter(S.has_visitor() & isnotnull(START_TIME_COL))
    hot_keys = find_hot_keys(valid_df, VISITOR_COL)
    first_visits_df = (
        valid_df.filter(S.is_first_visit())
        .groupBy(VISITOR_COL)
        .agg(F.min(START_TIME_COL).alias("began"))
    )
    journeys_df = (
        skewed_join(
            valid_df.filter(S.is_return_purchase()).select(VISITOR_COL, START_TIME_COL),
            first_visits_df,
            VISITOR_COL,
            hot=hot_keys,
        )
        .filter(f"{START_TIME_COL} >= began")
        .groupBy(VISITOR_COL, "began")
        .agg(F.min(START_TIME_COL).alias("bought"))
    )
    visits_df = (
        skewed_join(
            valid_df.select(VISITOR_COL, START_TIME_COL),
            journeys_df,
            VISITOR_COL,
            hot=hot_keys,
        )
        .filter(f"{START_TIME_COL} BETWEEN began AND bought")
        .distinct()
    )
    histogram_df = visits_df.groupBy(
        expr(f"(bought - began) DIV {SECONDS_PER_DAY} AS days")
    ).agg(
        expr(f"count_if({START_TIME_COL} = began) AS buyers"),
        count("*").alias("visits"),
    )
    # The unpartitioned window is safe: there is one row per ``days`` value, regardless of visitor count.
    cumulative_window = Window.orderBy("days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.select(
        "days",
        "buyers",
        expr("visits / buyers AS mean_visits"),
        (
            F.sum("buyers").over(cumulative_window) / F.sum("buyers").over(total_window)
        ).alias("cumulative_share"),
    )


def retention_by_cohort(sessions: DataFrame) -> DataFrame:
    """Count active visitors and return buyers by cohort (month of first visit) and months elapsed."""
    monthly_df = (
        sessions.filter(S.has_visitor())
        .groupBy(VISITOR_COL, trunc(S.session_day(), "month").alias("month"))
        .agg(
            bool_or(S.is_first_visit()).alias("came_first"),
            bool_or(S.is_return_purchase()).alias("bought"),
        )
    )
    cohort = F.min(expr("IF(came_first, month, NULL)")).over(
        Window.partitionBy(VISITOR_COL)
    )
    activity_df = (
        monthly_df.withColumn("cohort", cohort)
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_visitors"),
            count_if("bought").alias("return_buyers"),
        )
    )
    # Every visitor in a cohort is active in its first month, so that month's count is the cohort size.
    cohort_size = first("active_visitors").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return activity_df.withColumn("cohort_size", cohort_size).selectExpr(
        "format_string('%04d%02d', year(cohort), month(cohort)) AS cohort_month",
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_later",
        "cohort_size",
        "active_visitors",
        "return_buyers",
        "active_visitors / cohort_size AS retention",
    )


def attribute_return_purchases(sessions: DataFrame) -> DataFrame:
    """Aggregate return purchases, buyers and revenue by first-touch channel and purchase channel.

    Purchases are pre-aggregated to one row per visitor and channel before the join with first visits.
    """
    identified_df = sessions.filter(S.has_visitor())
    first_touch_df = (
        identified_df.filter(S.is_first_visit() & isnotnull(START_TIME_COL))
        .groupBy(VISITOR_COL)
        .agg(F.min(struct(START_TIME_COL, "channel_grouping")).alias("first_visit"))
    )
    purchases_df = (
        identified_df.filter(S.is_return_purchase())
        .groupBy(VISITOR_COL, col("channel_grouping").alias("purchase_channel"))
        .agg(
            count("*").alias("purchases"),
            F.sum("totals.transaction_revenue").alias("revenue"),
        )
    )
    return (
        purchases_df.join(first_touch_df, VISITOR_COL, "left")
        .groupBy(
            isnotnull("first_visit").alias("has_first_visit"),
            col("first_visit.channel_grouping").alias("first_channel"),
            "purchase_channel",
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            count("*").alias("buyers"),
            total("revenue").alias("revenue"),
        )
    )
