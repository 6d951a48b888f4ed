"""Point-in-time visitor features and a forward-looking purchase label for each visit.

To avoid putting a visitor's entire history in one window partition, time is bucketed into spans the length
of the horizon. Each window covers the current and previous span, and all other history comes from one
summary row per span.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from visitcast.functions import sessions as S
from visitcast.functions.columns import indicator
from visitcast.functions.sessions import START_TIME_COL, VISITOR_COL
from visitcast.workspace import checkpoint_dataframe

HISTORY_LABEL = "buys_within_30d"
HORIZON_SECONDS = 30 * 86_400


def visit_histories(sessions: DataFrame) -> DataFrame:
    """Return one row per visitor and start time, with features from strictly earlier visits and ``HISTORY_LABEL``.

    The label indicates whether a return purchase starts within the next 30 days. It is null if the data
    ends before that horizon, so right-censored rows are not mislabelled as negatives.
    """
    start_time = col(START_TIME_COL)
    visits_df = checkpoint_dataframe(
        sessions.filter(S.has_visitor() & start_time.isNotNull())
        .groupBy(VISITOR_COL, START_TIME_COL)
        .agg(
            F.max(S.filled_total("pageviews")).alias("pageviews"),
            F.max(indicator(col("totals.transactions") > 0)).alias("purchase"),
            F.max(when(S.is_return_purchase(), start_time)).alias(
                "return_purchase_start"
            ),
        )
        .withColumn("span", floor(start_time / HORIZON_SECONDS))
        .withColumn("purchase_start", when(col("purchase") == 1, start_time))
    )
    max_start_time = visits_df.agg(F.max(START_TIME_COL)).first()[0]

    replicated_df = visits_df.select("*", explode(lit([0, 1])).alias("age")).withColumn(
        "span", col("span") + col("age")
    )
    span_window = Window.partitionBy(VISITOR_COL, "span")
    is_current_span = 1 - col("age")
    preceding_window = span_window.orderBy(START_TIME_COL).rangeBetween(
        Window.unboundedPreceding, -1
    )
    expired_window = span_window.orderBy(START_TIME_COL).rangeBetween(
        Window.unboundedPreceding, -HORIZON_SECONDS - 1
    )
    following_window = span_window.orderBy(start_time.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def rolling_sum(column: Column) -> Column:
        # Spark recomputes a sliding frame for every row, so subtract two running totals instead.
        return _window_sum(column, preceding_window) - _window_sum(
            column, expired_window
        )

    last_purchase = greatest(
        F.max("purchase_start").over(preceding_window), "last_purchase_before"
    )
    next_purchase = least(
        F.min("return_purchase_start").over(following_window), "first_purchase_after"
    )
    label = when(
        start_time + HORIZON_SECONDS <= max_start_time,
        indicator(next_purchase - start_time <= HORIZON_SECONDS),
    )
    histories_df = replicated_df.join(
        _summarise_surrounding_spans(visits_df), [VISITOR_COL, "span"]
    ).select(
        VISITOR_COL,
        START_TIME_COL,
        "pageviews",
        (col("visits_before") + _window_sum(is_current_span, preceding_window)).alias(
            "prior_visits"
        ),
        (
            col("purchases_before")
            + _window_sum(is_current_span * col("purchase"), preceding_window)
        ).alias("prior_purchases"),
        (
            start_time
            - greatest(
                F.max(START_TIME_COL).over(preceding_window), "last_visit_before"
            )
        ).alias("seconds_since_visit"),
        (start_time - last_purchase).alias("seconds_since_purchase"),
        rolling_sum(lit(1)).alias("visits_30d"),
        rolling_sum(col("pageviews")).alias("pageviews_30d"),
        label.alias(HISTORY_LABEL),
        "age",
    )
    return histories_df.filter("age = 0").drop("age")


def _window_sum(column: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _summarise_surrounding_spans(visits_df: DataFrame) -> DataFrame:
    """Aggregate all preceding and all following spans for each visitor and non-empty span."""
    spans_df = visits_df.groupBy(VISITOR_COL, "span").agg(
        count("*").alias("visits"),
        F.sum("purchase").alias("purchases"),
        F.max(START_TIME_COL).alias("last_visit"),
        F.max("purchase_start").alias("last_purchase"),
        F.min("return_purchase_start").alias("first_purchase"),
    )
    preceding_window = (
        Window.partitionBy(VISITOR_COL)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = (
        Window.partitionBy(VISITOR_COL)
        .orderBy(desc("span"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans_df.select(
        VISITOR_COL,
        "span",
        _window_sum("visits", preceding_window).alias("visits_before"),
        _window_sum("purchases", preceding_window).alias("purchases_before"),
        F.max("last_visit").over(preceding_window).alias("last_visit_before"),
        F.max("last_purchase").over(preceding_window).alias("last_purchase_before"),
        F.min("first_purchase").over(following_window).alias("first_purchase_after"),
    )
