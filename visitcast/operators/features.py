"""Feature engineering and labelling for nested session data.

There are two labels. The session-level ``label`` indicates whether the session reports transactions. The
visitor-level ``will_buy_on_return_visit`` indicates whether any return visit has at least one transaction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    rand,
    zeroifnull,
)

from visitcast.functions import sessions as S
from visitcast.functions.columns import indicator
from visitcast.functions.periods import Period
from visitcast.functions.sessions import VISITOR_COL
from visitcast.operators.joins import HOT_SHARE, skewed_join
from visitcast.workspace import checkpoint_dataframe

PURCHASE_LABEL = "label"
PURCHASE_FEATURES = ("os", "is_mobile", "country", "pageviews")

RETURN_LABEL = "will_buy_on_return_visit"
PROGRESS = "latest_ecommerce_progress"
BASIC_FEATURES = ("bounces", "time_on_site")
VISIT_FEATURES = (
    *BASIC_FEATURES,
    "pageviews",
    "source",
    "medium",
    "channel_grouping",
    "device_category",
    "country",
)
FUNNEL_FEATURES = (PROGRESS, *VISIT_FEATURES)

# Fraction of first visits sampled to detect hot visitor keys. Sampling only affects which keys are salted.
_HOT_KEY_SAMPLE_FRACTION = 1 / 256
_HOT_KEY_MIN_SAMPLE_COUNT = 4


def build_purchase_features(sessions: DataFrame, *keep: str | Column) -> DataFrame:
    """Select the ``keep`` columns, the purchase label and the four purchase features for each session."""
    return sessions.select(
        *keep,
        S.is_purchase().cast("bigint").alias(PURCHASE_LABEL),
        coalesce("device.operating_system", lit("")).alias("os"),
        "device.is_mobile",
        S.country(),
        S.filled_total("pageviews"),
    )


def build_visitor_labels(sessions: DataFrame) -> DataFrame:
    """Compute the return-buyer label for each visitor. Null visitor IDs form a single group."""
    return sessions.groupBy(VISITOR_COL).agg(
        F.max(indicator(S.is_return_purchase())).alias(RETURN_LABEL)
    )


def first_visits(sessions: DataFrame) -> DataFrame:
    """Select the IDs, date, ``has_hits`` and nine funnel features for each first visit with a visitor ID."""
    return sessions.filter(S.is_first_visit() & S.has_visitor()).select(
        VISITOR_COL,
        "visit_id",
        "session_date",
        S.has_hits().alias("has_hits"),
        S.funnel_progress().alias(PROGRESS),
        S.filled_total("bounces"),
        S.filled_total("time_on_site"),
        S.filled_total("pageviews"),
        "traffic_source.source",
        "traffic_source.medium",
        "channel_grouping",
        "device.device_category",
        S.country(),
    )


def return_buyers(sessions: DataFrame, *purchase_aggs: Column) -> DataFrame:
    """Return identified visitors with a positive label, plus any extra aggregates of their return purchases."""
    purchases_df = sessions.filter(S.is_return_purchase() & S.has_visitor())
    return purchases_df.groupBy(VISITOR_COL).agg(
        expr(f"1L AS {RETURN_LABEL}"), *purchase_aggs
    )


def with_return_label(
    visits_df: DataFrame, buyers_df: DataFrame, hot_keys: list[str] | None = None
) -> DataFrame:
    """Label each visit 1 if its visitor is in ``buyers_df``, otherwise 0.

    Buyers are a small fraction of visitors, so joining only buyers shuffles far less data than joining all labels.
    """
    return skewed_join(visits_df, buyers_df, VISITOR_COL, "left", hot_keys).withColumn(
        RETURN_LABEL, zeroifnull(RETURN_LABEL)
    )


def labelled_first_visits(
    sessions: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return labelled first visits, optionally filtered to ``period``. Labels are always computed over all dates."""
    filtered_df = sessions.filter(period.covers("session_date")) if period else sessions
    return with_return_label(first_visits(filtered_df), return_buyers(sessions))


class LabelledVisits:
    """Builds ``labelled_first_visits`` for multiple periods, finding buyers and hot keys in a single scan."""

    def __init__(self, sessions: DataFrame):
        is_sampled = S.is_first_visit() & (rand(seed=0) < _HOT_KEY_SAMPLE_FRACTION)
        flagged_df = sessions.filter(S.has_visitor()).select(
            VISITOR_COL,
            indicator(S.is_return_purchase()).alias(RETURN_LABEL),
            indicator(is_sampled).alias("sightings"),
        )
        visitors_df = checkpoint_dataframe(
            flagged_df.filter(f"{RETURN_LABEL} + sightings > 0")
            .groupBy(VISITOR_COL)
            .agg(
                F.max(RETURN_LABEL).alias(RETURN_LABEL),
                F.sum("sightings").alias("sightings"),
            )
        )
        hot_visitors_df = visitors_df.filter(
            col("sightings") >= _HOT_KEY_MIN_SAMPLE_COUNT
        ).orderBy(desc("sightings"))
        self._sessions = sessions
        self._buyers = visitors_df.filter(col(RETURN_LABEL) == 1).drop("sightings")
        self._hot = [
            row[VISITOR_COL] for row in hot_visitors_df.take(round(1 / HOT_SHARE))
        ]

    def during(self, period: Period) -> DataFrame:
        """Return the labelled first visits within ``period``."""
        visits_df = first_visits(self._sessions.filter(period.covers("session_date")))
        return with_return_label(visits_df, self._buyers, self._hot)


def merge_visits(
    visits_df: DataFrame, separator: str | Column, keep: Sequence[str] = (RETURN_LABEL,)
) -> DataFrame:
    """Deduplicate first visits by session ID, ``keep`` columns and features, taking the maximum funnel progress.

    This merges duplicate rows and visits split at midnight. Progress is already aggregated within
    each row, so hits are never exploded or shuffled.
    """
    merged_df = visits_df.groupBy(S.session_id(separator), *keep, *VISIT_FEATURES).agg(
        F.max(PROGRESS).alias(PROGRESS)
    )
    return merged_df.select("unique_session_id", *keep, *FUNNEL_FEATURES)


def flatten_hits(sessions: DataFrame) -> DataFrame:
    """Explode sessions into one row per hit, with the session's IDs, a 1-based ``position`` and the action code."""
    # Zip the three leaf fields instead of exploding ``hits``, so the other nested fields are pruned from the scan.
    hit_fields_df = sessions.select(
        VISITOR_COL,
        "visit_id",
        "session_date",
        "hits.time_ms",
        "hits.page.page_path",
        S.ACTION_TYPES,
    )
    exploded_hits = posexplode(arrays_zip("time_ms", "page_path", "action_type")).alias(
        "index", "hit"
    )
    return hit_fields_df.select(
        VISITOR_COL, "visit_id", "session_date", exploded_hits
    ).select(
        VISITOR_COL,
        "visit_id",
        "session_date",
        (col("index") + 1).alias("position"),
        "hit.time_ms",
        "hit.page_path",
        S.action_code(col("hit.action_type")).alias("action"),
    )
