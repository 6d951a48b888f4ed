"""Test that skew handling leaves visitor profiles unchanged and splits only hot keys."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    session,
    settings,
)
from visitcast.operators import visitors
from visitcast.plans.visitors import visitor_profiles
from visitcast.plans.visitors_sql import VISITOR_PROFILES

SKEW_SETTINGS = {
    "nobody": {},
    "the busiest": {"_BUSY_ROWS": 3},
    "too many to list": {"_BUSY_ROWS": 1, "_MAX_BUSY_VISITORS": 1},
}


@pytest.fixture(params=SKEW_SETTINGS)
def any_split(request, monkeypatch):
    for name, value in SKEW_SETTINGS[request.param].items():
        monkeypatch.setattr(visitors, name, value)


def hourly_sessions(spark, session_count, visitor_id_expr):
    return spark.range(session_count, numPartitions=2).selectExpr(
        f"{visitor_id_expr} AS full_visitor_id",
        "id AS visit_id",
        "id * 3600 AS visit_start_time",
        "named_struct('pageviews', 1L, 'transactions', 0L) AS totals",
        "named_struct('country', 'A') AS geo_network",
        "array(named_struct('ecommerce_action', named_struct('action_type', '2'))) AS hits",
    )


def profiles_and_shuffled_rows(spark, sessions_df):
    """Return the visitor profiles and the row count of each shuffle, in execution order."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        profiles_df = visitors.profile_visitors(sessions_df)
        profiles, plan_node, shuffle_row_counts = (
            collect_rows(profiles_df),
            profiles_df._jdf.queryExecution().executedPlan(),
            [],
        )
    while plan_node.children().nonEmpty():
        if plan_node.nodeName() == "Exchange":
            shuffle_row_counts.insert(
                0, plan_node.metrics().apply("shuffleRecordsWritten").value()
            )
        plan_node = plan_node.children().head()
    return profiles, shuffle_row_counts


def test_unskewed_visitor_is_shuffled_as_one_row(spark):
    _, shuffle_row_counts = profiles_and_shuffled_rows(
        spark, hourly_sessions(spark, 1000, "string(id DIV 10)")
    )
    assert shuffle_row_counts == [100, 100]


def test_only_skewed_visitor_is_split_by_day(spark):
    days, other_visitor_count = 500, 100
    hours = 24 * days
    sessions_df = hourly_sessions(
        spark, hours + other_visitor_count, f"IF(id < {hours}, 'robot', string(id))"
    )
    profiles, shuffle_row_counts = profiles_and_shuffled_rows(spark, sessions_df)
    assert (
        "robot",
        hours,
        hours,
        0,
        (hours - 1) * 3600,
        3600,
        hours,
        0,
        2,
        "A",
    ) in profiles
    # One of the robot's days spans both partitions, as do its single country and single visit ID bucket.
    assert shuffle_row_counts[0] == (days + 1) + 2 + 2 + other_visitor_count


def test_edge_case_profiles_match_sql(spark, odd_dir, any_split):
    assert_matches_sql(visitor_profiles(spark, odd_dir), odd_dir, VISITOR_PROFILES)


def test_handles_ties_duplicates_and_nulls(spark, any_split):
    rows = [
        *[
            session("tie", country="𝒳", visit_start_time=-1),
            session("tie", country="ｚ", visit_start_time=4),
        ]
        * 2,
        *[
            session("", visit=None, country="A", actions=None),
            session("", visit=None, actions=[]),
        ]
        * 2,
        *[session("twice", visit_start_time=7, pageviews=2)] * 2,
        session(None),
    ]
    expected = [
        ("tie", 4, 1, -1, 4, 5, 0, 0, 0, "ｚ"),
        ("", 4, 0, None, None, None, 0, 0, None, ""),
        ("twice", 2, 1, 7, 7, None, 4, 0, 0, ""),
    ]
    assert_rows(visitors.profile_visitors(frame(spark, "web_sessions", rows)), expected)


def test_empty_input_returns_no_profiles(spark, empty_dir):
    assert collect_rows(visitor_profiles(spark, empty_dir)) == []
