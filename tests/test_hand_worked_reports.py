"""Tests for reports on small inputs with manually computed expected results."""

import pytest

from tests.support import assert_rows, get_physical_plan, session, write_table
from visitcast.plans import (
    features,
    names,
    next_purchase,
    quality,
    traffic,
    visitors,
    words,
)

DAY = 86_400
FIRST = {"new_visits": 1}
BUYS = {"transactions": 1}


def at(visitor, start, **fields):
    return session(visitor, visit_start_time=start, **fields)


def shard(suffix, **fields):
    return session(table_suffix=suffix, **fields)


CASES = {
    visitors.cohort_retention: (
        [
            session("a", date="20161231", **FIRST),
            session("a", date="20170201", **BUYS),
            session("a", date="20170202"),
            session("b", date="20161201", **FIRST),
            session("b", date="20161130", **BUYS),
            session("b", date="20170231"),
            session("c", date="20161205"),
        ],
        [("201612", 0, 2, 2, 0, 1.0), ("201612", 2, 2, 1, 1, 0.5)],
    ),
    visitors.days_to_return_purchase: (
        [
            *(at(visitor, 10, **FIRST) for visitor in "abcd"),
            at("a", 9 + DAY, **BUYS),
            *[at("b", 20), at("b", 20), at("b", 30, **BUYS), at("b", 40, **BUYS)],
            at("c", 10 + 2 * DAY, **BUYS),
            at("d", 9, **BUYS),
        ],
        [(0, 2, 2.5, 2 / 3), (2, 1, 2.0, 1.0)],
    ),
    visitors.purchases_by_first_channel: (
        [
            at("a", 1, channel_grouping="Social", **FIRST),
            at("a", 1, channel_grouping="Paid", **FIRST),
            *[at("a", 5, channel_grouping="Direct", transaction_revenue=7, **BUYS)] * 2,
            at("b", None, channel_grouping="Social", **FIRST),
            at("b", 5, **BUYS),
            at(None, 5, **BUYS),
        ],
        [(True, "Paid", "Direct", 2, 1, 14), (False, None, None, 1, 1, 0)],
    ),
    visitors.visitor_profiles: (
        [
            at("a", 0, country="B", pageviews=2, actions=["3"]),
            at("a", 50_000, visit=2, country="A", **BUYS),
            at("a", 80_000, visit=2**40, country="B"),
            at("a", 120_000, visit=None, country="A"),
            *[at("b", 5), at("b", 7), at("b", 3 * DAY)],
            at("c", None, visit=None, actions=None),
        ],
        [
            ("a", 4, 3, 0, 120_000, 50_000, 2, 1, 3, "A"),
            ("b", 3, 1, 5, 3 * DAY, 3 * DAY - 7, 0, 0, 0, ""),
            ("c", 1, 0, None, None, None, 0, 0, None, ""),
        ],
    ),
    next_purchase.visitor_history_features: (
        [
            *[at("a", 5, pageviews=3, **FIRST, **BUYS), at("a", 5, pageviews=4)],
            at("a", 5 + 30 * DAY, pageviews=2, **BUYS),
            at("a", 6 + 60 * DAY, **BUYS),
            at("a", 200 * DAY),
            at("b", 170 * DAY),
        ],
        [
            ("a", 5, 4, 0, 0, None, None, 0, 0, 1),
            ("a", 5 + 30 * DAY, 2, 1, 1, 30 * DAY, 30 * DAY, 1, 4, 0),
            ("a", 6 + 60 * DAY, 0, 2, 2, 30 * DAY + 1, 30 * DAY + 1, 0, 0, 0),
            ("a", 200 * DAY, 0, 3, 3, 140 * DAY - 6, 140 * DAY - 6, 0, 0, None),
            ("b", 170 * DAY, 0, 0, 0, None, None, 0, 0, 0),
        ],
    ),
    traffic.action_transitions: (
        [
            session(actions=["1", "(not set)", "2", "1", "2"]),
            session(actions=["1"]),
            session(actions=[]),
        ],
        [
            (1, 2, 2, 1, 2 / 3),
            (1, None, 1, 1, 1 / 3),
            (2, 1, 1, 1, 0.5),
            (2, None, 1, 1, 0.5),
        ],
    ),
    traffic.funnel_dropoff: (
        [
            *(session("a", actions=actions) for actions in (["4", "1"], ["1"], [])),
            session(None, actions=[""]),
        ],
        [
            *[(None, 0, 3, 1, None), (None, 1, 2, 1, 2 / 3), (None, 2, 1, 1, 0.5)],
            *[(None, 3, 1, 1, 1.0), (None, 5, 0, 0, 0.0), (None, 6, 0, 0, None)],
        ],
    ),
    quality.session_key_audit: (
        [
            *[session("1", 23), session("12", 3)],
            *[session("4", 5), session("4", 5, "20170102")],
            *[session("6", 7), session("6", 7, None)],
            *[session("8", 9), session("8", None), session("8", None)],
        ],
        [
            ("123", 2, 2, 1, "collision"),
            ("45", 2, 1, 2, "split"),
            ("67", 2, 1, 1, "repeat"),
        ],
    ),
    features.feature_encoding: (
        [session(date="20170501", pageviews=3, country="A")],
        [
            ("time_on_site", None, None, None, 0, 0.0),
            ("pageviews", None, None, None, 0, 0.0),
        ],
    ),
    features.feature_drift: (
        {
            "session_shards": [
                *[
                    shard("20170101", country="A", pageviews=0),
                    shard("20170131", country="B"),
                ],
                *[shard("20170701", country="A", is_mobile=True)] * 3,
                *[
                    shard("20170801", country="C", is_mobile=True),
                    shard("20170301", country="D"),
                ],
            ]
        },
        [
            ("os", 1, 1, 0, 0, 0.0),
            ("country", 2, 2, 1, 1, 0.5),
            ("is_mobile", 1, 1, 1, 4, 1.0),
            ("pageviews", 1, 1, 0, 0, 0.0),
        ],
    ),
    names.names_top_by_year: (
        {
            "name_counts": [
                *((name, "F", 5, 2009, 1) for name in "ABCDEFGH"),
                *[
                    ("H", "F", 4, 2010, 1),
                    ("H", "F", 2, 2010, 2),
                    ("Z", "F", 4, 2010, 1),
                    ("Z", "f", 9, 2010, 1),
                ],
            ]
        },
        [
            *(
                (2009, "F", rank, name, 5, 0.125, None)
                for rank, name in enumerate("ABCDE", start=1)
            ),
            *[(2010, "F", 1, "H", 6, 0.6, 8), (2010, "F", 2, "Z", 4, 0.4, None)],
        ],
    ),
    words.word_batch_search: (
        {
            "word_counts": [
                ("banana", 2),
                ("banana", None),
                ("an", 5),
                ("An", 7),
                (None, 9),
            ],
            "word_searches": [
                (1, "contains", "an"),
                (2, "exact", "an"),
                (3, "contains", ""),
                (4, "contains", "a%"),
            ],
        },
        [(1, 3, 2, 7), (2, 1, 1, 5), (3, 4, 3, 14), (4, 0, 0, 0)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_report_returns_expected_rows(spark, tmp_path, job):
    inputs, expected = CASES[job]
    for table, rows in (
        inputs if isinstance(inputs, dict) else {"web_sessions": inputs}
    ).items():
        write_table(tmp_path, table, rows)
    assert_rows(job(spark, str(tmp_path)), expected)


def test_visitor_profiles_plan_has_one_scan_two_shuffles_and_no_join(spark, odd_dir):
    plan = get_physical_plan(visitors.visitor_profiles(spark, odd_dir))
    assert [plan.count(operator) for operator in ("FileScan", "Exchange", "Join")] == [
        1,
        2,
        0,
    ]
