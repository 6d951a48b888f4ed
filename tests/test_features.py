"""Tests for labels and features on a small set of sessions with manually computed expected results."""

import pytest
from pyspark.sql.functions import isnotnull

from tests.support import assert_rows, frame, collect_rows, session
from visitcast.functions import sessions as S
from visitcast.functions.periods import Period
from visitcast.operators.features import (
    PROGRESS,
    RETURN_LABEL,
    LabelledVisits,
    flatten_hits,
    labelled_first_visits,
    merge_visits,
    build_purchase_features,
    build_visitor_labels,
)
from visitcast.plans.calendars import RETURN_PERIODS


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        session("01", 100, "20160801", ["0", "2", "1"], new_visits=1, time_on_site=120),
        session("01", 200, "20170715", ["6"], transactions=1),
        session(
            "02",
            100,
            "20170430",
            ["5", "6"],
            new_visits=1,
            transactions=2,
            time_on_site=400,
        ),
        session("03", 100, "20170101", [], new_visits=1, bounces=1),
        session("03", 200, "20170131", ["1"], transactions=0),
        session("1", 23, "20170501", ["2"], new_visits=1),
        session("12", 3, "20170630", ["10"], new_visits=1),
        session(None, 100, "20170201", new_visits=1),
        session(None, 200, "20170202", transactions=1),
        session("04", 100, "20170731", ["1"], new_visits=1),
        session("04", 100, "20170801", ["3"], new_visits=1, bounces=0),
        session("05", 100, "20170701", [None, "(not set)"], new_visits=1),
        session("06", 100, "20170702", None, new_visits=1),
        session("06", 200, "20170703", new_visits=0, transactions=1),
        session("07", 100, "20170802", new_visits=1),
    ]
    return frame(spark, "web_sessions", rows)


def progress_by_id(sessions, period, separator):
    visits = labelled_first_visits(sessions, period).filter("has_hits")
    return merge_visits(visits, separator).select("unique_session_id", PROGRESS)


def test_purchase_features_treat_zero_transactions_as_purchase_and_fill_nulls(spark):
    df = frame(
        spark,
        "web_sessions",
        [session(transactions=0, is_mobile=False, country=" X"), session()],
    )
    assert collect_rows(build_purchase_features(df)) == [
        (1, "", False, " X", 0),
        (0, "", None, "", 0),
    ]


def test_return_label_requires_positive_transactions_on_return_visit(sessions):
    labels = dict(collect_rows(build_visitor_labels(sessions)))
    assert {visitor for visitor, label in labels.items() if label} == {"01", None}
    assert len(labels) == 10


def test_labels_include_purchases_after_period_and_exclude_null_visitors(sessions):
    expected = [(0, 120, 1), (0, 400, 0), (1, 0, 0)]
    period = RETURN_PERIODS.train
    for visits in (
        labelled_first_visits(sessions, period),
        LabelledVisits(sessions).during(period),
    ):
        assert_rows(visits.select("bounces", "time_on_site", RETURN_LABEL), expected)


def test_progress_is_max_action_and_excludes_sessions_without_hits(sessions):
    assert_rows(
        progress_by_id(sessions, RETURN_PERIODS.train, ""), [("01100", 2), ("02100", 6)]
    )


def test_session_ids_collide_only_without_separator(sessions):
    assert_rows(progress_by_id(sessions, RETURN_PERIODS.evaluate, ""), [("123", 10)])
    assert_rows(
        progress_by_id(sessions, RETURN_PERIODS.evaluate, "-"),
        [("1-23", 2), ("12-3", 10)],
    )


def test_visit_spanning_midnight_is_merged_after_filling_nulls(sessions):
    assert_rows(
        progress_by_id(sessions, RETURN_PERIODS.score, "-"),
        [("04-100", 3), ("05-100", None)],
    )


def test_flatten_hits_numbers_hits_by_array_position(spark):
    df = frame(
        spark,
        "web_sessions",
        [session(actions=["007", " 3", "9" * 18, "9" * 19]), session(actions=[])],
    )
    assert collect_rows(flatten_hits(df).select("position", "action")) == [
        (1, 7),
        (2, None),
        (3, 10**18 - 1),
        (4, None),
    ]


def test_session_day_is_null_for_invalid_dates(spark):
    dates = ["20160229", "20170229", "2017-01-01", "201701011", "20170101 ", "", None]
    df = frame(spark, "web_sessions", [session(date=date) for date in dates])
    assert collect_rows(
        df.filter(isnotnull(S.session_day())).select("session_date")
    ) == [("20160229",)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it begins"):
        Period("20170201", "20170101")
