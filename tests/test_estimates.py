"""Tests that approximate results stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import collect_rows, run_sql, settings
from visitcast.operators import frequent
from visitcast.plans import monitoring, monitoring_sql, traffic, traffic_sql, words
from visitcast.workspace import create_small_dataframe


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def estimates_by_key(num_key_columns, result):
    """Map each row's leading key columns, which must be exact and unique, to its remaining estimate columns."""
    rows = collect_rows(result)
    estimates = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(estimates) == len(rows)
    return estimates


@pytest.mark.parametrize(
    ("job", "statement", "exact_columns"),
    [
        (traffic.approx_visitors_by_country, traffic_sql.EXACT_VISITORS_BY_COUNTRY, 3),
        (traffic.approx_rolling_visitors, traffic_sql.EXACT_ROLLING_VISITORS, 2),
    ],
    ids=["by country", "rolling"],
)
def test_distinct_visitors(spark, data_dir, job, statement, exact_columns):
    exact = estimates_by_key(exact_columns, run_sql(data_dir, statement))
    expected = {
        key: tuple(n and pytest.approx(n, rel=0.03, abs=1) for n in counts)
        for key, counts in exact.items()
    }
    assert estimates_by_key(exact_columns, job(spark, data_dir)) == expected


def test_roc_auc(spark, data_dir):
    exact = estimates_by_key(4, run_sql(data_dir, monitoring_sql.EXACT_ROC_AUC))
    expected = {key: (pytest.approx(auc, abs=0.005),) for key, (auc,) in exact.items()}
    assert estimates_by_key(4, monitoring.approx_roc_auc(spark, data_dir)) == expected


def test_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for channel, totals in collect_rows(
        run_sql(data_dir, "SELECT channel_grouping, totals FROM web_sessions")
    ):
        totals = totals or {}
        for measure in ("time_on_site", "pageviews"):
            groups[channel, totals.get("transactions") is not None, measure].append(
                totals.get(measure) or 0
            )

    estimates = estimates_by_key(
        4, traffic.approx_engagement_quantiles(spark, data_dir)
    )
    assert estimates.keys() == {
        (*group, len(values)) for group, values in groups.items()
    }
    for (*group, row_count), quantiles in estimates.items():
        values = np.array(groups[tuple(group)])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (values < quantile).sum() <= (probability + 0.001) * row_count + 1
            assert (values <= quantile).sum() >= (probability - 0.001) * row_count - 1


def assert_frequent(result_df, exact_weights, share, error):
    total_weight = sum(exact_weights.values())
    estimates = {
        value: estimate
        for value, estimate, reported_total in collect_rows(result_df)
        if reported_total == total_weight
    }
    assert {
        value
        for value, weight in exact_weights.items()
        if weight >= share * total_weight
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            (share - error) * total_weight
            <= estimate
            <= exact_weights[value]
            <= estimate + error * total_weight
        )


def test_frequent_words(spark, data_dir):
    query = "SELECT word, sum(word_count)::BIGINT FROM word_counts WHERE word NOT NULL AND word_count > 0 GROUP BY 1"
    exact = dict(collect_rows(run_sql(data_dir, query)))
    assert_frequent(
        words.approx_frequent_words(spark, data_dir), exact, share=1e-3, error=1e-4
    )


def test_frequent_value_is_retained_after_repeated_pruning_in_small_batches(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [(f"rare{index}", rng.randrange(1, 20)) for index in range(6000)] + [
        ("steady", 1)
    ] * 7000
    rng.shuffle(rows)
    exact_weights = Counter()
    for value, weight in rows:
        exact_weights[value] += weight

    monkeypatch.setattr(frequent, "_BUFFERED_ROWS", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result_df = frequent.find_frequent_values(
            create_small_dataframe(spark, rows, "word STRING, n INT"),
            "word",
            "n",
            0.1,
            0.02,
        )
    assert_frequent(result_df, exact_weights, 0.1, 0.02)
    assert result_df.first().estimate < exact_weights["steady"]
