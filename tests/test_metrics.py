"""Tests for model metrics against manually computed values and brute-force pairwise comparisons."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import pairwise_auc
from tests.support import assert_rows, collect_rows
from visitcast.functions.scores import model_quality
from visitcast.ml.metrics import (
    METRICS,
    calibration,
    lift_by_decile,
    measure,
    threshold_curve,
)
from visitcast.ml.model import MARGIN
from visitcast.ml.roc import estimate_roc_auc, margin_roc_auc, roc_auc
from visitcast.workspace import create_small_dataframe


def make_scored_df(spark, margins, labels):
    rows = [(float(margin), label, 1 - label) for margin, label in zip(margins, labels)]
    return create_small_dataframe(
        spark, rows, f"{MARGIN} DOUBLE, positives BIGINT, negatives BIGINT"
    )


def logits(*probabilities):
    return [math.log(p / (1 - p)) for p in probabilities]


def test_metrics_match_manually_computed_values(spark):
    scored_df = make_scored_df(
        spark, logits(0.9, 0.6, 0.6, 0.5, 0.2, 0.1), [1, 0, 1, 1, 0, 0]
    )
    log_loss = -math.log(0.9 * 0.4 * 0.6 * 0.5 * 0.8 * 0.9) / 6
    assert_rows(
        measure(scored_df).select(*METRICS),
        [(2 / 3, 2 / 3, 2 / 3, 2 / 3, log_loss, 5 / 6)],
    )


def test_undefined_metrics_are_null_and_log_loss_is_clipped(spark):
    assert collect_rows(measure(make_scored_df(spark, [], [])).select(*METRICS)) == [
        (None,) * 6
    ]
    single_class_metrics = measure(make_scored_df(spark, [-1000], [1])).select(*METRICS)
    assert_rows(single_class_metrics, [(None, 0.0, 0.0, 0.0, -math.log(1e-15), None)])


def test_model_quality_thresholds_are_exclusive(spark):
    auc_df = create_small_dataframe(
        spark,
        [(auc,) for auc in (0.91, 0.9, 0.8, 0.7, 0.6, None, math.nan)],
        "roc_auc DOUBLE",
    )
    grades = [grade for (grade,) in collect_rows(auc_df.select(model_quality()))]
    assert grades == ["good", "fair", "decent", "not great", "poor", "poor", "poor"]


BLOCK_EDGES = [
    sign * 2**bits + offset
    for sign in (-1, 1)
    for bits in (0, 22, 44)
    for offset in (-1, 0, 1)
]
SCORES = st.sampled_from(BLOCK_EDGES) | st.integers(-(2**63), 2**63 - 1)
ROW_COUNTS = st.sampled_from([0, 1, 2, 10**12])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(SCORES, st.tuples(ROW_COUNTS, ROW_COUNTS), min_size=8))
def test_roc_auc_is_exact_for_any_scores_and_counts(spark, counts):
    rows = [(score, *class_counts) for score, class_counts in counts.items()]
    twice_u_statistic = sum(
        p * n * ((pos_score > neg_score) + (pos_score >= neg_score))
        for pos_score, p, _ in rows
        for neg_score, _, n in rows
    )
    num_pairs = sum(p for _, p, _ in rows) * sum(n for _, _, n in rows)
    auc_df = roc_auc(
        create_small_dataframe(
            spark, rows, "score BIGINT, positives BIGINT, negatives BIGINT"
        )
    )
    assert_rows(
        auc_df.select("roc_auc"),
        [(twice_u_statistic / (2 * num_pairs) if num_pairs else None,)],
    )


def test_margin_roc_auc_preserves_ranking_when_probabilities_saturate(spark):
    assert (
        margin_roc_auc(make_scored_df(spark, [-90, -80, 80, 90], [0, 1, 0, 1]))
        .first()
        .roc_auc
        == 0.75
    )


@pytest.mark.parametrize(
    "spread", [1.0, 1e-6], ids=["spread out", "crowded into one bin"]
)
def test_estimated_roc_auc_is_within_tolerance(spark, spread):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(3000)]
    margins = [spread * rng.gauss(label) for label in labels]
    estimate = (
        estimate_roc_auc(make_scored_df(spark, margins, labels), tolerance=0.001)
        .first()
        .roc_auc
    )
    assert estimate == pytest.approx(pairwise_auc(margins, labels), abs=0.001)


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    curve = threshold_curve(make_scored_df(spark, [0, -1000, 1000], [1, 1, 0]))
    counts = {
        percent: tuple(confusion_counts)
        for percent, *confusion_counts in collect_rows(curve.select(curve.columns[:5]))
    }
    assert counts == {
        percent: (1, 1, 1, 0) if percent < 50 else (0, 1, 2, 0)
        for percent in range(1, 100)
    }


def test_calibration_assigns_probability_one_to_last_bin(spark):
    assert_rows(
        calibration(make_scored_df(spark, [1000, -1000], [1, 0])),
        [(9, 1, 1, 1.0, 1.0), (0, 1, 0, 0.0, 0.0)],
    )


def test_tied_scores_share_decile_and_lift_is_null_without_positives(spark):
    margins = [3, 2, 2, 2, 1]
    expected = [(1, 1, 1, 2.5, 0.5), (3, 3, 1, 5 / 6, 1.0), (9, 1, 0, 0.0, 1.0)]
    assert_rows(
        lift_by_decile(make_scored_df(spark, margins, [1, 1, 0, 0, 0])), expected
    )
    assert_rows(
        lift_by_decile(make_scored_df(spark, [1], [0])), [(1, 1, 0, None, None)]
    )
