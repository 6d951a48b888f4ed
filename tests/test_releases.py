"""Test promotion, serving and recalibration of a named model, and the next-purchase job."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.brute_force import (
    fit_and_predict_margins,
    predict_margins,
    mean_log_loss,
    pairwise_auc,
)
from tests.odd_tables import make_edge_case_sessions
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    stop_before_publishing,
    write_day_tables,
    write_table,
)
from visitcast.cli import main
from visitcast.functions.periods import next_month, iter_months
from visitcast.ml.store import ModelStore
from visitcast.operators.history import HISTORY_LABEL, HORIZON_SECONDS
from visitcast.plans import next_purchase, releases, releases_sql
from visitcast.plans import shared_sql as sql
from visitcast.plans.next_purchase_sql import VISITOR_HISTORY_FEATURES
from visitcast.plans.steps import StepFailed
from visitcast.streaming.runner import StreamRun


def shard_rows_sql(first_suffix, last_suffix):
    return sql.build_purchase_features_sql(
        "session_shards", f"table_suffix BETWEEN '{first_suffix}' AND '{last_suffix}'"
    )


def expected_promotions(data_dir, months):
    """Yield the expected promotion decision for each month, training each model independently."""
    champion = champion_month = None
    columns = "label, os, is_mobile, country, pageviews"
    for month in months:
        train_sql, eval_sql = (
            shard_rows_sql(f"{shard_month}01", f"{shard_month}31")
            for shard_month in (month, next_month(month))
        )
        train_rows, eval_rows = (
            run_sql(data_dir, f"SELECT {columns} FROM {source_sql}").to_pylist()
            for source_sql in (train_sql, eval_sql)
        )
        is_trainable = len({row["label"] for row in train_rows}) == 2
        challenger = (
            run_sql(
                data_dir, f"FROM {sql.build_gradient_descent_sql(train_sql)}"
            ).to_pylist()
            if is_trainable
            else None
        )
        labels = [row["label"] for row in eval_rows]
        challenger_auc, champion_auc = (
            terms and pairwise_auc(predict_margins(terms, eval_rows), labels)
            for terms in (challenger, champion)
        )
        if promoted := is_trainable and (
            champion is None
            or (challenger_auc is not None and challenger_auc > champion_auc + 1e-12)
        ):
            champion, champion_month = challenger, month
        yield month, len(train_rows), len(
            eval_rows
        ), challenger_auc, champion_auc, promoted, champion_month


def test_promotions_match_reference_after_interruptions_and_skip_out_of_range_shards(
    spark, odd_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "models"))
    prefix = write_day_tables(
        odd_dir,
        tmp_path / "export",
        damaged=["20160731", "20170901", "intraday_20170115"],
    )
    expected = list(expected_promotions(odd_dir, iter_months("201608", "201707")))
    assert 1 < sum(row[5] for row in expected) < sum(row[1] > 0 for row in expected)

    # Interrupt between recording the first promotion and applying it, then again just after it is applied.
    for _ in range(2):
        with stop_before_publishing(number=2):
            releases.purchase_promotion_job(spark, "unused", store, prefix)
    for _ in range(2):
        assert_rows(
            releases.purchase_promotion_job(spark, "unused", store, prefix), expected
        )
    _, version, origin = store.release("purchase")
    assert version == sum(row[5] for row in expected)
    assert (origin["first"], origin["learn_rate"]) == (f"{expected[-1][6]}01", 0.1)


def test_empty_input_produces_no_promotions_or_calibration_bins(spark, empty_dir):
    history_df = releases.purchase_promotion_job(spark, empty_dir, last_month="201609")
    assert_rows(
        history_df,
        [(month, 0, 0, None, None, False, None) for month in ("201608", "201609")],
    )
    assert releases.purchase_recalibration(spark, empty_dir).collect() == []


def test_serving_resumes_without_rescoring_and_retrains_when_options_change(
    spark, odd_dir, tmp_path
):
    run = StreamRun(str(tmp_path / "job"))
    store = ModelStore(spark, str(tmp_path / "job" / "models"))
    # Interrupt after the second model is stored but before its release is recorded.
    with stop_before_publishing(number=5):
        releases.purchase_serving_job(spark, odd_dir, run)
    assert_matches_sql(
        releases.purchase_serving_job(spark, odd_dir, run),
        odd_dir,
        releases_sql.PURCHASE_SERVING_JOB,
    )

    output_path = str(tmp_path / "report")
    options = [
        "--run",
        run.folder,
        "--next-max-iterations",
        "1",
        "--output",
        output_path,
    ]
    assert main(["purchase_serving_job", odd_dir, *options]) == 0
    assert (
        store.release("purchase").version,
        store.origin("purchase")["max_iterations"],
    ) == (3, 1)
    assert_matches_sql(
        spark.read.parquet(output_path), odd_dir, releases_sql.PURCHASE_SERVING_JOB
    )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_calibration_bins_match_exact_pool_adjacent_violators(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_counts, eval_counts = (
        sorted(
            collect_rows(
                run_sql(
                    data_dir,
                    f"SELECT round(p, 10), sum(label)::INT, count(*) FROM {scoring_sql} GROUP BY 1",
                )
            )
        )
        for period in (("20160801", "20170630"), ("20170701", "20170801"))
        for scoring_sql in [
            sql.build_scoring_sql(
                shard_rows_sql(*period), sql.build_model_terms_sql("purchase_live")
            )
        ]
    )
    bins, start = [], 0
    while start < len(train_counts):
        rates = list(
            map(
                Fraction,
                *np.cumsum(
                    [row[1:] for row in train_counts[start:]], axis=0
                ).T.tolist(),
            )
        )
        end = start + len(rates) - rates[::-1].index(min(rates))
        bins.append(
            (
                train_counts[start][0],
                float(min(rates)),
                sum(row[2] for row in train_counts[start:end]),
            )
        )
        start = end

    expected = []
    for bin_number, (lower_bound, calibrated_prob, train_row_count) in enumerate(
        bins, start=1
    ):
        bin_rows = [
            row
            for row in eval_counts
            if max(sum(score_bin[0] <= row[0] for score_bin in bins), 1) == bin_number
        ]
        raw_probs, positives, totals = np.array(bin_rows).reshape(-1, 3).T
        squared_errors = (
            float((positives * (1 - prob) ** 2 + (totals - positives) * prob**2).sum())
            for prob in (raw_probs, calibrated_prob)
        )
        expected.append(
            (
                bin_number,
                lower_bound,
                calibrated_prob,
                train_row_count,
                int(totals.sum()),
                int(positives.sum()),
                *squared_errors,
            )
        )
    assert_rows(releases.purchase_recalibration(spark, data_dir), expected)


def test_history_features_match_sql_across_time_buckets(spark, tmp_path):
    rng = random.Random(1)
    start_times = [
        bucket * HORIZON_SECONDS + offset
        for bucket in (-1, 0, 1, 2, 5, 6, 9)
        for offset in (-1, 0, 1, 70_000)
    ]
    rows = [
        row | {"visit_start_time": rng.choice(start_times)}
        for row in make_edge_case_sessions(900, 1)
    ]
    write_table(tmp_path, "web_sessions", rows)
    assert_matches_sql(
        next_purchase.visitor_history_features(spark, str(tmp_path)),
        tmp_path,
        VISITOR_HISTORY_FEATURES,
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_next_purchase_model_is_optimal_on_visits_with_mature_labels(
    spark, request, dataset, folder
):
    data_dir = request.getfixturevalue(folder)

    def load_visits(start_date, end_date, condition=f"{HISTORY_LABEL} IS NOT NULL"):
        time_filter = f"visit_start_time >= epoch(DATE '{start_date}') AND visit_start_time < epoch(DATE '{end_date}')"
        rows = run_sql(
            data_dir,
            f"FROM ({VISITOR_HISTORY_FEATURES}) WHERE {time_filter} AND {condition}",
        ).to_pylist()
        return rows, [row[HISTORY_LABEL] for row in rows]

    (train_rows, train_labels), (eval_rows, eval_labels) = load_visits(
        "2016-08-01", "2017-04-01"
    ), load_visits("2017-05-01", "2017-07-01")
    result_df = next_purchase.next_purchase_job(spark, data_dir, dataset.name)
    terms = (
        result_df.selectExpr(
            "*", "IF(feature = '(intercept)', 'intercept', 'numeric') AS kind"
        )
        .toArrow()
        .to_pylist()
    )
    features = list(train_rows[0])[2:-1]
    assert sorted(term["feature"] for term in terms) == [
        "(intercept)",
        *sorted(features),
    ]
    optimal_loss = mean_log_loss(
        fit_and_predict_margins(train_rows, train_rows, features, HISTORY_LABEL),
        train_labels,
    )
    assert mean_log_loss(
        predict_margins(terms, train_rows), train_labels
    ) == pytest.approx(optimal_loss, abs=1e-4)
    auc = pairwise_auc(
        1 / (1 + np.exp(-predict_margins(terms, eval_rows))), eval_labels
    )
    assert_rows(
        result_df.select("train_rows", "eval_rows", "roc_auc").distinct(),
        [(len(train_rows), len(eval_rows), auc)],
    )
    assert dataset.table("visit_histories_scored").count() == len(
        load_visits("2017-07-01", "2017-08-02", "true")[0]
    )


@pytest.mark.parametrize(
    "job", [releases.purchase_serving_job, next_purchase.next_purchase_job]
)
def test_rejects_empty_training_input(spark, empty_dir, job):
    with pytest.raises(StepFailed, match="needs both labels"):
        job(spark, empty_dir)
