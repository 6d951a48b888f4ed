"""Test model jobs whose weights are not fixed by a reference against the optimal fit and held-out accuracy."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import (
    fit_and_predict_margins,
    predict_margins,
    mean_log_loss,
    pairwise_auc,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    stop_before_publishing,
    write_day_tables,
)
from visitcast.functions.periods import Period
from visitcast.ml.store import ModelStore, ModelOriginMismatchError
from visitcast.operators.features import BASIC_FEATURES, RETURN_LABEL
from visitcast.plans import (
    experiments,
    monitoring,
    purchase,
    purchase_sql,
    purchase_tuning,
    return_buyers,
    return_studies,
    streams,
)
from visitcast.plans import shared_sql as sql
from visitcast.plans.calendars import PURCHASE_PERIODS
from visitcast.plans.return_buyers import PREDICTED
from visitcast.plans.steps import StepFailed
from visitcast.sources.datasets import Dataset
from visitcast.sources.tables import read_table
from visitcast.workspace import make_deterministic_name


def query_records(data_dir, source_sql, condition="true"):
    return run_sql(
        data_dir, f"SELECT * FROM {source_sql} WHERE {condition}"
    ).to_pylist()


def get_labels(rows, label_col=RETURN_LABEL):
    return np.array([row[label_col] for row in rows])


def load_terms(store, name):
    return store.load(name).terms.toArrow().to_pylist()


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def test_basic_model_matches_maximum_likelihood_fit(spark, data_dir, store):
    train_rows, eval_rows = (
        query_records(data_dir, sql.FIRST_VISITS, dates)
        for dates in (sql.TRAINING_DATES, sql.EVALUATION_DATES)
    )
    terms_df = return_buyers.return_basic_train(spark, data_dir, store)
    feature_values = {
        name: [row[name] for row in train_rows] for name in BASIC_FEATURES
    }
    scaling_stats = [
        (name, np.mean(values), np.std(values), len(train_rows))
        for name, values in feature_values.items()
    ]
    assert_rows(
        terms_df.drop("weight"),
        [("(intercept)", None, None, len(train_rows)), *scaling_stats],
    )

    terms = load_terms(store, "return_basic")
    optimal_loss = mean_log_loss(
        fit_and_predict_margins(train_rows, train_rows, BASIC_FEATURES, RETURN_LABEL),
        get_labels(train_rows),
    )
    assert mean_log_loss(
        predict_margins(terms, train_rows), get_labels(train_rows)
    ) == pytest.approx(optimal_loss, abs=1e-6)

    metrics_df = return_buyers.return_basic_evaluate(spark, data_dir, store).drop(
        "model_quality"
    )
    auc = pairwise_auc(predict_margins(terms, eval_rows), get_labels(eval_rows))
    assert_rows(metrics_df, [(auc, len(eval_rows), int(get_labels(eval_rows).sum()))])
    reference_auc = pairwise_auc(
        fit_and_predict_margins(train_rows, eval_rows, BASIC_FEATURES, RETURN_LABEL),
        get_labels(eval_rows),
    )
    assert auc == pytest.approx(reference_auc, abs=0.002)


def test_funnel_model_beats_numeric_baseline_and_scores_with_stored_weights(
    spark, data_dir, store
):
    periods = (
        ("", sql.TRAINING_DATES),
        ("", sql.EVALUATION_DATES),
        ("-", sql.SCORED_DATES),
    )
    train_rows, eval_rows, scoring_rows = (
        query_records(data_dir, sql.build_funnel_features_sql(*period))
        for period in periods
    )
    terms = (
        return_buyers.return_funnel_train(spark, data_dir, store).toArrow().to_pylist()
    )
    _, expected_terms = brute_force.build_design_matrix(
        train_rows,
        train_rows[:1],
        sql.FUNNEL_NUMERIC_FEATURES,
        sql.FUNNEL_CATEGORICAL_FEATURES,
    )
    assert_rows(
        [(term["feature"], term["feature_level"]) for term in terms], expected_terms
    )
    baseline_margins = fit_and_predict_margins(
        train_rows, train_rows, sql.FUNNEL_NUMERIC_FEATURES, RETURN_LABEL
    )
    assert mean_log_loss(
        predict_margins(terms, train_rows), get_labels(train_rows)
    ) < mean_log_loss(baseline_margins, get_labels(train_rows))

    auc = pairwise_auc(predict_margins(terms, eval_rows), get_labels(eval_rows))
    metrics_df = return_buyers.return_funnel_evaluate(spark, data_dir, store).drop(
        "model_quality"
    )
    assert_rows(metrics_df, [(auc, len(eval_rows), int(get_labels(eval_rows).sum()))])
    if get_labels(eval_rows).sum() >= 200:
        assert auc > pairwise_auc(
            fit_and_predict_margins(
                train_rows, eval_rows, sql.FUNNEL_NUMERIC_FEATURES, RETURN_LABEL
            ),
            get_labels(eval_rows),
        )

    predictions = collect_rows(
        return_buyers.return_funnel_predict(spark, data_dir, store)
    )
    probabilities = 1 / (1 + np.exp(-predict_margins(terms, scoring_rows)))
    assert_rows(
        predictions,
        [
            (int(p > 0.5), p, *row.values())
            for p, row in zip(probabilities, scoring_rows)
        ],
    )
    assert [row[0] for row in predictions] == sorted(
        (row[0] for row in predictions), reverse=True
    )
    if get_labels(scoring_rows).sum() >= 100:
        progress = [row["latest_ecommerce_progress"] or 0 for row in scoring_rows]
        assert (
            pairwise_auc(probabilities, get_labels(scoring_rows))
            >= pairwise_auc(progress, get_labels(scoring_rows)) - 0.03
        )


def test_larger_feature_sets_do_not_degrade_fit(spark, data_dir):
    train_rows, eval_rows = (
        query_records(data_dir, sql.build_funnel_features_sql("", d))
        for d in (sql.TRAINING_DATES, sql.EVALUATION_DATES)
    )
    result = {
        row.feature_set: row
        for row in return_studies.return_model_comparison(spark, data_dir).collect()
    }
    assert {(row.train_rows, row.eval_rows) for row in result.values()} == {
        (len(train_rows), len(eval_rows))
    }
    for name, numeric_features in {
        "basic": BASIC_FEATURES,
        "behaviour": sql.FUNNEL_NUMERIC_FEATURES,
    }.items():
        optimal_loss = mean_log_loss(
            fit_and_predict_margins(
                train_rows, train_rows, numeric_features, RETURN_LABEL
            ),
            get_labels(train_rows),
        )
        reference_auc = pairwise_auc(
            fit_and_predict_margins(
                train_rows, eval_rows, numeric_features, RETURN_LABEL
            ),
            get_labels(eval_rows),
        )
        assert result[name].train_log_loss == pytest.approx(optimal_loss, abs=1e-6)
        assert result[name].roc_auc == pytest.approx(reference_auc, abs=0.005)
    ordered_results = [result[name] for name in ("basic", "behaviour", "origin", "all")]
    for smaller, larger in zip(ordered_results, ordered_results[1:]):
        assert larger.train_log_loss <= smaller.train_log_loss
        assert (
            get_labels(eval_rows).sum() < 200
            or larger.roc_auc >= smaller.roc_auc - 0.03
        )


def test_backtest_does_not_leak_future_data(spark, data_dir):
    expected = []
    for month in return_studies.TEST_MONTHS:
        known_buyers_sql = f"{sql.RETURN_BUYERS} AND session_date < '{month}01'"
        visits_sql = f"(SELECT *, (full_visitor_id IN ({known_buyers_sql}))::INT AS known FROM {sql.FIRST_VISITS})"
        train_rows = query_records(
            data_dir,
            visits_sql,
            f"session_date >= '20160801' AND session_date < '{month}01'",
        )
        eval_rows = query_records(
            data_dir, visits_sql, f"starts_with(session_date, '{month}')"
        )
        auc = pairwise_auc(
            fit_and_predict_margins(train_rows, eval_rows, BASIC_FEATURES, "known"),
            get_labels(eval_rows),
        )
        counts = (
            len(train_rows),
            get_labels(train_rows, "known").sum(),
            len(eval_rows),
            get_labels(eval_rows).sum(),
        )
        expected.append((month, *counts, pytest.approx(auc, abs=0.005)))
    assert (
        sorted(collect_rows(return_studies.return_monthly_backtest(spark, data_dir)))
        == expected
    )


def test_month_without_history_has_counts_but_null_auc(spark, odd_dir):
    monthly_results = sorted(
        return_studies.return_monthly_backtest(
            spark, odd_dir, since="20170601"
        ).collect()
    )
    assert [row.roc_auc is None for row in monthly_results] == [True] * 6 + [False]
    assert all(row.eval_rows > 0 for row in monthly_results)


def test_converged_purchase_model_reports_correct_and_optimal_objective(
    spark, data_dir, store
):
    train_rows = query_records(
        data_dir,
        sql.build_purchase_features_sql(
            "session_shards", "table_suffix BETWEEN '20160801' AND '20170630'"
        ),
    )
    matrix, terms = brute_force.build_design_matrix(
        train_rows,
        train_rows,
        sql.PURCHASE_NUMERIC_FEATURES,
        sql.PURCHASE_CATEGORICAL_FEATURES,
    )
    labels = get_labels(train_rows, "label")

    result = purchase_tuning.purchase_train_converged(spark, data_dir, store).collect()
    weights = {(row.feature, row.feature_level): row.weight for row in result}
    assert weights.keys() == set(terms)
    actual_objective = brute_force.objective(
        matrix, labels, np.array([weights[term] for term in terms]), 0.1, 0.1
    )
    optimal_objective = brute_force.objective(
        matrix, labels, brute_force.fit_penalised(matrix, labels, 0.1, 0.1), 0.1, 0.1
    )
    assert [row.objective for row in result] == pytest.approx(
        [actual_objective] * len(terms), rel=1e-9
    )
    assert actual_objective == pytest.approx(optimal_objective, rel=2e-4)
    assert store.names() == ["purchase"]


def test_pageviews_baseline_matches_maximum_likelihood_fit(spark, odd_dir):
    train_rows, eval_rows = (
        query_records(odd_dir, source_sql)
        for source_sql in (purchase_sql.TRAINING_ROWS, purchase_sql.SCORING_ROWS)
    )
    margins = fit_and_predict_margins(train_rows, eval_rows, ["pageviews"], "label")
    labels = get_labels(eval_rows, "label")
    result = experiments.pageviews_baseline(spark, odd_dir).first()
    assert result.log_loss == pytest.approx(mean_log_loss(margins, labels), abs=1e-4)
    assert result.roc_auc == pytest.approx(pairwise_auc(margins, labels))


def test_row_budget_applies_only_when_exceeded(spark, odd_dir):
    labels = get_labels(query_records(odd_dir, purchase_sql.TRAINING_ROWS), "label")
    weights = {
        term["feature"]: term["weight"]
        for term in run_sql(odd_dir, purchase_sql.PURCHASE_TRAIN).to_pylist()
    }
    uncapped = (
        len(labels),
        len(labels),
        int(labels.sum()),
        weights["(intercept)"],
        weights["pageviews"],
    )
    assert_rows(purchase.purchase_train_capped(spark, odd_dir), [uncapped])

    capped = purchase.purchase_train_capped(spark, odd_dir, budget=100).first()
    assert (capped.available_rows, capped.train_rows) == (len(labels), 100)
    assert 0 < capped.train_purchases < labels.sum()
    assert capped.intercept < 0 < capped.pageviews_weight


def test_hyperparameter_search_stores_best_candidate(spark, odd_dir, store):
    best_df = purchase_tuning.purchase_option_search(spark, odd_dir, store).filter(
        "is_best"
    )
    assert_rows(
        store.load("purchase").summary().select("weight_norm"),
        collect_rows(best_df.select("weight_norm")),
    )


def test_purchase_job_can_rerun_after_interruption(spark, odd_dir):
    with stop_before_publishing():
        purchase.purchase_model_job(spark, odd_dir)
    for _ in range(2):
        assert_matches_sql(
            purchase.purchase_model_job(spark, odd_dir),
            odd_dir,
            purchase_sql.PURCHASE_MODEL_JOB,
        )
    dataset = Dataset.open(spark, make_deterministic_name("purchases", odd_dir))
    assert ModelStore.of(dataset).names() == ["purchase"]
    assert dataset.table_names() == [
        "purchase_metrics",
        "purchases_by_country",
        "purchases_by_visitor",
    ]


def test_return_buyer_job_can_rerun_after_interruption(spark, odd_dir, dataset):
    with stop_before_publishing(number=3):
        return_buyers.return_buyer_job(spark, odd_dir, dataset.name)
    summary_df = return_buyers.return_buyer_job(spark, odd_dir, dataset.name)
    store = ModelStore.of(dataset)
    assert store.names() == ["return_basic", "return_funnel"]

    def compute_expected_metrics(model_name, load_rows):
        train_rows, eval_rows = (
            load_rows(dates) for dates in (sql.TRAINING_DATES, sql.EVALUATION_DATES)
        )
        auc = pairwise_auc(
            predict_margins(load_terms(store, f"return_{model_name}"), eval_rows),
            get_labels(eval_rows),
        )
        return (
            model_name,
            len(train_rows),
            int(get_labels(train_rows).sum()),
            len(eval_rows),
            int(get_labels(eval_rows).sum()),
            auc,
        )

    scoring_rows = query_records(
        odd_dir, sql.build_funnel_features_sql("-", sql.SCORED_DATES)
    )
    predicted_buyer_count = int(
        (predict_margins(load_terms(store, "return_funnel"), scoring_rows) > 0).sum()
    )
    basic_metrics = compute_expected_metrics(
        "basic", lambda dates: query_records(odd_dir, sql.FIRST_VISITS, dates)
    )
    funnel_metrics = compute_expected_metrics(
        "funnel",
        lambda dates: query_records(odd_dir, sql.build_funnel_features_sql("", dates)),
    )
    assert_rows(
        summary_df.drop("model_quality"),
        [
            (*basic_metrics, None, None),
            (*funnel_metrics, len(scoring_rows), predicted_buyer_count),
        ],
    )
    files = sorted(dataset.table("scored_first_visits").inputFiles())
    written_predictions = [
        predicted
        for file in files
        for predicted in pq.read_table(file)[PREDICTED].to_pylist()
    ]
    assert written_predictions == [1] * predicted_buyer_count + [0] * (
        len(scoring_rows) - predicted_buyer_count
    )


@pytest.mark.parametrize(
    "job", [purchase.purchase_model_job, return_buyers.return_buyer_job]
)
def test_job_without_training_data_reports_failed_step_and_stores_nothing(
    spark, empty_dir, dataset, job
):
    with pytest.raises(
        StepFailed, match="train and store the .* model.*needs both labels"
    ):
        job(spark, empty_dir, dataset.name)
    assert (ModelStore.of(dataset).names(), dataset.table_names()) == ([], [])


def test_channel_models_are_stored_as_one_grouped_model(spark, odd_dir, store):
    weights_df = purchase_tuning.purchase_models_by_channel(spark, odd_dir, store)
    stored_model = store.load(purchase_tuning.CHANNEL_MODELS)
    assert stored_model.by == ("channel_grouping",)
    assert_rows(stored_model.weights(), collect_rows(weights_df))


def test_job_on_daily_shards_matches_sql_and_skips_out_of_range_shards(
    spark, odd_dir, dataset, tmp_path
):
    prefix = write_day_tables(
        odd_dir,
        tmp_path / "export",
        damaged=["20161231", "20170315", "intraday_20170115"],
    )
    report_df = purchase.purchase_model_job(
        spark, "unused", dataset.name, shards=prefix
    )
    assert_matches_sql(report_df, odd_dir, purchase_sql.PURCHASE_MODEL_JOB)


def test_training_on_catalog_tables_with_custom_hyperparameters(
    spark, odd_dir, dataset
):
    shards_df = read_table(spark, odd_dir, "session_shards")
    for day in ("20170101", "20170115", "20170131"):
        dataset.write(
            f"days_{day}",
            shards_df.filter(shards_df.table_suffix == day).drop("table_suffix"),
        )
    solver = replace(
        purchase.PURCHASE_SOLVER,
        max_iterations=2,
        learn_rate=1.0,
        l1_reg=3.0,
        l2_reg=7.0,
    )
    terms_df = purchase.purchase_train(
        spark, "unused", solver=solver, shards=f"{dataset.name}.days_"
    )
    expected_sql = sql.build_gradient_descent_sql(
        purchase_sql.TRAINING_ROWS, 2, 1.0, 3.0, 7.0
    )
    assert_matches_sql(
        terms_df, odd_dir, f"SELECT {sql.TERM_COLUMNS} FROM {expected_sql}"
    )


def test_stored_model_is_reusable_by_name_but_rejected_on_origin_mismatch(
    spark, odd_dir, store
):
    purchase.purchase_train(spark, odd_dir, store)
    february_options = {
        "calendar": replace(PURCHASE_PERIODS, train=Period.of_month("201702"))
    }
    for overrides in (
        february_options,
        {"solver": replace(purchase.PURCHASE_SOLVER, l1_reg=0.2)},
    ):
        with pytest.raises(ModelOriginMismatchError, match="20170131"):
            purchase.purchase_evaluate(spark, odd_dir, store, **overrides)

    ranking_df = purchase.purchases_by_visitor(
        spark, odd_dir, store, **february_options, model_name="purchase"
    )
    assert collect_rows(ranking_df) == collect_rows(
        run_sql(odd_dir, purchase_sql.PURCHASES_BY_VISITOR)
    )
    scoring_sql = sql.build_scoring_sql(
        sql.build_purchase_features_sql("web_sessions"),
        sql.build_gradient_descent_sql(purchase_sql.TRAINING_ROWS),
    )
    expected = collect_rows(run_sql(odd_dir, f"SELECT sum(p) FROM {scoring_sql}"))
    for job in (
        monitoring.purchase_quality_by_country,
        streams.stream_purchase_scoring,
    ):
        report_df = job(spark, odd_dir, model_name="purchase", store=store)
        assert_rows(report_df.selectExpr("sum(expected_purchases)"), expected)


def test_fresh_store_logs_its_path(spark, caplog):
    with caplog.at_level(logging.INFO, "visitcast"):
        assert ModelStore.fresh(spark).folder in caplog.text
