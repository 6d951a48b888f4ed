"""Test feature encoding, both solvers, scoring and the model store."""

import numpy as np
import pytest
from pyspark.sql.functions import array

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    stop_before_publishing,
)
from visitcast.ml import descent
from visitcast.ml.converged import Converged
from visitcast.ml.descent import ConstantRate
from visitcast.ml.encoding import Encoding
from visitcast.ml.store import ModelStore
from visitcast.ml.training import TrainingSet, InvalidTrainingDataError, objective
from visitcast.operators import joins
from visitcast.operators.features import build_purchase_features
from visitcast.plans import purchase, purchase_sql, purchase_tuning, purchase_tuning_sql
from visitcast.plans.shared_sql import (
    PURCHASE_CATEGORICAL_FEATURES,
    PURCHASE_NUMERIC_FEATURES,
)
from visitcast.sources.tables import read_table
from visitcast.workspace import create_small_dataframe

ONE_STEP = ConstantRate(max_iterations=1, learn_rate=0.1, l1_reg=0.1, l2_reg=0.1)


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (-1, "", 0),
        (-1, "a", 1),
        (1, None, 1),
        (1, None, 1),
        (50, "skipped", None),
    ]
    return create_small_dataframe(spark, values, "x BIGINT, text STRING, bought INT")


@pytest.fixture(scope="module")
def model(rows):
    return ONE_STEP.fit(TrainingSet.from_rows(rows, "bought"))


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir):
    return build_purchase_features(read_table(spark, odd_dir, "web_sessions"))


def optimal_objective(df, l1_reg, l2_reg):
    records = df.toArrow().to_pylist()
    matrix, _ = brute_force.build_design_matrix(
        records, records, PURCHASE_NUMERIC_FEATURES, PURCHASE_CATEGORICAL_FEATURES
    )
    labels = np.array([record["label"] for record in records])
    weights = brute_force.fit_penalised(matrix, labels, l1_reg, l2_reg)
    return brute_force.objective(matrix, labels, weights, l1_reg, l2_reg)


def test_single_gradient_step_matches_hand_computed_weights(model):
    expected = [("(intercept)", None, 0.025), ("x", None, 0.0225)]
    expected += [("text", "", -0.01), ("text", "a", 0.01), ("text", None, 0.0225)]
    assert_rows(model.weights(), [(*term, 4) for term in expected])


def test_scoring_matches_columns_by_name_and_ignores_unknown_values(spark, model):
    df = create_small_dataframe(
        spark,
        [("new", "kept", None), (None, "kept", 1)],
        "text STRING, other STRING, x BIGINT",
    )
    scored_df = model.predict(df, threshold=0.51)
    assert scored_df.columns == [
        "text",
        "other",
        "x",
        "predicted_bought",
        "predicted_bought_prob",
    ]
    expected = [
        ("kept", 0, 1 / (1 + np.exp(-0.025))),
        ("kept", 1, 1 / (1 + np.exp(-0.07))),
    ]
    assert_rows(scored_df.drop("text", "x"), expected)


def test_scoring_avoids_python_udfs_and_shuffles(spark, model):
    plan = get_physical_plan(
        model.predict(spark.range(9).selectExpr("id AS x", "string(id) AS text"))
    )
    assert not any(
        operator in plan for operator in ("Python", "Exchange", "Join", "from_json")
    )


def test_rejects_missing_feature_column(model, rows):
    with pytest.raises(ValueError, match=r"lacks the feature columns \['text'\]"):
        model.predict(rows.drop("text"))


@pytest.mark.parametrize("condition", ["false", "bought = 1", "bought = 0"])
def test_rejects_input_without_both_classes(rows, condition):
    with pytest.raises(InvalidTrainingDataError):
        Converged().fit(TrainingSet.from_rows(rows.filter(condition), "bought"))


def test_rejects_invalid_labels_and_unsupported_feature_types(rows):
    with pytest.raises(Exception, match="must be 0 or 1, not -1"):
        TrainingSet.from_rows(rows.filter("x < 50"), "x")
    with pytest.raises(ValueError, match="no label column"):
        TrainingSet.from_rows(rows)
    with pytest.raises(ValueError, match="array<bigint>"):
        TrainingSet.from_rows(rows.withColumn("x", array("x")), "bought")


def test_scaling_stats_are_accurate_for_large_constant_and_missing_values(spark):
    large_values = [1_500_000_000 + offset for offset in (0, 0, 0, 0, 1, 1, 5)]
    values = [
        (number, 0.1, None, float("nan") if number % 2 else 2.0)
        for number in large_values
    ]
    df = create_small_dataframe(
        spark, values, "huge LONG, `a b.c` DOUBLE, missing INT, nan DOUBLE"
    )
    encoding = Encoding.learn_from_rows(df)
    scaling_stats_df = encoding.terms.frame.filter("kind = 'numeric'").select(
        "feature", "feature_stddev", "train_rows"
    )
    assert {name: stats for name, *stats in collect_rows(scaling_stats_df)} == {
        "huge": [pytest.approx(np.std(large_values), rel=1e-6), 7],
        "a b.c": [0.0, 7],
        "missing": [None, 0],
        "nan": [0.0, 4],
    }


def test_per_group_model_matches_standalone_model(odd_rows):
    solver = ConstantRate(max_iterations=2, learn_rate=0.5, l1_reg=1.0, l2_reg=2.0)
    grouped_model = solver.fit(TrainingSet.from_rows(odd_rows, by=["is_mobile"]))
    standalone_model = solver.fit(
        TrainingSet.from_rows(odd_rows.filter("is_mobile IS NULL").drop("is_mobile"))
    )
    assert_rows(grouped_model.member(None).table, collect_rows(standalone_model.table))


@pytest.mark.parametrize(
    ("l1_reg", "l2_reg"), [(0.0, 0.0), (0.1, 0.1), (5.0, 0.0), (0.0, 20.0)]
)
def test_solver_converges_to_optimal_objective(odd_rows, l1_reg, l2_reg):
    training_set = TrainingSet.from_rows(odd_rows)
    actual_objective = objective(
        Converged(l1_reg, l2_reg).fit(training_set), training_set, l1_reg, l2_reg
    )
    assert actual_objective == pytest.approx(
        optimal_objective(odd_rows, l1_reg, l2_reg), rel=1e-4
    )


def test_evaluation_matches_sql_when_vocabulary_is_too_large_to_collect(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HELD_ROWS", 5)
    assert_matches_sql(
        purchase.purchase_evaluate(spark, odd_dir),
        odd_dir,
        purchase_sql.PURCHASE_EVALUATE,
    )


def test_grouped_training_matches_sql_when_model_is_too_large_to_inline(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(descent, "MAX_ARRAY_WEIGHTS", 3)
    monkeypatch.setattr(joins, "MAX_INLINE_ROWS", 3)
    weights_df = purchase_tuning.purchase_models_by_channel(spark, odd_dir)
    assert_matches_sql(
        weights_df, odd_dir, purchase_tuning_sql.PURCHASE_MODELS_BY_CHANNEL
    )


def test_unpenalised_fit_matches_for_collected_and_distributed_vocabulary(
    odd_rows, monkeypatch
):
    collected_model = Converged().fit(TrainingSet.from_rows(odd_rows))
    monkeypatch.setattr(joins, "MAX_HELD_ROWS", 5)
    distributed_model = Converged().fit(TrainingSet.from_rows(odd_rows))
    assert (
        collected_model.encoding.terms.held is not None
        and distributed_model.encoding.terms.held is None
    )
    predictions_df = distributed_model.predict(
        collected_model.predict(odd_rows).withColumnRenamed(
            "predicted_label_prob", "expected"
        )
    )
    assert (
        predictions_df.selectExpr("max(abs(predicted_label_prob - expected))").first()[
            0
        ]
        < 1e-9
    )


def test_non_convergence_is_logged(odd_rows, caplog):
    Converged(max_iterations=1).fit(TrainingSet.from_rows(odd_rows))
    assert "before it converged" in caplog.text


def test_stored_model_loads_unchanged_in_new_session(spark, model, tmp_path):
    ModelStore(spark, str(tmp_path)).save("shop", model)
    loaded_model = ModelStore(spark.newSession(), str(tmp_path)).load("shop")
    assert loaded_model.label == "bought"
    assert sorted(collect_rows(loaded_model.table), key=repr) == sorted(
        collect_rows(model.table), key=repr
    )
    with pytest.raises(LookupError):
        ModelStore(spark, str(tmp_path)).load("other")


def test_model_overwrite_is_atomic(spark, model, rows, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    replacement_model = ONE_STEP.fit(TrainingSet.from_rows(rows.drop("text"), "bought"))
    store.save("shop", model)
    for name in ("shop", "unfinished"):
        with stop_before_publishing():
            store.save(name, replacement_model)
    assert_rows(store.load("shop").terms, collect_rows(model.terms))
    store.save("shop", replacement_model)
    assert_rows(store.load("shop").terms, collect_rows(replacement_model.terms))
    assert store.names() == ["shop"]
