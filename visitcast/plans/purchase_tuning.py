"""Training diagnostics and tuning jobs for the purchase model."""

import itertools
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from visitcast.functions.periods import Period
from visitcast.ml.cells import aggregate_label_counts, replicate_per_value
from visitcast.ml.converged import Converged
from visitcast.ml.metrics import log_loss
from visitcast.ml.model import LogisticModel
from visitcast.ml.store import ModelStore, build_model_origin
from visitcast.ml.training import TrainingSet, mean_log_loss, objective
from visitcast.operators.features import PURCHASE_LABEL
from visitcast.plans.calendars import PURCHASE_PERIODS, Calendar
from visitcast.plans.purchase import (
    PURCHASE_MODEL,
    PURCHASE_SOLVER,
    build_shard_features,
)
from visitcast.sources.tables import read_table
from visitcast.workspace import create_small_dataframe

LONG_TRAINING_PERIOD = Period("20160801", "20170630")
VALIDATION_SHARDS = Period("20170201", "20170630")
CHANNEL_MODELS = "purchase_by_channel"
PARAM_GRID = {"learn_rate": (0.1, 1.0), "l1_reg": (0.1, 100.0), "l2_reg": (0.1, 100.0)}

# Floating-point sums depend on summation order, so treat losses within this relative tolerance as tied.
_LOSS_TIE_TOLERANCE = 1e-12


def purchase_training_curve(
    spark: SparkSession, data_dir: str, calendar: Calendar = PURCHASE_PERIODS
) -> DataFrame:
    """Return the training loss, evaluation loss and weight norm before training and after each step."""
    shards_df = read_table(spark, data_dir, "session_shards")
    training_set = TrainingSet.from_rows(
        build_shard_features(shards_df, calendar.train), PURCHASE_LABEL
    )
    step_models = LogisticModel.family(
        "step", dict(enumerate(PURCHASE_SOLVER.steps(training_set)))
    )

    eval_cells_df = aggregate_label_counts(
        build_shard_features(shards_df, calendar.evaluate), PURCHASE_LABEL
    )
    cells_df = training_set.cells.withColumn("part", lit("train")).unionByName(
        eval_cells_df.withColumn("part", lit("eval"))
    )
    scored_df = step_models.with_margin(
        replicate_per_value(cells_df, "step", range(PURCHASE_SOLVER.max_iterations + 1))
    )
    losses_df = (
        scored_df.groupBy("step").pivot("part", ["train", "eval"]).agg(mean_log_loss())
    )
    return losses_df.toDF("step", "train_log_loss", "eval_log_loss").join(
        step_models.summary(), "step"
    )


def purchase_option_search(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    validation: Period = VALIDATION_SHARDS,
) -> DataFrame:
    """Grid search the learning rate and L1/L2 penalties, and save the model with the lowest validation loss.

    All candidates share the same passes over the data. Ties go to the smallest hyperparameter values.
    """
    shards_df = read_table(spark, data_dir, "session_shards")
    candidates = list(itertools.product(*PARAM_GRID.values()))
    candidate_ids = range(len(candidates))

    def build_candidate_cells(period: Period) -> DataFrame:
        return replicate_per_value(
            aggregate_label_counts(
                build_shard_features(shards_df, period), PURCHASE_LABEL
            ),
            "candidate",
            candidate_ids,
        )

    param_values = zip(PARAM_GRID, zip(*candidates, strict=True), strict=True)
    solver = replace(
        PURCHASE_SOLVER,
        **{name: get(lit(list(values)), "candidate") for name, values in param_values},
    )
    models = solver.fit(
        TrainingSet.from_cells(
            build_candidate_cells(calendar.train), PURCHASE_LABEL, ["candidate"]
        )
    )

    losses = dict(
        log_loss(
            models.with_margin(build_candidate_cells(validation)), ["candidate"]
        ).collect()
    )
    if not losses:
        raise ValueError(f"There are no sessions in {validation} to choose a model by.")
    best_id = min(
        i
        for i in candidate_ids
        if math.isclose(losses[i], min(losses.values()), rel_tol=_LOSS_TIE_TOLERANCE)
    )
    best_solver = replace(
        PURCHASE_SOLVER, **dict(zip(PARAM_GRID, candidates[best_id], strict=True))
    )
    (store or ModelStore.fresh(spark)).save(
        PURCHASE_MODEL,
        models.member(best_id),
        build_model_origin(calendar.train, best_solver),
    )

    weight_norms = dict(models.summary().select("candidate", "weight_norm").collect())
    report_rows = [
        (*candidates[i], weight_norms[i], losses[i], i == best_id)
        for i in candidate_ids
    ]
    numeric_schema = ", ".join(
        f"{name} DOUBLE" for name in (*PARAM_GRID, "weight_norm", "log_loss")
    )
    return create_small_dataframe(
        spark, report_rows, f"{numeric_schema}, is_best BOOLEAN"
    )


def purchase_train_converged(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    period: Period = LONG_TRAINING_PERIOD,
) -> DataFrame:
    """Train the regularised purchase model to convergence, save it, and return its terms and final objective value."""
    features_df = build_shard_features(
        read_table(spark, data_dir, "session_shards"), period
    )
    training_set = TrainingSet.from_rows(features_df, PURCHASE_LABEL)
    penalties = {"l1_reg": PURCHASE_SOLVER.l1_reg, "l2_reg": PURCHASE_SOLVER.l2_reg}
    model = Converged(**penalties).fit(training_set)
    (store or ModelStore.fresh(spark)).save(
        PURCHASE_MODEL, model, build_model_origin(period, Converged(**penalties))
    )
    objective_col = lit(objective(model, training_set, **penalties)).alias("objective")
    return model.terms.select("feature", "feature_level", "weight", objective_col)


def purchase_models_by_channel(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    period: Period = LONG_TRAINING_PERIOD,
) -> DataFrame:
    """Train one purchase model per marketing channel, save them as a model family, and return their terms.

    All channels share the same passes over the data, and a large channel is distributed across all tasks.
    """
    features_df = build_shard_features(
        read_table(spark, data_dir, "session_shards"), period, "channel_grouping"
    )
    models = PURCHASE_SOLVER.fit(
        TrainingSet.from_rows(features_df, PURCHASE_LABEL, by=["channel_grouping"])
    )
    (store or ModelStore.fresh(spark)).save(
        CHANNEL_MODELS, models, build_model_origin(period, PURCHASE_SOLVER)
    )
    return models.weights()
