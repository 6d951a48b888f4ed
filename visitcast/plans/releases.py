"""Lifecycle jobs for a named purchase model: promotion, serving and probability recalibration."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from visitcast.functions import sessions as S
from visitcast.functions.periods import Period, next_month, iter_months
from visitcast.functions.sessions import TABLE_SUFFIX_COL, VISITOR_COL
from visitcast.ml.cells import POSITIVES, cell_row_count, rows_to_cells
from visitcast.ml.descent import ConstantRate
from visitcast.ml.metrics import measure, score_cells
from visitcast.ml.model import MARGIN, LogisticModel
from visitcast.ml.recalibration import calibration_gain_by_band, fit_isotonic_bands
from visitcast.ml.store import ModelStore, build_model_origin
from visitcast.ml.training import TrainingSet
from visitcast.operators.features import PURCHASE_LABEL, build_purchase_features
from visitcast.plans.calendars import PURCHASE_PERIODS
from visitcast.plans.monitoring import LIVE, load_named_model
from visitcast.plans.purchase import (
    PURCHASE_MODEL,
    PURCHASE_SOLVER,
    fit_purchase_model,
    build_shard_features,
)
from visitcast.plans.purchase_tuning import LONG_TRAINING_PERIOD, VALIDATION_SHARDS
from visitcast.plans.steps import step
from visitcast.sources.shards import read_session_shards, write_shards
from visitcast.sources.tables import read_table, stream_table
from visitcast.sources.versioned import VersionedTable
from visitcast.streaming.runner import StreamRun
from visitcast.streaming.serving import ServedModel
from visitcast.workspace import make_unique_path, create_small_dataframe

REPLACEMENT_SOLVER = ConstantRate(
    max_iterations=20, learn_rate=1.0, l1_reg=1.0, l2_reg=10.0
)

_MONTH = "shard_month"
_DECISIONS_SCHEMA = """train_month STRING, train_rows BIGINT, test_rows BIGINT, challenger_auc DOUBLE, champion_auc DOUBLE,
    promoted BOOLEAN, serving_month STRING"""


class ChallengerModels:
    """One purchase model per month, each evaluated on the following month. All models share the same data passes.

    ``shards`` must contain the final shards for ``months`` and for the month after the last one.
    """

    def __init__(self, shards: DataFrame, months: list[str], solver: ConstantRate):
        training_set = TrainingSet.from_rows(
            build_purchase_features(shards, S.shard_month()), PURCHASE_LABEL, [_MONTH]
        )
        self._cells = training_set.cells
        self._family = solver.fit(training_set)
        monthly_counts = (
            self._cells.groupBy(_MONTH)
            .agg(F.sum(cell_row_count()), F.sum(POSITIVES))
            .collect()
        )
        self.rows = {month: row_count for month, row_count, _ in monthly_counts}
        self._trainable = {
            month
            for month, row_count, purchase_count in monthly_counts
            if 0 < purchase_count < row_count
        }

        test_to_train_month = {
            next_month(month): month for month in months if month in self._trainable
        }
        test_cells = self._cells.filter(col(_MONTH).isin(*test_to_train_month)).replace(
            test_to_train_month, subset=[_MONTH]
        )
        self.areas = dict(
            measure(self._family.with_margin(test_cells), [_MONTH])
            .select(_MONTH, "roc_auc")
            .collect()
        )

    def __contains__(self, month: str) -> bool:
        return month in self._trainable

    def model(self, month: str) -> LogisticModel:
        """Return the challenger trained on ``month``, whose data must contain both classes."""
        return self._family.member(month)

    def area_of(self, model: LogisticModel, month: str) -> float | None:
        """Compute the ROC AUC of ``model`` on the given month."""
        return (
            measure(model.with_margin(self._cells.filter(col(_MONTH) == month)))
            .first()
            .roc_auc
        )


def purchase_promotion_job(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    shards: str | None = None,
    first_month: str = "201608",
    last_month: str = "201707",
    model_name: str = PURCHASE_MODEL,
    solver: ConstantRate = PURCHASE_SOLVER,
) -> DataFrame:
    """Train a challenger for each month and promote it if it beats the champion's ROC AUC on the next month.

    Reads the daily tables under the ``shards`` prefix. If no prefix is given, ``session_shards`` is first written
    out as daily tables. Decisions are appended to a history table in the store, which is returned. Recorded
    decisions are final, and each promotion is recorded before it is applied, so a rerun completes an interrupted one.
    """
    store = store or ModelStore.fresh(spark)
    history = VersionedTable(
        spark,
        f"{store.path(model_name)}/promotions",
        schema=StructType.fromDDL(_DECISIONS_SCHEMA),
    )
    last_decision = history.read().orderBy(desc("train_month")).first()
    months = [
        month
        for month in iter_months(first_month, last_month)
        if not last_decision or month > last_decision.train_month
    ]
    if (
        last_decision
        and last_decision.promoted
        and _get_champion_train_month(store, model_name) != last_decision.train_month
    ):
        months.insert(0, last_decision.train_month)
    if not months:
        return history.read()

    with step("train the challengers"):
        prefix = shards or _write_daily_shards(
            read_table(spark, data_dir, "session_shards")
        )
        periods = map(Period.of_month, [*months, next_month(months[-1])])
        challengers = ChallengerModels(
            read_session_shards(spark, data_dir, prefix, *periods), months, solver
        )
    for month in months:
        with step(f"decide on the challenger of {month}"):
            if (
                last_decision and month == last_decision.train_month
            ) or _decide_promotion(month, challengers, store, model_name, history):
                store.save(
                    model_name,
                    challengers.model(month),
                    build_model_origin(Period.of_month(month), solver),
                )
    return history.read()


def _write_daily_shards(shards: DataFrame) -> str:
    return write_shards(
        shards, make_unique_path(shards.sparkSession, "shards"), "sessions"
    )


def _get_champion_train_month(store: ModelStore, model_name: str) -> str | None:
    return (store.origin(model_name) or {}).get("last", "")[:6] or None


def _decide_promotion(
    month: str,
    challengers: ChallengerModels,
    store: ModelStore,
    model_name: str,
    history: VersionedTable,
) -> bool:
    """Evaluate the champion on the next month, record the decision, and return whether to promote the challenger."""
    test_month = next_month(month)
    has_champion = store.origin(model_name) is not None
    challenger_auc = challengers.areas.get(month)
    champion_auc = (
        challengers.area_of(store.load(model_name), test_month)
        if has_champion
        else None
    )
    promoted = month in challengers and (
        not has_champion
        or (
            None not in (challenger_auc, champion_auc) and challenger_auc > champion_auc
        )
    )
    row_counts = (
        challengers.rows.get(shard_month, 0) for shard_month in (month, test_month)
    )
    decision = (
        month,
        *row_counts,
        challenger_auc,
        champion_auc,
        promoted,
        month if promoted else _get_champion_train_month(store, model_name),
    )
    history.append(create_small_dataframe(store.spark, [decision], _DECISIONS_SCHEMA))
    return promoted


def purchase_serving_job(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    store: ModelStore | None = None,
    model_name: str = PURCHASE_MODEL,
    train: Period = PURCHASE_PERIODS.train,
    solver: ConstantRate = PURCHASE_SOLVER,
    stretch: Period = VALIDATION_SHARDS,
    next_solver: ConstantRate = REPLACEMENT_SOLVER,
    next_stretch: Period = PURCHASE_PERIODS.score,
) -> DataFrame:
    """Serve a named model on a stream, replace it with one trained on the scored period, and return daily metrics.

    The first model is trained on ``train`` and scores ``stretch``. The second is trained on ``stretch`` and scores
    ``next_stretch``. Metrics come from the prediction log, which records the model version of each prediction.
    """
    run = run or StreamRun.fresh(spark)
    served_model = ServedModel(
        store or ModelStore(spark, run.path("models")), model_name, run
    )
    shards, shard_stream = (
        reader(spark, data_dir, "session_shards")
        for reader in (read_table, stream_table)
    )
    schedule = [(train, solver, stretch), (stretch, next_solver, next_stretch)]
    for release_index, (train_period, release_solver, score_period) in enumerate(
        schedule
    ):
        with step(f"release the model of {train_period.first} to {train_period.last}"):
            served_model.release(
                release_index,
                build_model_origin(train_period, release_solver),
                partial(fit_purchase_model, shards, train_period, release_solver),
            )
        with step(f"score {score_period.first} to {score_period.last}"):
            prediction_log = served_model.score(
                build_shard_features(
                    shard_stream,
                    score_period,
                    TABLE_SUFFIX_COL,
                    VISITOR_COL,
                    "visit_id",
                ),
                f"stretch_{release_index}",
            )

    group_cols = [TABLE_SUFFIX_COL, "model_version", "trained_through"]
    return measure(
        rows_to_cells(
            prediction_log.withColumnRenamed("margin", MARGIN), PURCHASE_LABEL
        ),
        group_cols,
    ).select(
        *group_cols,
        cell_row_count().alias("sessions"),
        col(POSITIVES).alias("purchases"),
        col("predicted_positives").alias("predicted_purchases"),
        col("expected_positives").alias("expected_purchases"),
        "roc_auc",
    )


def purchase_recalibration(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LIVE,
    store: ModelStore | None = None,
    folder: str | None = None,
    train: Period = LONG_TRAINING_PERIOD,
    evaluate: Period = PURCHASE_PERIODS.evaluate,
    shards: str | None = None,
) -> DataFrame:
    """Fit and save an isotonic calibration of a model's probabilities, then measure the improvement on later shards."""
    sessions = read_session_shards(spark, data_dir, shards, train, evaluate)
    model = load_named_model(spark, data_dir, model_name, store)
    bands_table = VersionedTable(
        spark, folder or make_unique_path(spark, "calibration")
    )
    bands_table.replace(
        fit_isotonic_bands(
            score_cells(model, build_shard_features(sessions, train))
        ).coalesce(1),
        model=model_name,
    )
    gains = calibration_gain_by_band(
        bands_table.read(), score_cells(model, build_shard_features(sessions, evaluate))
    )
    return gains.withColumnRenamed("eval_positives", "eval_purchases")
