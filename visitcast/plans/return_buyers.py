"""Return-buyer models, which predict whether a first-time visitor will purchase on a return visit.

The basic model uses only the first visit's bounce flag and time on site. The funnel model adds
purchase funnel progress, page views, traffic source, device and country.

Labels are computed over the whole table, so a purchase in the evaluation period can leak into a training label.
``return_studies.return_monthly_backtest`` evaluates the basic model without this leakage.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from visitcast.functions.columns import count_literals, total
from visitcast.functions.periods import Period
from visitcast.functions.scores import model_quality
from visitcast.ml.cells import POSITIVES, cell_row_count
from visitcast.ml.converged import Converged
from visitcast.ml.encoding import SCALING_COLUMNS
from visitcast.ml.metrics import score_cells
from visitcast.ml.model import MODEL_ROWS, LogisticModel
from visitcast.ml.roc import margin_roc_auc
from visitcast.ml.store import ModelStore, build_model_origin
from visitcast.ml.training import TrainingSet
from visitcast.operators.features import (
    BASIC_FEATURES,
    RETURN_LABEL,
    LabelledVisits,
    merge_visits,
)
from visitcast.plans.calendars import RETURN_PERIODS, Calendar
from visitcast.plans.steps import step
from visitcast.sources.datasets import Dataset
from visitcast.sources.tables import read_table
from visitcast.workspace import make_deterministic_name

PREDICTED = f"predicted_{RETURN_LABEL}"
RETURN_SOLVER = Converged()


def basic_rows(visits: DataFrame) -> DataFrame:
    """Select the basic model's label and features, with one row per labelled first visit."""
    return visits.select(RETURN_LABEL, *BASIC_FEATURES)


def funnel_rows(visits: DataFrame) -> DataFrame:
    """Build the funnel model's label and features, with one row per merged first visit that has hits."""
    return merge_visits(visits.filter("has_hits"), separator="").drop(
        "unique_session_id"
    )


@dataclass(frozen=True)
class ModelSpec:
    """A model's name and the function that builds its feature rows from labelled first visits."""

    name: str
    make_rows: Callable[[DataFrame], DataFrame]

    @property
    def model_name(self) -> str:
        """The model's name in the model store."""
        return f"return_{self.name}"

    def rows(self, visits: LabelledVisits, period: Period) -> DataFrame:
        """Build feature rows from the labelled first visits in ``period``."""
        return self.make_rows(visits.during(period))

    def training_set(self, visits: LabelledVisits, period: Period) -> TrainingSet:
        """Build a training set from the labelled first visits in ``period``."""
        return TrainingSet.from_rows(self.rows(visits, period), RETURN_LABEL)

    def fit(self, visits: LabelledVisits, period: Period) -> LogisticModel:
        """Fit an unregularised model on the labelled first visits in ``period``."""
        return RETURN_SOLVER.fit(self.training_set(visits, period))


BASIC_SPEC = ModelSpec("basic", basic_rows)
FUNNEL_SPEC = ModelSpec("funnel", funnel_rows)


def grade(model: LogisticModel, eval_df: DataFrame) -> DataFrame:
    """Evaluate a model on labelled rows and return its ROC AUC, quality grade, and the row and buyer counts."""
    return margin_roc_auc(score_cells(model, eval_df)).select(
        "roc_auc",
        model_quality(),
        cell_row_count().alias("eval_rows"),
        col(POSITIVES).alias("eval_buyers"),
    )


def score_first_visits(
    model: LogisticModel, visits: LabelledVisits, period: Period
) -> DataFrame:
    """Score the merged first visits in ``period``, sorting predicted buyers first."""
    merged_visits = merge_visits(
        visits.during(period).filter("has_hits"), separator="-"
    )
    predictions = model.predict(merged_visits).select(
        PREDICTED, f"{PREDICTED}_prob", *merged_visits.columns
    )
    # Sorting by class alone would use at most two tasks. The extra sort keys balance the range partitions.
    return predictions.orderBy(
        desc(PREDICTED), desc(f"{PREDICTED}_prob"), "unique_session_id"
    )


def run_return_buyer_job(
    sessions: DataFrame, dataset: Dataset, calendar: Calendar = RETURN_PERIODS
) -> DataFrame:
    """Train, save and evaluate both models and score the latest first visits, overwriting any previous output.

    Writes the tables ``return_basic_grade``, ``return_funnel_grade`` and ``scored_first_visits``,
    and returns one summary row per model.
    """
    store = ModelStore.of(dataset)
    with step("find the return buyers"):
        visits = LabelledVisits(sessions)
    basic_summary, funnel_summary = (
        _train_and_grade(spec, visits, dataset, calendar)
        for spec in (BASIC_SPEC, FUNNEL_SPEC)
    )
    with step("score the newest first visits"):
        predictions = score_first_visits(
            store.load(FUNNEL_SPEC.model_name), visits, calendar.score
        )
        saved_predictions = dataset.write("scored_first_visits", predictions, "replace")

    scored_rows, predicted_buyers = saved_predictions.agg(
        count("*"), total(PREDICTED)
    ).first()
    funnel_summary = funnel_summary.select(
        "*", *count_literals(scored_rows=scored_rows, predicted_buyers=predicted_buyers)
    )
    return basic_summary.unionByName(funnel_summary, allowMissingColumns=True)


def _train_and_grade(
    spec: ModelSpec, visits: LabelledVisits, dataset: Dataset, calendar: Calendar
) -> DataFrame:
    store = ModelStore.of(dataset)
    with step(f"train and store the {spec.name} model"):
        training_set = spec.training_set(visits, calendar.train)
        store.save(
            spec.model_name,
            RETURN_SOLVER.fit(training_set),
            build_model_origin(calendar.train, RETURN_SOLVER),
        )
    with step(f"grade the {spec.name} model"):
        train_rows, train_buyers = training_set.label_counts()
        summary = grade(
            store.load(spec.model_name), spec.rows(visits, calendar.evaluate)
        ).select(
            lit(spec.name).alias("model"),
            *count_literals(train_rows=train_rows, train_buyers=train_buyers),
            "eval_rows",
            "eval_buyers",
            "roc_auc",
            "model_quality",
        )
        return dataset.write(f"{spec.model_name}_grade", summary, "replace")


def return_buyer_job(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    warehouse: str | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Train, save and evaluate both return-buyer models, and write the scored first visits.

    The dataset name is derived from the input path by default, so a rerun overwrites its previous output.
    """
    with step("create the dataset"):
        dataset_name = dataset or make_deterministic_name("return_buyers", data_dir)
        output_dataset = Dataset.create(
            spark,
            dataset_name,
            "The return-buyer models and their scores",
            warehouse,
            exist_ok=True,
        )
    return run_return_buyer_job(
        read_table(spark, data_dir, "web_sessions"), output_dataset, calendar
    )


def return_basic_train(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Train and save the basic model, and return its three terms."""
    model = _train(
        BASIC_SPEC, read_table(spark, data_dir, "web_sessions"), store, calendar
    )
    return model.table.select(
        "feature", "weight", *SCALING_COLUMNS, col(MODEL_ROWS).alias("train_rows")
    )


def return_funnel_train(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Train and save the funnel model, and return its terms."""
    return _train(
        FUNNEL_SPEC, read_table(spark, data_dir, "web_sessions"), store, calendar
    ).terms


def return_basic_evaluate(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Evaluate the basic model on the evaluation period, training it first if it is not in the store."""
    model, visits = _load_or_train_model(
        BASIC_SPEC, read_table(spark, data_dir, "web_sessions"), store, calendar
    )
    return grade(model, BASIC_SPEC.rows(visits, calendar.evaluate))


def return_funnel_evaluate(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Evaluate the funnel model on the evaluation period, training it first if it is not in the store."""
    model, visits = _load_or_train_model(
        FUNNEL_SPEC, read_table(spark, data_dir, "web_sessions"), store, calendar
    )
    return grade(model, FUNNEL_SPEC.rows(visits, calendar.evaluate))


def return_funnel_predict(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Score the latest first visits with the funnel model, training it first if it is not in the store."""
    model, visits = _load_or_train_model(
        FUNNEL_SPEC, read_table(spark, data_dir, "web_sessions"), store, calendar
    )
    return score_first_visits(model, visits, calendar.score)


def _train(
    spec: ModelSpec, sessions: DataFrame, store: ModelStore | None, calendar: Calendar
) -> LogisticModel:
    model = spec.fit(LabelledVisits(sessions), calendar.train)
    store = store or ModelStore.fresh(sessions.sparkSession)
    store.save(
        spec.model_name, model, build_model_origin(calendar.train, RETURN_SOLVER)
    )
    return model


def _load_or_train_model(
    spec: ModelSpec, sessions: DataFrame, store: ModelStore | None, calendar: Calendar
) -> tuple[LogisticModel, LabelledVisits]:
    """Load the model for ``spec``, training it if needed, and return it with the labelled first visits."""
    visits = LabelledVisits(sessions)
    origin = build_model_origin(calendar.train, RETURN_SOLVER)
    store = store or ModelStore.fresh(sessions.sparkSession)
    return (
        store.load_or_train(
            spec.model_name, origin, lambda: spec.fit(visits, calendar.train)
        ),
        visits,
    )
