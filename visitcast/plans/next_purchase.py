"""Jobs for the next-purchase model, which predicts whether a visitor will return to buy within 30 days.

Unlike the return-buyer models, it applies to every visit, and neither its features nor its training labels
leak data from the evaluation period.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from visitcast.functions.columns import count_literals
from visitcast.functions.periods import Period
from visitcast.functions.sessions import START_TIME_COL, VISITOR_COL
from visitcast.ml.cells import cell_row_count
from visitcast.ml.converged import Converged
from visitcast.ml.encoding import SCALING_COLUMNS
from visitcast.ml.metrics import measure, score_cells
from visitcast.ml.model import MODEL_ROWS
from visitcast.ml.store import ModelStore, build_model_origin
from visitcast.ml.training import TrainingSet
from visitcast.operators.history import HISTORY_LABEL, HORIZON_SECONDS, visit_histories
from visitcast.plans.calendars import RETURN_PERIODS, Calendar
from visitcast.plans.steps import step
from visitcast.sources.datasets import Dataset, read_qualified_table
from visitcast.sources.tables import read_table
from visitcast.workspace import make_deterministic_name

# A single highly active visitor makes the history counts nearly collinear, so the loss plateaus before converging.
HISTORY_SOLVER = Converged(tolerance=1e-8)


def visitor_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time visitor features per visit, labelled by whether a return purchase followed within 30 days."""
    return visit_histories(read_table(spark, data_dir, "web_sessions"))


def next_purchase_job(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    warehouse: str | None = None,
    table: str = "visit_histories",
    label: str = HISTORY_LABEL,
    excluded: str = f"{VISITOR_COL},{START_TIME_COL}",
    model_name: str = "next_purchase",
    solver: Converged = HISTORY_SOLVER,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Write the visit history feature table, train and evaluate a model on it, and score the latest visits.

    All columns except the label and those in ``excluded`` are features. Predictions are written to
    ``<table>_scored``. Return one row per model term, with the row counts and ROC AUC repeated on each.
    """
    with step("write the feature table"):
        dataset_name = dataset or make_deterministic_name("next_purchase", data_dir)
        output_dataset = Dataset.create(
            spark,
            dataset_name,
            "The next-purchase model and its scores",
            warehouse,
            exist_ok=True,
        )
        output_dataset.write(
            table, visitor_history_features(spark, data_dir), "replace"
        )
        visits_df = read_qualified_table(spark, f"{dataset_name}.{table}")
        store = ModelStore.of(output_dataset)
    with step("train and store the next-purchase model"):
        train_df = visits_df.filter(
            _starts_in_period(calendar.train, ending_early=HORIZON_SECONDS)
        )
        training_set = TrainingSet.from_rows(train_df.drop(*excluded.split(",")), label)
        store.save(
            model_name,
            solver.fit(training_set),
            build_model_origin(calendar.train, solver, table=table, excluded=excluded),
        )
    with step("evaluate and score with the stored model"):
        model = store.load(model_name)
        metrics_df = measure(
            score_cells(model, visits_df.filter(_starts_in_period(calendar.evaluate)))
        )
        eval_rows, roc_auc = metrics_df.select(cell_row_count(), "roc_auc").first()
        output_dataset.write(
            f"{table}_scored",
            model.predict(visits_df.filter(_starts_in_period(calendar.score))),
            "replace",
        )
    count_cols = col(MODEL_ROWS).alias("train_rows"), *count_literals(
        eval_rows=eval_rows
    )
    return model.table.select(
        "feature",
        "weight",
        *SCALING_COLUMNS,
        *count_cols,
        lit(roc_auc).cast("double").alias("roc_auc"),
    )


def _starts_in_period(period: Period, ending_early: int = 0) -> Column:
    """Return a predicate for visits that start within the period (UTC), excluding its last ``ending_early`` seconds."""
    first_day, last_day = (
        datetime.strptime(day, "%Y%m%d").replace(tzinfo=timezone.utc)
        for day in (period.first, period.last)
    )
    cutoff = last_day + timedelta(days=1, seconds=-ending_early)
    return (col(START_TIME_COL) >= int(first_day.timestamp())) & (
        col(START_TIME_COL) < int(cutoff.timestamp())
    )
