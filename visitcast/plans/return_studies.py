"""Validation of the return-buyer models: feature set comparison and monthly backtesting."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from visitcast.functions.columns import indicator, total
from visitcast.ml.cells import (
    POSITIVES,
    cell_row_count,
    aggregate_label_counts,
    merge_cells,
)
from visitcast.ml.model import LogisticModel
from visitcast.ml.roc import margin_roc_auc
from visitcast.ml.training import TrainingSet, objective
from visitcast.operators.features import (
    BASIC_FEATURES,
    PROGRESS,
    RETURN_LABEL,
    LabelledVisits,
    first_visits,
    return_buyers,
    with_return_label,
)
from visitcast.plans.calendars import RETURN_PERIODS, Calendar
from visitcast.plans.return_buyers import FUNNEL_SPEC, RETURN_SOLVER
from visitcast.sources.tables import read_table
from visitcast.workspace import (
    checkpoint_dataframe,
    run_parallel_trials,
    create_small_dataframe,
)

# The features that each feature set adds to the previous one.
INCREMENTAL_FEATURE_GROUPS = {
    "basic": BASIC_FEATURES,
    "behaviour": ("pageviews", PROGRESS),
    "origin": ("source", "medium", "channel_grouping"),
    "all": ("device_category", "country"),
}
TEST_MONTHS = ("201701", "201702", "201703", "201704", "201705", "201706", "201707")


def return_model_comparison(
    spark: SparkSession, data_dir: str, calendar: Calendar = RETURN_PERIODS
) -> DataFrame:
    """Compare training loss and held-out ROC AUC across four cumulative feature sets, using the funnel model's rows."""
    visits = LabelledVisits(read_table(spark, data_dir, "web_sessions"))
    train_cells = checkpoint_dataframe(
        aggregate_label_counts(FUNNEL_SPEC.rows(visits, calendar.train), RETURN_LABEL)
    )
    eval_cells = checkpoint_dataframe(
        aggregate_label_counts(
            FUNNEL_SPEC.rows(visits, calendar.evaluate), RETURN_LABEL
        )
    )
    feature_sets = dict(
        zip(
            INCREMENTAL_FEATURE_GROUPS,
            accumulate(INCREMENTAL_FEATURE_GROUPS.values()),
            strict=True,
        )
    )

    def evaluate_feature_set(feature_set: str) -> tuple:
        training_set = TrainingSet.from_cells(
            merge_cells(train_cells, *feature_sets[feature_set]), RETURN_LABEL
        )
        model = RETURN_SOLVER.fit(training_set)
        train_rows, _ = training_set.label_counts()
        eval_rows, _, roc_auc = _evaluate_model(model, eval_cells)
        return (
            feature_set,
            train_rows,
            eval_rows,
            objective(model, training_set),
            roc_auc,
        )

    schema = "feature_set STRING, train_rows BIGINT, eval_rows BIGINT, train_log_loss DOUBLE, roc_auc DOUBLE"
    return create_small_dataframe(
        spark, run_parallel_trials(spark, evaluate_feature_set, feature_sets), schema
    )


def return_monthly_backtest(
    spark: SparkSession, data_dir: str, since: str = RETURN_PERIODS.train.first
) -> DataFrame:
    """Compute each test month's ROC AUC using a basic model trained only on earlier visits and purchases.

    Sessions are labelled once for all months. The AUC is null if a month's training data is missing either class.
    """
    sessions = read_table(spark, data_dir, "web_sessions")
    buyers = return_buyers(sessions, F.min("session_date").alias("first_purchase_date"))
    split_rows = with_return_label(first_visits(sessions), buyers).select(
        *BASIC_FEATURES, inline(_backtest_split_labels(since))
    )
    cells = checkpoint_dataframe(aggregate_label_counts(split_rows, "label"))

    def backtest_month(month: str) -> tuple:
        month_cells = cells.filter(col("test_month") == month).drop("test_month")
        training_set = TrainingSet.from_cells(
            month_cells.filter("is_training").drop("is_training"), RETURN_LABEL
        )
        train_rows, train_buyers = training_set.label_counts()
        model = (
            RETURN_SOLVER.fit(training_set) if 0 < train_buyers < train_rows else None
        )
        return (
            month,
            train_rows,
            train_buyers,
            *_evaluate_model(model, month_cells.filter("NOT is_training")),
        )

    counts_schema = (
        "train_rows BIGINT, train_buyers BIGINT, eval_rows BIGINT, eval_buyers BIGINT"
    )
    return create_small_dataframe(
        spark,
        run_parallel_trials(spark, backtest_month, TEST_MONTHS),
        f"test_month STRING, {counts_schema}, roc_auc DOUBLE",
    )


def _evaluate_model(
    model: LogisticModel | None, cells: DataFrame
) -> tuple[int, int, float | None]:
    """Return the row count, buyer count and the model's ROC AUC for ``cells``."""
    if model is None:
        return *cells.agg(total(cell_row_count()), total(POSITIVES)).first(), None
    return tuple(
        margin_roc_auc(model.with_margin(cells))
        .select(cell_row_count(), POSITIVES, "roc_auc")
        .first()
    )


def _backtest_split_labels(since: str) -> Column:
    """Build an array of a visit's labels for each month's train and test splits, null where it is not in the split."""

    def build_split_label(month: str, is_training: bool, label: Column) -> Column:
        return struct(
            lit(month).alias("test_month"),
            lit(is_training).alias("is_training"),
            label.alias("label"),
        )

    session_date = col("session_date")
    split_labels = []
    for month in TEST_MONTHS:
        month_start = f"{month}01"
        point_in_time_label = indicator(col("first_purchase_date") < month_start)
        split_labels.append(
            build_split_label(
                month,
                True,
                when(
                    (session_date >= since) & (session_date < month_start),
                    point_in_time_label,
                ),
            )
        )
        split_labels.append(
            build_split_label(
                month, False, when(session_date.startswith(month), col(RETURN_LABEL))
            )
        )
    return array(*split_labels)
