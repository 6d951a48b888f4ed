"""Jobs for the purchase model, which predicts whether a session will end in a purchase.

``purchase_model_job`` runs the full pipeline; the other jobs each run one stage. Jobs that need the model
train it only if it is not in the store, and reject a stored model trained with a different period or options.
If ``model_name`` is given, they use that stored model regardless of how it was trained. If ``shards`` is given,
every job reads the date-sharded tables with that prefix instead of the ``session_shards`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from visitcast.functions.columns import count_literals
from visitcast.functions.periods import Period
from visitcast.functions.sessions import TABLE_SUFFIX_COL, VISITOR_COL
from visitcast.ml.descent import ConstantRate
from visitcast.ml.metrics import METRICS, evaluate
from visitcast.ml.model import LogisticModel
from visitcast.ml.store import ModelStore, build_model_origin
from visitcast.ml.training import TrainingSet
from visitcast.operators.features import PURCHASE_LABEL, build_purchase_features
from visitcast.operators.ranking import top_groups_by_flag_count
from visitcast.operators.sampling import sample_rows
from visitcast.plans.calendars import PURCHASE_PERIODS, Calendar
from visitcast.plans.steps import step
from visitcast.sources.datasets import Dataset
from visitcast.sources.shards import read_session_shards
from visitcast.workspace import make_deterministic_name

PURCHASE_MODEL = "purchase"
PURCHASE_SOLVER = ConstantRate(max_iterations=5, learn_rate=0.1, l1_reg=0.1, l2_reg=0.1)
MAX_TRAINING_ROWS = 50_000
NUM_RANKED_GROUPS = 10


def build_shard_features(
    shards: DataFrame, period: Period, *passthrough_cols: str
) -> DataFrame:
    """Build labelled purchase features for a period. Shards outside the period are pruned at scan time."""
    return build_purchase_features(
        shards.filter(period.covers(TABLE_SUFFIX_COL)), *passthrough_cols
    )


def fit_purchase_model(
    shards: DataFrame, period: Period, solver: ConstantRate = PURCHASE_SOLVER
) -> LogisticModel:
    """Train on all sessions in a period's shards, which must include both purchases and non-purchases."""
    return solver.fit(
        TrainingSet.from_rows(
            build_shard_features(shards, period), PURCHASE_LABEL
        ).with_both_labels()
    )


def rank_by_predicted_purchases(
    model: LogisticModel, shards: DataFrame, period: Period, group_col: str
) -> DataFrame:
    """Return the top ten values of ``group_col`` by number of sessions predicted to end in a purchase."""
    scored_df = model.predict(
        build_shard_features(shards, period, VISITOR_COL).drop(PURCHASE_LABEL)
    )
    is_predicted_purchase = col(f"predicted_{model.label}") == 1
    ranking_df = top_groups_by_flag_count(
        scored_df,
        group_col,
        is_predicted_purchase,
        NUM_RANKED_GROUPS,
        few_groups=group_col != VISITOR_COL,
    )
    return ranking_df.withColumnRenamed("flagged", "total_predicted_purchases")


def run_purchase_job(
    shards: DataFrame,
    dataset: Dataset,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
) -> DataFrame:
    """Train, save, evaluate and apply the purchase model, overwriting any previous output in ``dataset``.

    Write the ``purchase_metrics``, ``purchases_by_country`` and ``purchases_by_visitor`` tables,
    and return them as a single report with columns ``(section, item, place, value)``.
    """
    store = ModelStore.of(dataset)
    with step("train and store the purchase model"):
        trained_model = fit_purchase_model(shards, calendar.train, solver)
        store.save(
            PURCHASE_MODEL, trained_model, build_model_origin(calendar.train, solver)
        )
    with step("evaluate the purchase model"):
        model = store.load(PURCHASE_MODEL)
        metrics_df = evaluate(model, build_shard_features(shards, calendar.evaluate))
        unpivoted_df = dataset.write("purchase_metrics", metrics_df, "replace").unpivot(
            [], list(METRICS), "item", "value"
        )
        report_df = unpivoted_df.selectExpr(
            "'metric' AS section", "item", "int(NULL) AS place", "value"
        )
    for section, group_col in {"country": "country", "visitor": VISITOR_COL}.items():
        with step(f"rank predicted purchases by {section}"):
            ranking_df = rank_by_predicted_purchases(
                model, shards, calendar.score, group_col
            )
            saved_df = dataset.write(f"purchases_by_{section}", ranking_df, "replace")
            report_df = report_df.union(
                saved_df.select(
                    lit(section), group_col, "place", "total_predicted_purchases"
                )
            )
    return report_df


def purchase_model_job(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    warehouse: str | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
    shards: str | None = None,
) -> DataFrame:
    """Train, save and evaluate the purchase model, then rank countries and visitors by predicted purchases.

    The default dataset name is derived from the input path, so a rerun overwrites its previous output.
    """
    with step("create the dataset"):
        dataset_name = dataset or make_deterministic_name("purchases", data_dir)
        output_dataset = Dataset.create(
            spark,
            dataset_name,
            "The purchase model and its reports",
            warehouse,
            exist_ok=True,
        )
    sessions_df = read_session_shards(
        spark, data_dir, shards, calendar.train, calendar.evaluate, calendar.score
    )
    return run_purchase_job(sessions_df, output_dataset, calendar, solver)


def purchase_train(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
    shards: str | None = None,
) -> DataFrame:
    """Train and store the purchase model, and return its terms."""
    model = fit_purchase_model(
        read_session_shards(spark, data_dir, shards, calendar.train),
        calendar.train,
        solver,
    )
    (store or ModelStore.fresh(spark)).save(
        PURCHASE_MODEL, model, build_model_origin(calendar.train, solver)
    )
    return model.terms


def purchase_train_capped(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
    shards: str | None = None,
    budget: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train and store the purchase model on a random draw of at most ``budget`` sessions, and summarise it."""
    sessions_df = read_session_shards(spark, data_dir, shards, calendar.train)
    sample_df, available_rows = sample_rows(
        build_shard_features(sessions_df, calendar.train), budget
    )
    training_set = TrainingSet.from_rows(sample_df, PURCHASE_LABEL).with_both_labels()
    model = solver.fit(training_set)
    (store or ModelStore.fresh(spark)).save(
        PURCHASE_MODEL, model, build_model_origin(calendar.train, solver, budget=budget)
    )

    train_rows, train_purchases = training_set.label_counts()
    return model.terms.agg(
        *count_literals(
            available_rows=available_rows,
            train_rows=train_rows,
            train_purchases=train_purchases,
        ),
        expr("max(weight) FILTER (WHERE kind = 'intercept') AS intercept"),
        expr("max(weight) FILTER (WHERE feature = 'pageviews') AS pageviews_weight"),
    )


def purchase_evaluate(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
    shards: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return the purchase model's precision, recall, accuracy, F1, log loss and ROC AUC for the evaluation period."""
    sessions_df = read_session_shards(
        spark, data_dir, shards, calendar.train, calendar.evaluate
    )
    model = _load_or_train_model(sessions_df, store, calendar.train, solver, model_name)
    return evaluate(model, build_shard_features(sessions_df, calendar.evaluate))


def purchases_by_country(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
    shards: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return the top ten countries by predicted purchases."""
    sessions_df = read_session_shards(
        spark, data_dir, shards, calendar.train, calendar.score
    )
    model = _load_or_train_model(sessions_df, store, calendar.train, solver, model_name)
    return rank_by_predicted_purchases(
        model, sessions_df, calendar.score, "country"
    ).drop("place")


def purchases_by_visitor(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore | None = None,
    calendar: Calendar = PURCHASE_PERIODS,
    solver: ConstantRate = PURCHASE_SOLVER,
    shards: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return the top ten visitors by predicted purchases."""
    sessions_df = read_session_shards(
        spark, data_dir, shards, calendar.train, calendar.score
    )
    model = _load_or_train_model(sessions_df, store, calendar.train, solver, model_name)
    return rank_by_predicted_purchases(
        model, sessions_df, calendar.score, VISITOR_COL
    ).drop("place")


def _load_or_train_model(
    shards: DataFrame,
    store: ModelStore | None,
    period: Period,
    solver: ConstantRate,
    model_name: str | None,
) -> LogisticModel:
    store = store or ModelStore.fresh(shards.sparkSession)
    if model_name:
        return store.load(model_name)
    origin = build_model_origin(period, solver)
    return store.load_or_train(
        PURCHASE_MODEL, origin, lambda: fit_purchase_model(shards, period, solver)
    )
