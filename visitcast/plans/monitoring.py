"""Batch scoring and monitoring jobs for named models.

Models are loaded from ``store`` if one is given, and otherwise from the ``stored_models`` table of externally
trained models.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from visitcast.functions import sessions as S
from visitcast.functions.scores import (
    PROBABILITY_TICKS,
    model_quality,
    quantize_probability,
)
from visitcast.functions.sessions import SESSION_KEY, VISITOR_COL
from visitcast.ml.cells import (
    COUNTS,
    POSITIVES,
    cell_row_count,
    aggregate_label_counts,
    replicate_per_value,
    rows_to_cells,
    with_empty_cell,
)
from visitcast.ml.metrics import (
    METRICS,
    calibration,
    lift_by_decile,
    measure,
    score_cells,
    threshold_curve,
)
from visitcast.ml.model import MARGIN, LogisticModel
from visitcast.ml.reasons import top_reasons
from visitcast.ml.roc import estimate_roc_auc
from visitcast.ml.store import ModelStore
from visitcast.operators.features import (
    PURCHASE_LABEL,
    RETURN_LABEL,
    first_visits,
    labelled_first_visits,
    merge_visits,
    build_purchase_features,
)
from visitcast.operators.ranking import top_rows_per_group
from visitcast.plans.calendars import RETURN_PERIODS, Calendar
from visitcast.plans.purchase import PURCHASE_MODEL
from visitcast.sources.tables import read_table

LIVE = "purchase_live"
CANDIDATE = "purchase_candidate"
RETURN_LIVE = "return_live"


def load_imported_model(
    spark: SparkSession, data_dir: str, name: str, label_col: str = PURCHASE_LABEL
) -> LogisticModel:
    """Load a model by name from the ``stored_models`` table."""
    terms = read_table(spark, data_dir, "stored_models").filter(
        col("model_name") == name
    )
    return LogisticModel.from_terms(terms, label_col)


def load_named_model(
    spark: SparkSession,
    data_dir: str,
    name: str,
    store: ModelStore | None,
    label_col: str = PURCHASE_LABEL,
) -> LogisticModel:
    """Load the model's latest version from ``store``, or the imported model if no store is given."""
    return (
        store.load(name)
        if store
        else load_imported_model(spark, data_dir, name, label_col)
    )


def stored_model_predict(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """Predict the purchase label and probability for every session."""
    features = build_purchase_features(
        read_table(spark, data_dir, "web_sessions"), *SESSION_KEY
    )
    predictions = load_named_model(spark, data_dir, model_name, store).predict(features)
    return predictions.select(*SESSION_KEY, "predicted_label", "predicted_label_prob")


def stored_model_evaluate(
    spark: SparkSession,
    data_dir: str,
    model_names: str = f"{LIVE},{CANDIDATE}",
    store: ModelStore | None = None,
) -> DataFrame:
    """Compute metrics and grades for purchase models (live and candidate by default) in one scan of the sessions."""
    unique_names = list(dict.fromkeys(model_names.split(",")))
    models = LogisticModel.family(
        "model_name",
        {name: load_named_model(spark, data_dir, name, store) for name in unique_names},
    )
    cells = aggregate_label_counts(
        build_purchase_features(read_table(spark, data_dir, "web_sessions")),
        PURCHASE_LABEL,
    )
    scored_cells = models.with_margin(
        replicate_per_value(with_empty_cell(cells), "model_name", unique_names)
    )
    return measure(scored_cells, models.by).select(
        "model_name", *METRICS, model_quality()
    )


def model_replace(
    spark: SparkSession, data_dir: str, store: ModelStore | None = None
) -> DataFrame:
    """Save the live purchase model, replace it with the candidate, and count sessions by old and new prediction."""
    store = store or ModelStore.fresh(spark)
    cells = aggregate_label_counts(
        build_purchase_features(read_table(spark, data_dir, "web_sessions")),
        PURCHASE_LABEL,
    )
    model_names_by_col = {"predicted_before": LIVE, "predicted_after": CANDIDATE}
    for prediction_col, model_name in model_names_by_col.items():
        store.save(PURCHASE_MODEL, load_imported_model(spark, data_dir, model_name))
        cells = (
            store.load(PURCHASE_MODEL)
            .predict(cells)
            .withColumnRenamed("predicted_label", prediction_col)
        )
    return cells.groupBy(*model_names_by_col).agg(
        F.sum(cell_row_count()).alias("sessions"), F.sum(POSITIVES).alias("purchases")
    )


def purchase_threshold_curve(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """Compute precision, recall and false positive rate at thresholds from 1% to 99% for threshold tuning."""
    features = build_purchase_features(read_table(spark, data_dir, "web_sessions"))
    return threshold_curve(
        score_cells(load_named_model(spark, data_dir, model_name, store), features)
    )


def purchase_quality_by_country(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """Report actual, predicted and expected purchases and the model's quality grade per country."""
    features = build_purchase_features(read_table(spark, data_dir, "web_sessions"))
    return measure(
        score_cells(load_named_model(spark, data_dir, model_name, store), features),
        ["country"],
    ).select(
        "country",
        cell_row_count().alias("sessions"),
        col(POSITIVES).alias("purchases"),
        col("predicted_positives").alias("predicted_purchases"),
        col("expected_positives").alias("expected_purchases"),
        "roc_auc",
        model_quality(),
    )


def purchase_calibration(
    spark: SparkSession,
    data_dir: str,
    model_name: str = LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """Compare predicted probabilities with observed purchase rates per month, excluding intraday shards."""
    features = build_purchase_features(
        read_table(spark, data_dir, "session_shards").filter(~S.is_intraday()),
        S.shard_month(),
    )
    scored_cells = score_cells(
        load_named_model(spark, data_dir, model_name, store), features, ["shard_month"]
    )
    column_renames = {
        "rows": "sessions",
        POSITIVES: "purchases",
        "observed_rate": "purchase_rate",
    }
    return calibration(scored_cells, ["shard_month"]).withColumnsRenamed(column_renames)


def return_lift_deciles(
    spark: SparkSession,
    data_dir: str,
    model_name: str = RETURN_LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """The return buyers that a campaign reaches with each further tenth of the best-scored first visits."""
    deciles = lift_by_decile(_scored_first_visits(spark, data_dir, model_name, store))
    return deciles.withColumnsRenamed({"rows": "first_visits", POSITIVES: "buyers"})


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    model_name: str = RETURN_LIVE,
    store: ModelStore | None = None,
) -> DataFrame:
    """Estimate the return-buyer model's ROC AUC on all first visits to within 0.005, per device and overall."""
    group_expr = (
        "stack(2, false, device_category, true, NULL) AS (overall, device_category)"
    )
    scored_cells = _scored_first_visits(spark, data_dir, model_name, store).selectExpr(
        group_expr, MARGIN, *COUNTS
    )
    return estimate_roc_auc(
        with_empty_cell(scored_cells, overall=True),
        ["overall", "device_category"],
        tolerance=0.005,
    )


def return_audience_by_channel(
    spark: SparkSession,
    data_dir: str,
    model_name: str = RETURN_LIVE,
    calendar: Calendar = RETURN_PERIODS,
    size: int = 100,
    store: ModelStore | None = None,
) -> DataFrame:
    """Select the top ``size`` new visitors per channel by return-purchase probability, including ties at the cutoff."""
    scoring_sessions = read_table(spark, data_dir, "web_sessions").filter(
        calendar.score.covers("session_date")
    )
    # Labels aren't needed: visits with the same session ID share a visitor, and therefore a label.
    features = merge_visits(
        first_visits(scoring_sessions).filter("has_hits AND visit_id IS NOT NULL"),
        "-",
        keep=[VISITOR_COL],
    )
    predictions = load_named_model(
        spark, data_dir, model_name, store, RETURN_LABEL
    ).predict(features)
    max_probability = (
        quantize_probability(F.max(f"predicted_{RETURN_LABEL}_prob"))
        / PROBABILITY_TICKS
    )
    visitors = predictions.groupBy("channel_grouping", VISITOR_COL).agg(
        max_probability.alias("best_probability")
    )
    return top_rows_per_group(
        visitors, ["channel_grouping"], [desc("best_probability")], size, keep_ties=True
    )


def return_prediction_reasons(
    spark: SparkSession,
    data_dir: str,
    model_name: str = RETURN_LIVE,
    store: ModelStore | None = None,
    calendar: Calendar = RETURN_PERIODS,
    reasons: int = 3,
) -> DataFrame:
    """Return the top feature attributions for each new visitor's score, along with global feature importance."""
    visits = labelled_first_visits(
        read_table(spark, data_dir, "web_sessions"), calendar.score
    )
    features = merge_visits(visits.filter("has_hits"), "-").drop(RETURN_LABEL)
    model = load_named_model(spark, data_dir, model_name, store, RETURN_LABEL)
    return top_reasons(model, features, ["unique_session_id"], reasons)


def _scored_first_visits(
    spark: SparkSession, data_dir: str, model_name: str, store: ModelStore | None
) -> DataFrame:
    """Score merged first visits from all dates, using one cell per visit because few share all nine feature values."""
    features = merge_visits(
        labelled_first_visits(read_table(spark, data_dir, "web_sessions")).filter(
            "has_hits"
        ),
        "-",
    )
    model = load_named_model(spark, data_dir, model_name, store, RETURN_LABEL)
    return model.with_margin(rows_to_cells(features, RETURN_LABEL))
