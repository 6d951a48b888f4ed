"""Jobs that build the models' label and feature tables and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from visitcast.functions.columns import total
from visitcast.functions.periods import Period, period_name
from visitcast.functions.scores import model_quality
from visitcast.functions.sessions import TABLE_SUFFIX_COL, VISITOR_COL
from visitcast.ml.cells import COUNTS, merge_cells, rows_to_cells, with_empty_cell
from visitcast.ml.encoding import INTERCEPT, SCALING_COLUMNS, Encoding
from visitcast.ml.roc import SCORE, roc_auc
from visitcast.operators.features import (
    BASIC_FEATURES,
    PROGRESS,
    PURCHASE_FEATURES,
    RETURN_LABEL,
    flatten_hits,
    labelled_first_visits,
    merge_visits,
    build_purchase_features,
    build_visitor_labels,
)
from visitcast.operators.incremental import ReturnLabels
from visitcast.operators.profiling import compute_feature_drift
from visitcast.plans.calendars import PURCHASE_PERIODS, RETURN_PERIODS, Calendar
from visitcast.sources.tables import read_table
from visitcast.sources.versioned import VersionedTable
from visitcast.workspace import make_unique_path


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase label and features for every session in the shards."""
    return build_purchase_features(
        read_table(spark, data_dir, "session_shards"),
        TABLE_SUFFIX_COL,
        VISITOR_COL,
        "visit_id",
    )


def return_buyer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visitor by whether they ever purchase on a return visit."""
    return build_visitor_labels(read_table(spark, data_dir, "web_sessions"))


def return_labels_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Build the label table in three incremental loads, split at the training and evaluation end dates.

    A rerun on the same ``folder`` only applies unfinished loads. Use ``upsert_labels`` for loads beyond these three.
    """
    sessions = read_table(spark, data_dir, "web_sessions")
    session_date = col("session_date")
    load_filters = (
        session_date <= calendar.train.last,
        (session_date > calendar.train.last) & (session_date <= calendar.evaluate.last),
        (session_date > calendar.evaluate.last) | session_date.isNull(),
    )
    labels = ReturnLabels(spark, folder or make_unique_path(spark, "return_labels"))
    for load_number, load_filter in enumerate(load_filters, start=1):
        labels.upsert(sessions.filter(load_filter), load_number)
    return labels.table.read()


def upsert_labels(
    spark: SparkSession, data_dir: str, folder: str, period: Period, load_number: int
) -> DataFrame:
    """Upsert a period's sessions into the label table, unless ``load_number`` has already been applied."""
    labels = ReturnLabels(spark, folder)
    labels.upsert(
        read_table(spark, data_dir, "web_sessions").filter(
            period.covers("session_date")
        ),
        load_number,
    )
    return labels.table.read()


def first_visit_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = RETURN_PERIODS
) -> DataFrame:
    """Build labelled training and evaluation rows for the two-feature model."""
    sessions = read_table(spark, data_dir, "web_sessions")
    visits = _first_visits_by_period(
        sessions, train=calendar.train, evaluate=calendar.evaluate
    )
    return visits.select("period", *BASIC_FEATURES, RETURN_LABEL)


def funnel_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = RETURN_PERIODS
) -> DataFrame:
    """Build the nine-feature model's labelled rows for all three periods. Only scoring-period IDs have a separator."""
    sessions = read_table(spark, data_dir, "web_sessions")
    visits = _first_visits_by_period(sessions, **vars(calendar)).filter("has_hits")
    separator = when(col("period") == "score", "-").otherwise("")
    merged = merge_visits(visits, separator, keep=[RETURN_LABEL, "period"])
    return merged.select("period", *merged.drop("period").columns)


def hits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten sessions into one row per hit."""
    return flatten_hits(read_table(spark, data_dir, "web_sessions"))


def feature_encoding(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    calendar: Calendar = RETURN_PERIODS,
) -> DataFrame:
    """Fit and save an encoding of five raw session fields, then apply it to the evaluation period.

    ``applied_total`` is the sum of a term's absolute encoded values in that period.
    """
    feature_cols = [
        "totals.time_on_site",
        "totals.pageviews",
        "device.is_mobile",
        "traffic_source.source",
    ]
    raw_features = read_table(spark, data_dir, "web_sessions").select(
        "session_date", *feature_cols, "geo_network.country"
    )
    fitted_encoding = Encoding.learn_from_rows(
        raw_features.filter(calendar.train.covers("session_date")).drop("session_date")
    )
    table = VersionedTable(spark, folder or make_unique_path(spark, "encoding"))
    table.replace(fitted_encoding.terms.frame.filter(col("kind") != INTERCEPT))

    stored_encoding = Encoding.from_terms(table.read())
    encoded_features = stored_encoding.apply(
        raw_features.filter(calendar.evaluate.covers("session_date"))
    )
    return (
        encoded_features.unionByName(
            stored_encoding.terms.frame, allowMissingColumns=True
        )
        .groupBy("feature", "feature_level")
        .agg(
            *(
                F.max(column).alias(column)
                for column in (*SCALING_COLUMNS, "train_rows")
            ),
            total(F.abs("value")).alias("applied_total"),
        )
    )


def feature_drift(
    spark: SparkSession, data_dir: str, calendar: Calendar = PURCHASE_PERIODS
) -> DataFrame:
    """Measure each purchase feature's drift between the training and scoring shards."""
    is_training = calendar.train.covers(TABLE_SUFFIX_COL)
    shards = read_table(spark, data_dir, "session_shards").filter(
        is_training | calendar.score.covers(TABLE_SUFFIX_COL)
    )
    return compute_feature_drift(
        build_purchase_features(shards, TABLE_SUFFIX_COL),
        PURCHASE_FEATURES,
        is_training,
    )


def feature_auc_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each number of a first visit picks out return buyers on its own: the bar for any model."""
    numeric_cols = [*BASIC_FEATURES, "pageviews", PROGRESS]
    visits = labelled_first_visits(read_table(spark, data_dir, "web_sessions"))
    cells = with_empty_cell(rows_to_cells(visits, RETURN_LABEL)).fillna(0, numeric_cols)
    label_counts = merge_cells(
        cells.unpivot(COUNTS, numeric_cols, "feature", SCORE), "feature", SCORE
    )
    return roc_auc(label_counts, ["feature"]).select("*", model_quality())


def _first_visits_by_period(sessions: DataFrame, **periods: Period) -> DataFrame:
    """Return labelled first visits in the given periods, with the period name in a ``period`` column."""
    visits = labelled_first_visits(sessions, Period.spanning(*periods.values()))
    return visits.withColumn("period", period_name("session_date", **periods)).filter(
        "period IS NOT NULL"
    )
