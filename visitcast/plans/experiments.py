"""Small modelling experiments, each demonstrating one component of ``visitcast.ml``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from visitcast.functions.scores import model_quality
from visitcast.functions.sessions import TABLE_SUFFIX_COL, VISITOR_COL
from visitcast.ml.cells import aggregate_label_counts, replicate_per_value
from visitcast.ml.converged import Converged
from visitcast.ml.descent import ConstantRate
from visitcast.ml.encoding import Encoding
from visitcast.ml.metrics import METRICS, evaluate, measure, score_cells
from visitcast.ml.roc import margin_roc_auc
from visitcast.ml.store import ModelStore
from visitcast.ml.training import TrainingSet
from visitcast.operators.features import (
    PURCHASE_LABEL,
    LabelledVisits,
    build_purchase_features,
)
from visitcast.plans.calendars import PURCHASE_PERIODS, RETURN_PERIODS
from visitcast.plans.monitoring import CANDIDATE, LIVE, load_imported_model
from visitcast.plans.purchase import (
    PURCHASE_MODEL,
    fit_purchase_model,
    build_shard_features,
)
from visitcast.plans.return_buyers import BASIC_SPEC
from visitcast.sources.tables import read_table

L1_PENALTIES = (0, 1, 10, 100)


def pageviews_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for a maximum-likelihood purchase model with page views as its only feature."""
    shards_df = read_table(spark, data_dir, "session_shards")
    train_df = build_shard_features(shards_df, PURCHASE_PERIODS.train).select(
        PURCHASE_LABEL, "pageviews"
    )
    return evaluate(
        Converged().fit(TrainingSet.from_rows(train_df)),
        build_shard_features(shards_df, PURCHASE_PERIODS.evaluate),
    )


def unpenalised_purchase_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase model's weights after three iterations at learning rate 1, without regularisation."""
    train_df = build_shard_features(
        read_table(spark, data_dir, "session_shards"), PURCHASE_PERIODS.train
    )
    return (
        ConstantRate(max_iterations=3, learn_rate=1.0)
        .fit(TrainingSet.from_rows(train_df))
        .weights()
    )


def sparsity_by_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term count and weight norm of each purchase model feature at each L1 penalty."""
    train_df = build_shard_features(
        read_table(spark, data_dir, "session_shards"), PURCHASE_PERIODS.train
    )
    cells_df = replicate_per_value(
        aggregate_label_counts(train_df, PURCHASE_LABEL), "l1_reg", L1_PENALTIES
    )
    solver = ConstantRate(
        max_iterations=5, learn_rate=0.1, l1_reg=col("l1_reg"), l2_reg=0.1
    )
    terms_df = solver.fit(TrainingSet.from_cells(cells_df, by=["l1_reg"])).terms
    aggs = (count("*").alias("terms"), F.sum(F.abs("weight")).alias("weight_norm"))
    return terms_df.groupBy("l1_reg", "feature").agg(*aggs)


def quick_return_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic return-buyer weights after five iterations at learning rate 1, using a custom label column."""
    visits = LabelledVisits(read_table(spark, data_dir, "web_sessions"))
    training_set = BASIC_SPEC.training_set(visits, RETURN_PERIODS.train)
    return ConstantRate(max_iterations=5, learn_rate=1.0).fit(training_set).weights()


def encoded_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring period's purchase features in long format, with one row per session and active term."""
    shards_df = read_table(spark, data_dir, "session_shards")
    encoding = Encoding.learn_from_rows(
        build_shard_features(shards_df, PURCHASE_PERIODS.train).drop(PURCHASE_LABEL)
    )
    id_cols = [TABLE_SUFFIX_COL, VISITOR_COL, "visit_id"]
    return encoding.apply(
        build_shard_features(shards_df, PURCHASE_PERIODS.score, *id_cols), keep=id_cols
    )


def replace_imported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the imported purchase model, overwrite it with a newly trained one, and return the reloaded terms."""
    shards_df = read_table(spark, data_dir, "session_shards")
    store = ModelStore.fresh(spark)
    store.save(PURCHASE_MODEL, load_imported_model(spark, data_dir, LIVE))
    store.save(PURCHASE_MODEL, fit_purchase_model(shards_df, PURCHASE_PERIODS.train))
    return store.load(PURCHASE_MODEL).terms


def metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live purchase model's six evaluation metrics per marketing channel."""
    features_df = build_purchase_features(
        read_table(spark, data_dir, "web_sessions"), "channel_grouping"
    )
    scored_df = score_cells(
        load_imported_model(spark, data_dir, LIVE), features_df, ["channel_grouping"]
    )
    return measure(scored_df, ["channel_grouping"]).select("channel_grouping", *METRICS)


def roc_auc_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live purchase model's exact ROC AUC per daily shard, to find when performance began to degrade."""
    features_df = build_purchase_features(
        read_table(spark, data_dir, "session_shards"), TABLE_SUFFIX_COL
    )
    return margin_roc_auc(
        score_cells(
            load_imported_model(spark, data_dir, LIVE), features_df, [TABLE_SUFFIX_COL]
        ),
        [TABLE_SUFFIX_COL],
    )


def likely_purchases(
    spark: SparkSession, data_dir: str, threshold: float = 0.2
) -> DataFrame:
    """Return the scoring period's sessions with the live model's predictions. The default threshold favours recall."""
    features_df = build_shard_features(
        read_table(spark, data_dir, "session_shards"),
        PURCHASE_PERIODS.score,
        VISITOR_COL,
        "visit_id",
    )
    return load_imported_model(spark, data_dir, LIVE).predict(features_df, threshold)


def candidate_grades_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate purchase model's ROC AUC and quality grade per device category."""
    features_df = build_purchase_features(
        read_table(spark, data_dir, "web_sessions"), "device.device_category"
    )
    scored_df = score_cells(
        load_imported_model(spark, data_dir, CANDIDATE),
        features_df,
        ["device_category"],
    )
    return margin_roc_auc(scored_df, ["device_category"]).select(
        "device_category", "roc_auc", model_quality()
    )
