"""Document quality classifier: boosted trees that use only text statistics as features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from visitcast.llm.batches import matrix_to_lists, slice_by_text_size
from visitcast.llm.boosting import BoostedTrees, BoostingParams
from visitcast.llm.frames import column, text_or_empty
from visitcast.llm.text_statistics import STATISTICS, compute_text_statistics

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.7


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> BoostedTrees:
    """Fit the classifier on at most ``max_rows`` labelled documents, sampled uniformly by id hash.

    Statistics, not texts, are collected to the driver. Null ids and labels other than 0 or 1 are ignored. Duplicate
    ids are resolved by majority vote, and ties are dropped. With no labels, the model always predicts 0.5.
    """
    valid_labels_df = labels_df.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_labels_df = valid_labels_df.filter(
        col("id").isNotNull() & col("label").isin(0, 1)
    )
    majority_df = (
        valid_labels_df.groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label") != 0.5)
    )
    sample_df = majority_df.orderBy(xxhash64("id"), "id").limit(max_rows)

    @arrow_udf("array<float>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(_compute_statistics(texts))

    texts_df = documents_df.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    train_df = texts_df.join(broadcast(sample_df), "id").select(
        "id", "label", statistics_udf("text").alias("statistics")
    )
    table = (
        train_df.groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    features = np.asarray(pc.list_flatten(table["statistics"])).reshape(
        -1, len(STATISTICS)
    )
    return boosting.fit(features, np.asarray(table["label"]).round())


def quality_score(model: BoostedTrees, text_col: str = "text") -> Column:
    """Return the probability that the full text is high quality. Null texts and texts with no words score 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = _compute_statistics(texts)
        return pa.array(
            np.where(
                features[:, STATISTICS.index("words")] > 0, model.predict(features), 0.0
            )
        )

    return score(text_or_empty(text_col))


def drop_low_quality(
    documents_df: DataFrame,
    model: BoostedTrees,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, with all columns. Duplicate rows are all kept or all dropped."""
    return documents_df.filter(quality_score(model, text_col) >= threshold)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    batch_stats = [
        compute_text_statistics(batch["text"])
        for batch in slice_by_text_size(pa.table({"text": texts}).to_batches(), "text")
    ]
    return (
        np.concatenate(batch_stats)
        if batch_stats
        else np.empty((0, len(STATISTICS)), np.float32)
    )
