"""Model evaluation metrics, computed from cells scored by ``LogisticModel.with_margin``.

A metric is null if its denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from visitcast.functions.columns import quoted
from visitcast.functions.scores import (
    PROBABILITY_TICK_BITS,
    clipped_log_loss,
    quantize_probability,
    sigmoid,
)
from visitcast.ml.cells import (
    COUNTS,
    NEGATIVES,
    POSITIVES,
    cell_row_count,
    aggregate_label_counts,
    merge_cells,
)
from visitcast.ml.model import MARGIN, THRESHOLD, LogisticModel
from visitcast.ml.roc import SCORE, roc_auc
from visitcast.operators.ranking import with_rows_above

METRICS = ("precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc")


def score_cells(
    model: LogisticModel, df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate labelled rows by the model's features and ``by``, then score each cell once."""
    required_cols = {model.label, *model.encoding.input_columns, *by}
    projected_df = df.select(
        *(quoted(column) for column in df.columns if column in required_cols)
    )
    return model.with_margin(aggregate_label_counts(projected_df, model.label))


def evaluate(
    model: LogisticModel, df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the six ``METRICS`` on labelled rows, with one output row per model in a family."""
    return measure(score_cells(model, df), model.by, threshold).select(
        *model.by, *METRICS
    )


def measure(
    scored_cells: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the ``METRICS`` for class 1, the label counts, and the predicted and expected positives per group.

    Everything is computed in one pass. The ROC AUC is exact for probabilities quantized to ten decimal places.
    """
    counts = (
        scored_cells.withColumn("_p", sigmoid(MARGIN))
        .withColumn("_flagged", col("_p") > threshold)
        .groupBy(*by, quantize_probability(col("_p")).alias(SCORE))
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in COUNTS),
            expr(f"sum(IF(_flagged, {POSITIVES}, 0)) AS tp"),
            expr(f"sum(IF(_flagged, {NEGATIVES}, 0)) AS fp"),
            expr(f"sum(_p * ({POSITIVES} + {NEGATIVES})) AS expected_positives"),
            F.sum(clipped_log_loss("_p", col(POSITIVES), col(NEGATIVES))).alias("loss"),
        )
    )
    return roc_auc(
        counts, by, PROBABILITY_TICK_BITS, ["tp", "fp", "expected_positives", "loss"]
    ).selectExpr(
        *by,
        "try_divide(tp, tp + fp) AS precision",
        f"try_divide(tp, {POSITIVES}) AS recall",
        f"try_divide(tp + {NEGATIVES} - fp, {POSITIVES} + {NEGATIVES}) AS accuracy",
        f"try_divide(2 * tp, tp + fp + {POSITIVES}) AS f1_score",
        f"try_divide(loss, {POSITIVES} + {NEGATIVES}) AS log_loss",
        "roc_auc",
        *COUNTS,
        "tp + fp AS predicted_positives",
        "expected_positives",
    )


def log_loss(scored_cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only the ``log_loss`` metric of ``measure``, which avoids ranking the scores."""
    loss = clipped_log_loss(sigmoid(MARGIN), col(POSITIVES), col(NEGATIVES))
    return scored_cells.groupBy(*by).agg(
        try_divide(F.sum(loss), F.sum(cell_row_count())).alias("log_loss")
    )


def threshold_curve(scored_cells: DataFrame) -> DataFrame:
    """Compute the confusion matrix and derived rates at each threshold from 1 to 99 percent.

    Each cell is bucketed by the highest threshold it exceeds; cumulative sums give the counts at each threshold.
    """
    probability = sigmoid(MARGIN)
    nearest_percent = rint(probability * 100)
    bucket = when(probability > nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    bucketed_df = scored_cells.select(
        bucket.cast("int").alias("threshold_percent"), *COUNTS
    )
    thresholds_df = scored_cells.sparkSession.range(1, 100, numPartitions=1).selectExpr(
        "int(id) AS threshold_percent", *(f"0L AS {count_col}" for count_col in COUNTS)
    )
    histogram = merge_cells(bucketed_df.unionByName(thresholds_df), "threshold_percent")

    # An unpartitioned window is safe: the histogram has at most 101 rows.
    window = Window.orderBy("threshold_percent")
    at_or_above = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_df = histogram.select(
        "threshold_percent",
        F.sum(POSITIVES).over(at_or_above).alias("tp"),
        F.sum(NEGATIVES).over(at_or_above).alias("fp"),
        zeroifnull(F.sum(POSITIVES).over(below)).alias("fn"),
        zeroifnull(F.sum(NEGATIVES).over(below)).alias("tn"),
    )
    return confusion_df.filter("threshold_percent >= 1").selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
    )


def calibration(
    scored_cells: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and the observed positive rate per group and equal-width bin."""
    probability = sigmoid(MARGIN)
    probability_bin = (
        least(floor(num_bins * probability), lit(num_bins - 1)).cast("int").alias("bin")
    )
    row_count = F.sum(cell_row_count())
    return scored_cells.groupBy(*by, probability_bin).agg(
        row_count.alias("rows"),
        F.sum(POSITIVES).alias(POSITIVES),
        (F.sum(probability * cell_row_count()) / row_count).alias("mean_probability"),
        (F.sum(POSITIVES) / row_count).alias("observed_rate"),
    )


def lift_by_decile(scored_cells: DataFrame) -> DataFrame:
    """Compute lift and cumulative recall per decile, with the highest scores in decile 1.

    Rows whose probabilities tie at ten decimal places share a decile, so some deciles may be missing.
    """
    counts = merge_cells(
        scored_cells, quantize_probability(sigmoid(MARGIN)).alias(SCORE)
    )
    ranked_df = with_rows_above(
        counts.withColumn("rows", cell_row_count()), SCORE, "rows"
    )
    deciles = merge_cells(
        ranked_df, expr("int(1 + 10 * rows_above DIV all_rows) AS decile")
    )

    # An unpartitioned window is safe: there are at most ten deciles.
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum(POSITIVES).over(full_window)
    base_rate = total_positives / F.sum(cell_row_count()).over(full_window)
    return deciles.select(
        "decile",
        cell_row_count().alias("rows"),
        POSITIVES,
        try_divide(col(POSITIVES) / cell_row_count(), base_rate).alias("lift"),
        try_divide(F.sum(POSITIVES).over(cumulative_window), total_positives).alias(
            "cumulative_recall"
        ),
    )
