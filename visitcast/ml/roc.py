"""ROC AUC: the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.

Pairs are never materialized and no single task sorts all scores. Rows are first aggregated per score.
Scores are integers, so dropping their low bits partitions them into blocks of bounded size. Each block
is reduced to one row with its concordant pair count; the same step is then repeated across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from visitcast.functions.scores import MARGIN_TICK_BITS, quantize_margin
from visitcast.ml.cells import COUNTS, NEGATIVES, POSITIVES, merge_cells
from visitcast.ml.model import MARGIN
from visitcast.operators.ranking import BLOCK_BITS
from visitcast.workspace import checkpoint_dataframe

SCORE = "score"

_BINS_PER_UNIT = 1000.0
_BIN_BITS = 21


def roc_auc(
    counts: DataFrame,
    by: Sequence[str] = (),
    score_bits: int = 64,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``roc_auc`` and the label counts per group. The AUC is null unless both classes are present.

    ``counts`` has one row per group and ``score``, a non-null integer of at most ``score_bits`` bits.
    The columns in ``sum_cols`` are summed in the same aggregation.
    """
    totals = [
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in (*COUNTS, *sum_cols)
    ]
    # Count pairs as doubles: the pair count overflows a 64-bit integer long before the row count does.
    df = counts.withColumn("wins", expr(f"{POSITIVES} / 2D * {NEGATIVES}"))
    concordant_pairs = expr(
        f"sum(wins + double({POSITIVES}) * (negatives_so_far - {NEGATIVES})) AS wins"
    )
    for remaining_bits in range(score_bits, 0, -BLOCK_BITS):
        partition_cols = [*by, "block"] if remaining_bits > BLOCK_BITS else list(by)
        df = (
            df.withColumn("block", shiftright(SCORE, BLOCK_BITS))
            .withColumn(
                "negatives_so_far",
                F.sum(NEGATIVES).over(
                    Window.partitionBy(*partition_cols).orderBy(SCORE)
                ),
            )
            .groupBy(*partition_cols)
            .agg(concordant_pairs, *totals)
            .withColumnRenamed("block", SCORE)
        )
    return df.selectExpr(
        *by,
        *COUNTS,
        *sum_cols,
        f"try_divide(wins, double({POSITIVES}) * {NEGATIVES}) AS roc_auc",
    )


def margin_roc_auc(scored_cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC from margins, which distinguish probabilities that tie at ten decimal places."""
    return roc_auc(
        merge_cells(scored_cells, *by, quantize_margin(MARGIN).alias(SCORE)),
        by,
        MARGIN_TICK_BITS,
    )


def estimate_roc_auc(
    scored_cells: DataFrame, by: Sequence[str] = (), tolerance: float = 0.005
) -> DataFrame:
    """Approximate the AUC to within ``tolerance``, using a margin histogram whose size doesn't grow with the row count.

    Only pairs within a bin of several distinct scores can be miscounted, each by 0.5, which gives an error bound.
    Falls back to the exact AUC if scores are so tightly clustered that any group's bound exceeds ``tolerance``.
    """
    histogram = scored_cells.groupBy(
        *by, quantize_margin(MARGIN, _BINS_PER_UNIT).alias(SCORE)
    ).agg(
        *(F.sum(count_col).alias(count_col) for count_col in COUNTS),
        expr(
            f"IF(min({MARGIN}) < max({MARGIN}), sum({POSITIVES}) / 2D * sum({NEGATIVES}), 0) AS doubt"
        ),
    )
    auc_df = checkpoint_dataframe(roc_auc(histogram, by, _BIN_BITS, ["doubt"]))
    if auc_df.filter(
        col("doubt") > tolerance * col(POSITIVES) * col(NEGATIVES)
    ).isEmpty():
        return auc_df.drop("doubt")
    return margin_roc_auc(scored_cells, by)
