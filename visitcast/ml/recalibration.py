"""Probability calibration by isotonic regression (Zadrozny and Elkan, 2002).

The calibration is a monotonic step function whose steps are called *bands*. It never reverses the order of two scores.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, when

from visitcast.functions.columns import nested_literal, total
from visitcast.functions.scores import PROBABILITY_TICKS, quantize_probability, sigmoid
from visitcast.ml.cells import NEGATIVES, POSITIVES, cell_row_count, merge_cells
from visitcast.ml.model import MARGIN
from visitcast.workspace import checkpoint_dataframe, create_small_dataframe

_BANDS_SCHEMA = (
    "band INT, lowest_p DOUBLE, calibrated_probability DOUBLE, train_rows BIGINT"
)


def fit_isotonic_bands(scored_cells: DataFrame) -> DataFrame:
    """Fit the least-squares increasing step function. Returns one row per band, or no rows for empty input.

    MLlib pools the scores in parallel. The few resulting steps are then pooled again using integer counts,
    because floating-point rounding can leave two steps with the same rate unmerged.
    """
    scores = checkpoint_dataframe(
        _aggregate_by_probability(scored_cells).withColumn("rows", cell_row_count())
    )
    rates = scores.withColumn("rate", col(POSITIVES) / col("rows"))
    bounds = (
        IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="rows")
        .fit(rates)
        .boundaries
    )
    steps = scores.groupBy(_find_band_index(bounds.toArray().tolist())).agg(
        F.min("p"), F.sum(POSITIVES), F.sum("rows")
    )

    bands = []
    for _, min_p, positives, count in sorted(steps.collect()):
        while bands and bands[-1][1] * count >= positives * bands[-1][2]:
            min_p, prev_positives, prev_count = bands.pop()
            positives, count = positives + prev_positives, count + prev_count
        bands.append((min_p, positives, count))
    rows = [
        (band, min_p, positives / count, count)
        for band, (min_p, positives, count) in enumerate(bands, start=1)
    ]
    return create_small_dataframe(scored_cells.sparkSession, rows, _BANDS_SCHEMA)


def with_calibrated_probability(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the ``band`` and ``calibrated_probability`` for column ``p``. The latter is null if ``bands`` is empty."""
    steps = sorted(bands.select("lowest_p", "calibrated_probability").collect())
    probabilities = nested_literal(
        [probability for _, probability in steps], "ARRAY<DOUBLE>"
    )
    banded_df = df.withColumn("band", _find_band_index([min_p for min_p, _ in steps]))
    return banded_df.withColumn(
        "calibrated_probability", get(probabilities, col("band") - 1)
    )


def calibration_gain_by_band(bands: DataFrame, scored_cells: DataFrame) -> DataFrame:
    """Return each band with its evaluation row counts and their squared error before and after calibration."""

    def sum_squared_error(prob_col: str) -> Column:
        return total(
            col(POSITIVES) * (1 - col(prob_col)) ** 2
            + col(NEGATIVES) * col(prob_col) ** 2
        )

    aggregations = {
        "eval_rows": total(cell_row_count()),
        "eval_positives": total(POSITIVES),
        "error_before": sum_squared_error("p"),
        "error_after": sum_squared_error("calibrated_probability"),
    }
    by_band = with_calibrated_probability(
        _aggregate_by_probability(scored_cells), bands
    ).groupBy("band")
    metrics_df = by_band.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return bands.join(metrics_df, "band", "left").fillna(0, list(aggregations))


def _aggregate_by_probability(scored_cells: DataFrame) -> DataFrame:
    return merge_cells(
        scored_cells,
        (quantize_probability(sigmoid(MARGIN)) / PROBABILITY_TICKS).alias("p"),
    )


def _find_band_index(bounds: list[float]) -> Column:
    """Binary search the ascending ``bounds`` and return how many are at most ``p``, with a minimum of 1."""
    edges = nested_literal(bounds, "ARRAY<DOUBLE>")
    strides = [2**bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(edges, count + stride - 1) <= col("p"), count + stride
        ).otherwise(count)

    return aggregate(lit(strides), lit(1), advance)
