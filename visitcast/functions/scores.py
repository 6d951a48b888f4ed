"""Column expressions for transforming and evaluating model scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    nanvl,
    negative,
    when,
)

# Model quality grades and their exclusive ROC AUC lower bounds, best first.
GRADES = (("good", 0.9), ("fair", 0.8), ("decent", 0.7), ("not great", 0.6))
LOWEST_GRADE = "poor"

# Scores are quantized to integers ("ticks") before ranking so that floating-point noise cannot break ties.
PROBABILITY_TICKS = 1e10
PROBABILITY_TICK_BITS = 34
MARGIN_TICKS = 1e10
MARGIN_TICK_BITS = 44

_SATURATED_MARGIN = 800.0
_MIN_PROBABILITY = 1e-15


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def sigmoid(margin: Column | str) -> Column:
    """Convert a margin (log-odds) to a probability."""
    return 1.0 / (1.0 + exp(negative(margin)))


def softplus(margin: Column) -> Column:
    """Compute ln(1 + exp(margin)) without overflow. This is the log loss of a row with label 0."""
    return greatest(margin, lit(0.0)) + log1p(exp(negative(F.abs(margin))))


def clipped_log_loss(
    probability: Column | str, positives: Column, negatives: Column
) -> Column:
    """Compute the total log loss of rows that share a probability, clipping it away from 0 and 1."""
    clipped = clip(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return negative(positives * ln(clipped) + negatives * ln(1.0 - clipped))


def quantize_probability(probability: Column) -> Column:
    """Quantize a probability to an integer, keeping ten decimal places of precision."""
    return floor(probability * PROBABILITY_TICKS + 0.5)


def quantize_margin(
    margin: Column | str, ticks_per_unit: float = MARGIN_TICKS
) -> Column:
    """Quantize a margin to an integer, clipping extreme values where the sigmoid is saturated."""
    return floor(
        clip(margin, -_SATURATED_MARGIN, _SATURATED_MARGIN) * ticks_per_unit + 0.5
    )


def model_quality(roc_auc_col: str = "roc_auc") -> Column:
    """Map ROC AUC to a quality grade. A null or NaN AUC maps to the lowest grade."""
    auc = nanvl(roc_auc_col, lit(None))
    grade_exprs = (when(auc > threshold, grade) for grade, threshold in GRADES)
    return coalesce(*grade_exprs, lit(LOWEST_GRADE)).alias("model_quality")
