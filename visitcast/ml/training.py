"""Training data preparation and the objective function shared by both solvers.

The objective is (summed log loss + l1 * sum(|w|) + l2 / 2 * sum(w^2)) / n, where n is the number of
training rows. The intercept is not regularised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from visitcast.functions.columns import total
from visitcast.functions.scores import softplus
from visitcast.ml.cells import (
    NEGATIVES,
    POSITIVES,
    cell_row_count,
    aggregate_label_counts,
)
from visitcast.ml.encoding import INTERCEPT, INTERCEPT_NAME, Encoding
from visitcast.ml.model import MARGIN, LogisticModel
from visitcast.workspace import checkpoint_dataframe


class InvalidTrainingDataError(ValueError):
    """Raised when the training data is empty or contains only one class."""


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed cells and their encoding. Solvers iterate over these without rescanning the source."""

    cells: DataFrame
    encoding: Encoding
    label: str

    @classmethod
    def from_rows(
        cls, df: DataFrame, label: str = "label", by: Sequence[str] = ()
    ) -> "TrainingSet":
        """Build a training set from labelled rows. Every column except ``label`` and ``by`` is a feature."""
        return cls.from_cells(aggregate_label_counts(df, label), label, by)

    @classmethod
    def from_cells(
        cls, cells_df: DataFrame, label: str = "label", by: Sequence[str] = ()
    ) -> "TrainingSet":
        """Build a training set from pre-aggregated cells (label counts per feature combination)."""
        cells_df = checkpoint_dataframe(cells_df)
        return cls(cells_df, Encoding.learn(cells_df, by), label)

    def label_counts(self) -> tuple[int, int]:
        """Return the total and positive row counts of an ungrouped training set."""
        if self.encoding.by:
            raise ValueError(
                "A grouped training set has label counts per group: see its encoding's terms."
            )
        intercepts = self.encoding.terms.where_equal(
            "feature", INTERCEPT_NAME
        ).held.to_pylist()
        return (
            (intercepts[0]["train_rows"], intercepts[0]["train_positives"])
            if intercepts
            else (0, 0)
        )

    def with_both_labels(self) -> "TrainingSet":
        """Validate that both classes are present and return this training set."""
        row_count, positive_count = self.label_counts()
        if not 0 < positive_count < row_count:
            raise InvalidTrainingDataError(
                f"Training needs both labels, but {positive_count} of {row_count} rows are labelled 1."
            )
        return self


def mean_log_loss() -> Column:
    """Aggregate scored cells into the mean log loss per row, computed from margins without clipping."""
    margin = col(MARGIN)
    loss = col(POSITIVES) * softplus(-margin) + col(NEGATIVES) * softplus(margin)
    return try_divide(F.sum(loss), F.sum(cell_row_count()))


def objective(
    model: LogisticModel,
    training_set: TrainingSet,
    l1_reg: float = 0.0,
    l2_reg: float = 0.0,
) -> float:
    """Evaluate the objective function at a single model's weights."""
    loss = model.with_margin(training_set.cells).agg(mean_log_loss()).first()[0]
    if not l1_reg and not l2_reg:
        return loss
    abs_weight = F.abs("weight")
    penalty_df = model.terms.filter(col("kind") != INTERCEPT).agg(
        total(l1_reg * abs_weight + l2_reg / 2 * abs_weight * abs_weight)
    )
    row_count, _ = training_set.label_counts()
    return loss + penalty_df.first()[0] / row_count
