"""Gradient descent on a weight table, and training with a constant learning rate, which MLlib doesn't offer.

Each step is one aggregation: score the cells, compute each term's gradient from the residuals, and
update its weight in the same query (proximal gradient descent; Beck and Teboulle, 2009). Because the
weights are stored in a table, one pass updates every model in a family.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from visitcast.functions.columns import nested_literal
from visitcast.functions.scores import sigmoid
from visitcast.ml.cells import POSITIVES, cell_row_count
from visitcast.ml.encoding import INTERCEPT, TERM_ID
from visitcast.ml.model import MODEL_ROWS, TERM_COLUMNS, LogisticModel
from visitcast.ml.training import TrainingSet

# Up to this many weights are inlined in the query plan as an array literal. Larger tables are joined to the cells.
MAX_ARRAY_WEIGHTS = 20_000


class GradientDescent:
    """Runs gradient descent on one training set, starting from zero weights. ``model`` is the current model."""

    def __init__(self, training_set: TrainingSet):
        encoding = training_set.encoding
        initial_terms = encoding.terms.with_constants({"weight": 0.0, MODEL_ROWS: 0})
        self.model = LogisticModel(encoding, training_set.label).with_weights(
            initial_terms
        )

        # Encode each cell as a term ID and a value per feature, so that steps only process numeric columns.
        self._features = dict(enumerate(encoding.features))
        self._cells = encoding.with_terms(
            training_set.cells, [TERM_ID, "train_rows"]
        ).select(
            POSITIVES,
            cell_row_count().alias("n"),
            encoding.features[0].term("train_rows").alias(MODEL_ROWS),
            *(
                feature.term(TERM_ID).alias(f"term_{i}")
                for i, feature in self._features.items()
            ),
            *(
                feature.value.alias(f"value_{i}")
                for i, feature in self._features.items()
            ),
        )

    def step(self, next_weight: Column) -> LogisticModel:
        """Update each weight to ``next_weight``, an expression over the term's columns and the loss ``gradient``."""
        margin = " + ".join(f"weight_{i} * value_{i}" for i in self._features)
        stack_args = ", ".join(f"term_{i}, value_{i}" for i in self._features)
        gradients = (
            self._cells_with_weights()
            .withColumn("p", sigmoid(expr(margin)))
            .selectExpr(
                "*", f"stack({len(self._features)}, {stack_args}) AS ({TERM_ID}, value)"
            )
            .groupBy(TERM_ID)
            .agg(
                expr(f"sum((n * p - {POSITIVES}) * value) AS gradient"),
                expr(f"max({MODEL_ROWS}) AS {MODEL_ROWS}"),
            )
        )
        terms = self.model.encoding.terms
        term_cols = [*self.model.by, *TERM_COLUMNS]
        updated_terms = (
            terms.look_up(gradients, {TERM_ID: TERM_ID}, term_cols, "term")
            .selectExpr("*", "term.*")
            .withColumn("weight", next_weight)
            .selectExpr(TERM_ID, *term_cols, MODEL_ROWS)
        )
        self.model = self.model.with_weights(terms.successor(updated_terms))
        return self.model

    def _cells_with_weights(self) -> DataFrame:
        terms = self.model.encoding.terms
        cells = self._cells
        if terms.held is not None and terms.held.num_rows <= MAX_ARRAY_WEIGHTS:
            weights = nested_literal(
                terms.held.sort_by(TERM_ID)["weight"].to_pylist(), "ARRAY<DOUBLE>"
            )
            weight_exprs = (
                f"weights[int(term_{i})] AS weight_{i}" for i in self._features
            )
            return cells.withColumn("weights", weights).selectExpr("*", *weight_exprs)
        for i, f in self._features.items():
            joined_df = terms.where_equal("feature", f.name).look_up(
                cells, {TERM_ID: f"term_{i}"}, ["weight"], "own"
            )
            cells = joined_df.withColumn(f"weight_{i}", col("own.weight")).drop("own")
        return cells


def proximal_step(
    size: Column, l1_reg: float | Column, l2_reg: float | Column
) -> Column:
    """Return the weight after an L2-penalised step of ``size`` against the summed gradient and L1 soft-thresholding."""
    weight = col("weight")
    penalty_mask = expr(f"double(kind != '{INTERCEPT}')")
    updated_weight = weight - size * (col("gradient") + penalty_mask * l2_reg * weight)
    threshold = size * penalty_mask * l1_reg
    return greatest(updated_weight - threshold, lit(0.0)) + least(
        updated_weight + threshold, lit(0.0)
    )


@dataclass(frozen=True)
class ConstantRate:
    """Solver that runs exactly ``max_iterations`` steps at a constant learning rate.

    The learning rate and penalties may be expressions over the term columns, to vary them per model in a family.
    """

    max_iterations: int
    learn_rate: float | Column
    l1_reg: float | Column = 0.0
    l2_reg: float | Column = 0.0

    def __post_init__(self):
        scalars = [
            option
            for option in (self.learn_rate, self.l1_reg, self.l2_reg)
            if not isinstance(option, Column)
        ]
        if self.max_iterations < 1 or any(value < 0 for value in scalars):
            raise ValueError(
                "Training needs at least one step, and no negative rate or penalty."
            )

    def fit(self, training_set: TrainingSet) -> LogisticModel:
        """Run all steps and return the final model."""
        *_, model = self.steps(training_set)
        return model

    def steps(self, training_set: TrainingSet) -> Iterator[LogisticModel]:
        """Yield the initial zero-weight model, then the model after each step."""
        optimizer = GradientDescent(training_set)
        next_weight = proximal_step(
            lit(self.learn_rate) / col(MODEL_ROWS), self.l1_reg, self.l2_reg
        )
        yield optimizer.model
        for _ in range(self.max_iterations):
            yield optimizer.step(next_weight)
