"""Training to convergence, with MLlib's quasi-Newton solver."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from visitcast.ml.cells import NEGATIVES, POSITIVES
from visitcast.ml.encoding import INTERCEPT, INTERCEPT_NAME, TERM_ID
from visitcast.ml.model import MODEL_ROWS, LogisticModel
from visitcast.ml.training import TrainingSet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Converged:
    """Solver that iterates until the training objective improves by no more than ``tolerance``.

    ``max_iterations`` is only a safeguard against non-convergence; reaching it logs a warning.
    """

    l1_reg: float = 0.0
    l2_reg: float = 0.0
    max_iterations: int = 10_000
    tolerance: float = 1e-4

    def fit(self, training_set: TrainingSet) -> LogisticModel:
        """Fit a single model. Empty or single-class input has no optimum and is rejected.

        The same solver is used at every scale. It keeps only the weights in memory, at 8 MB per million terms.
        """
        training_set = training_set.with_both_labels()
        encoding = training_set.encoding
        terms = training_set.encoding.terms
        num_terms = terms.frame.count() if terms.held is None else terms.held.num_rows
        # Term IDs are assigned in feature name order, and a sparse vector requires ascending indices.
        features = sorted(
            (f for f in encoding.features if f.kind != INTERCEPT), key=lambda f: f.name
        )
        vector = _sparse_vector(
            num_terms, [f.term(TERM_ID) for f in features], [f.value for f in features]
        )
        instances = (
            encoding.with_terms(training_set.cells, [TERM_ID])
            .select(vector.alias("features"), POSITIVES, NEGATIVES)
            .selectExpr(
                "features", f"stack(2, 1D, {POSITIVES}, 0D, {NEGATIVES}) AS (label, n)"
            )
            .filter("n > 0")
        )

        num_rows, _ = training_set.label_counts()
        penalty = self.l1_reg + self.l2_reg
        estimator = LogisticRegression(
            family="binomial",
            weightCol="n",
            standardization=False,
            regParam=penalty / num_rows,
            elasticNetParam=self.l1_reg / penalty if penalty else 0.0,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        # Persist the input, because MLlib scans it twice before caching its own copy.
        try:
            mllib_model = estimator.fit(instances.persist())
        finally:
            instances.unpersist()
        if mllib_model.summary.totalIterations >= self.max_iterations:
            log.warning(
                "Training stopped after %d iterations, before it converged.",
                self.max_iterations,
            )

        weights = mllib_model.coefficients.toArray().tolist()
        weights[
            terms.where_equal("feature", INTERCEPT_NAME).held[TERM_ID][0].as_py()
        ] = mllib_model.intercept
        weighted = terms.with_values(TERM_ID, "weight", pa.array(weights))
        return LogisticModel(encoding, training_set.label).with_weights(
            weighted.with_constants({MODEL_ROWS: num_rows})
        )


def _sparse_vector(size: int, indices: list[Column], values: list[Column]) -> Column:
    """Build an MLlib sparse vector from ascending indices. A JSON round trip is the only way to avoid a UDF."""
    udt_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        array(*indices).alias("indices"),
        array(*values).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(udt_struct.alias("vector"))), schema)["vector"]
