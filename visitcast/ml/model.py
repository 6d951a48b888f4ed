"""A fitted logistic model, and scoring with it."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, zeroifnull

from visitcast.functions.scores import sigmoid
from visitcast.ml.encoding import INTERCEPT, SCALING_COLUMNS, TERM_KEY, Encoding
from visitcast.operators.joins import SideTable

MARGIN = "_margin"
CONTRIBUTIONS = "_contributions"
# On every term, the number of rows that its model was trained on; null for a model made elsewhere.
MODEL_ROWS = "model_rows"
TERM_COLUMNS = (*TERM_KEY, "weight", *SCALING_COLUMNS)
THRESHOLD = 0.5


@dataclass(frozen=True)
class LogisticModel:
    """An encoding whose terms have weights. Scoring uses built-in expressions only.

    With ``by`` columns it is a family of models, and each row is scored by that of its own group.
    """

    encoding: Encoding
    label: str = "label"

    @classmethod
    def from_terms(
        cls, terms: DataFrame, label: str = "label", by: Sequence[str] = ()
    ) -> "LogisticModel":
        """Take up a model made elsewhere. If a term is listed twice, its weights add up."""
        merged = terms.groupBy(*by, *TERM_KEY).agg(
            F.sum("weight").alias("weight"),
            *(F.max(column).alias(column) for column in SCALING_COLUMNS),
            expr(f"bigint(NULL) AS {MODEL_ROWS}"),
        )
        return cls(Encoding.from_terms(merged, by), label)

    @classmethod
    def family(
        cls, by: str, members: Mapping[str | int, "LogisticModel"]
    ) -> "LogisticModel":
        """Put single models side by side under the column ``by``, so that one pass can score them all."""
        tables = (
            model.table.withColumn(by, lit(key)) for key, model in members.items()
        )
        label = next(iter(members.values())).label
        return cls(
            Encoding.from_terms(reduce(DataFrame.unionByName, tables), [by]), label
        )

    @property
    def by(self) -> tuple[str, ...]:
        """The columns that tell the members of a family apart; none for a single model."""
        return self.encoding.by

    @property
    def table(self) -> DataFrame:
        """All that there is to store of the model."""
        return self.encoding.terms.frame.select(*self.by, *TERM_COLUMNS, MODEL_ROWS)

    @property
    def terms(self) -> DataFrame:
        """One row per term, zero weights included, with all that scoring needs."""
        return self.table.drop(MODEL_ROWS)

    def weights(self) -> DataFrame:
        """Each term's weight, beside the number of rows that its model was trained on."""
        return self.table.select(
            *self.by,
            "feature",
            "feature_level",
            "weight",
            col(MODEL_ROWS).alias("train_rows"),
        )

    def member(self, *key: str | int | None) -> "LogisticModel":
        """The single model that a family has for these values of ``by``."""
        terms = self.table
        for column, value in zip(self.by, key, strict=True):
            terms = terms.filter(col(column).eqNullSafe(value)).drop(column)
        return LogisticModel(Encoding.from_terms(terms), self.label)

    def with_weights(self, terms: SideTable) -> "LogisticModel":
        """The same model with other weights for the same terms."""
        return replace(self, encoding=replace(self.encoding, terms=terms))

    def summary(self) -> DataFrame:
        """Per model, its ``intercept`` and the sum of its other weights' absolute values, ``weight_norm``."""
        return self.terms.groupBy(*self.by).agg(
            expr(f"sum(IF(kind = '{INTERCEPT}', weight, 0)) AS intercept"),
            expr(f"sum(IF(kind = '{INTERCEPT}', 0, abs(weight))) AS weight_norm"),
        )

    def with_margin(self, rows: DataFrame) -> DataFrame:
        """Add each row's log-odds as ``MARGIN``. A level that the model doesn't know adds 0."""
        features = self.encoding.features
        margin = reduce(operator.add, self._contributions())
        weighted = self.encoding.with_terms(rows, ["weight"])
        return weighted.withColumn(MARGIN, margin).drop(
            *(feature.term_column for feature in features)
        )

    def with_contributions(self, rows: DataFrame) -> DataFrame:
        """Add ``CONTRIBUTIONS``: what each feature adds to the row's margin, in the order of the features."""
        features = self.encoding.features
        weighted = self.encoding.with_terms(rows, ["weight"]).withColumn(
            CONTRIBUTIONS, array(*self._contributions())
        )
        return weighted.drop(*(feature.term_column for feature in features))

    def predict(self, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``predicted_<label>``, 1 above the threshold, and ``predicted_<label>_prob``.

        All input columns pass through. Their order doesn't matter, nor whether the label is among them.
        """
        predicted = f"predicted_{self.label}"
        probability = sigmoid(MARGIN)
        outputs = {
            predicted: (probability > threshold).cast("bigint"),
            f"{predicted}_prob": probability,
        }
        return self.with_margin(rows).withColumns(outputs).drop(MARGIN)

    def _contributions(self) -> list[Column]:
        return [
            zeroifnull(feature.term("weight")) * feature.value
            for feature in self.encoding.features
        ]
