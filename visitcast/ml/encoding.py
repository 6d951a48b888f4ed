"""Feature encoding of raw columns for linear models.

An encoding is a table with one row per term:

* the intercept, always 1;
* each numeric feature, standardised by its training mean and population standard deviation; 0 if null or undefined;
* each training level of a string or boolean feature, one-hot encoded. Null and '' are separate levels,
  and unseen levels encode as all zeros.

Storing it as a table avoids per-row vectors and any limit on cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    nanvl,
    struct,
    try_divide,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from visitcast.functions.columns import quoted
from visitcast.ml.cells import (
    COUNTS,
    NEGATIVES,
    POSITIVES,
    cell_row_count,
    with_empty_cell,
)
from visitcast.operators.joins import SideTable

INTERCEPT = "intercept"
NUMERIC = "numeric"
CATEGORY = "category"
INTERCEPT_NAME = "(intercept)"

TERM_ID = "term_id"
TERM_KEY = ("feature", "feature_level", "kind")
SCALING_COLUMNS = ("feature_mean", "feature_stddev")


@dataclass(frozen=True)
class Feature:
    """A model input. Its column expressions apply to the output of ``Encoding.with_terms``."""

    name: str
    kind: str

    @classmethod
    def of(cls, column: StructField) -> "Feature":
        """Create a feature, inferring its kind from the column's data type."""
        if isinstance(column.dataType, NumericType):
            return cls(column.name, NUMERIC)
        if isinstance(column.dataType, StringType | BooleanType):
            return cls(column.name, CATEGORY)
        raise ValueError(
            f"Feature {column.name!r} is {column.dataType.simpleString()}, not a number, text or boolean."
        )

    @property
    def term_column(self) -> str:
        """The name of the struct column that holds a row's matching term."""
        return f"_term_{self.name}"

    def term(self, field: str) -> Column:
        """Return a field of the row's matching term, or null if there is no match."""
        return expr(f"{quoted(self.term_column)}.{field}")

    @property
    def key(self) -> Column:
        """The row's term lookup key, whether or not it exists in the encoding."""
        level = quoted(self.name) if self.kind == CATEGORY else "NULL"
        parts = (lit(self.name), expr(f"CAST({level} AS STRING)"), lit(self.kind))
        return struct(
            *(part.alias(name) for part, name in zip(parts, TERM_KEY, strict=True))
        )

    @property
    def number(self) -> Column:
        """The raw value of a numeric feature, with NaN as null; null for other kinds."""
        raw = quoted(self.name) if self.kind == NUMERIC else "NULL"
        return expr(f"nanvl(CAST({raw} AS DOUBLE), NULL)")

    @property
    def value(self) -> Column:
        """The encoded value for the matching term."""
        if self.kind != NUMERIC:
            return lit(1.0)
        standardised = try_divide(
            self.number - self.term("feature_mean"), self.term("feature_stddev")
        )
        return coalesce(nanvl(standardised, lit(0.0)), lit(0.0))


@dataclass(frozen=True)
class Encoding:
    """A term lookup table for ``features``, with the intercept as the first feature.

    With ``by`` columns it holds one encoding per group, and each row uses its group's encoding.
    """

    terms: SideTable
    features: tuple[Feature, ...]
    by: tuple[str, ...] = ()

    @classmethod
    def learn(cls, cells: DataFrame, by: Sequence[str] = ()) -> "Encoding":
        """Fit an encoding on cells in one aggregation. All columns except ``by`` and the label counts are features.

        ``train_rows`` counts the rows with a term's level, or the non-null rows for a numeric term.
        Each term is also assigned a ``term_id``, which the solvers use as its key.
        """
        inputs = [
            Feature.of(column)
            for column in cells.schema
            if column.name not in (*by, *COUNTS)
        ]
        features = (Feature(INTERCEPT_NAME, INTERCEPT), *inputs)
        entries = array(
            *(struct(f.key.alias("key"), f.number.alias("x")) for f in features)
        )
        long_df = cells.select(
            *by, POSITIVES, cell_row_count().alias("n"), inline(entries)
        ).select("*", "key.*")

        # Spark has no weighted variance. The sum of n * (x - mean)^2 equals
        # count * (cov(n * x, x) - mean * cov(n, x)), which avoids the precision loss of a naive sum of squares.
        row_count = "sum(IF(kind = 'numeric' AND x IS NULL, 0, n))"
        mean = f"try_divide(sum(n * x), {row_count})"
        sum_sq_dev = f"IF(min(x) = max(x), 0, abs(count(x) * (covar_pop(n * x, x) - {mean} * covar_pop(n, x))))"
        terms = long_df.groupBy(*by, *TERM_KEY).agg(
            expr(f"{mean} AS feature_mean"),
            expr(f"sqrt(try_divide({sum_sq_dev}, {row_count})) AS feature_stddev"),
            expr(f"{row_count} AS train_rows"),
            F.sum(POSITIVES).alias("train_positives"),
        )
        terms = terms.filter((col("kind") != CATEGORY) | (col("train_rows") > 0))
        return cls(SideTable.of(terms).numbered(TERM_ID), features, tuple(by))

    @classmethod
    def learn_from_rows(cls, df: DataFrame) -> "Encoding":
        """Fit an encoding on all columns of unlabelled rows. Numeric features get a term even for empty input."""
        cells = df.groupBy(*map(quoted, df.columns)).agg(
            lit(0).alias(POSITIVES), count("*").alias(NEGATIVES)
        )
        return cls.learn(with_empty_cell(cells))

    @classmethod
    def from_terms(cls, terms: DataFrame, by: Sequence[str] = ()) -> "Encoding":
        """Load an encoding from a stored term table, whose keys must be unique."""
        table = SideTable.of(terms)
        if table.held is None:
            pairs = table.frame.select("feature", "kind").distinct().collect()
        else:
            pairs = set(
                zip(
                    table.held["feature"].to_pylist(),
                    table.held["kind"].to_pylist(),
                    strict=True,
                )
            )
        if not pairs:
            raise LookupError("The table holds no terms.")
        if unknown := {kind for _, kind in pairs} - {INTERCEPT, NUMERIC, CATEGORY}:
            raise ValueError(f"Unknown kinds of term: {unknown}.")
        features = sorted(
            (Feature(*pair) for pair in pairs),
            key=lambda f: (f.kind != INTERCEPT, f.name),
        )
        return cls(table, tuple(features), tuple(by))

    @property
    def input_columns(self) -> list[str]:
        """The required input columns."""
        return [
            *self.by,
            *(feature.name for feature in self.features if feature.kind != INTERCEPT),
        ]

    def with_terms(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add a struct column per feature with the ``fields`` of each row's matching term. Features match by name."""
        if missing := set(self.input_columns) - set(df.columns):
            raise ValueError(f"The input lacks the feature columns {sorted(missing)}.")
        for feature in self.features:
            join_keys = {column: column for column in self.by}
            if feature.kind == CATEGORY:
                join_keys["feature_level"] = feature.name
            term_cols = list(
                dict.fromkeys(
                    [*fields, *SCALING_COLUMNS] if feature.kind == NUMERIC else fields
                )
            )
            df = self.terms.where_equal("feature", feature.name).look_up(
                df, join_keys, term_cols, feature.term_column
            )
        return df

    def apply(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode rows in long format: one row per input row and matching term, with the encoded ``value``."""
        entries = (
            struct(
                f.key.alias("key"),
                f.value.alias("value"),
                isnotnull(f.term("kind")).alias("known"),
            )
            for f in self.features
        )
        long_df = self.with_terms(df, ["kind"]).select(*keep, inline(array(*entries)))
        return long_df.filter("known").select(*keep, "key.*", "value")
