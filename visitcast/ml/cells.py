"""Aggregation of labelled rows into cells: one row of label counts per distinct combination of feature values.

Loss, gradients and all metrics depend only on these counts, so the raw table is scanned once with
map-side aggregation and all later passes run over the cells. This also handles skew: a value found
in a third of the rows reduces to a few cells with large counts.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull, lit

from visitcast.functions.columns import quoted

POSITIVES = "positives"
NEGATIVES = "negatives"
COUNTS = (POSITIVES, NEGATIVES)


def rows_to_cells(df: DataFrame, label: str) -> DataFrame:
    """Replace the label with count columns. Rows with a null label are dropped; non-binary labels fail the job."""
    if label not in df.columns:
        raise ValueError(f"The input has no label column {label!r}.")
    if reserved := set(COUNTS) & set(df.columns):
        raise ValueError(
            f"Rename the columns {sorted(reserved)}: cells keep their counts under these names."
        )
    positives = expr(
        f"""CASE CAST({quoted(label)} AS DOUBLE) WHEN 1 THEN 1L WHEN 0 THEN 0L
            ELSE raise_error(concat('A label must be 0 or 1, not ', CAST({quoted(label)} AS STRING))) END"""
    )
    labelled_df = df.filter(isnotnull(quoted(label)))
    return labelled_df.withColumns(
        {POSITIVES: positives, NEGATIVES: 1 - positives}
    ).drop(label)


def aggregate_label_counts(df: DataFrame, label: str) -> DataFrame:
    """Group by all columns except the label and count the positive and negative rows."""
    return merge_cells(
        rows_to_cells(df, label),
        *(quoted(column) for column in df.columns if column != label),
    )


def merge_cells(cells: DataFrame, *columns: str | Column) -> DataFrame:
    """Group cells by ``columns`` and sum their label counts."""
    return cells.groupBy(*columns).agg(
        *(F.sum(count_col).alias(count_col) for count_col in COUNTS)
    )


def with_empty_cell(cells: DataFrame, **values) -> DataFrame:
    """Append a zero-count cell, so that its group is reported even for empty input. Unspecified columns are null."""
    columns = (
        lit(value).alias(name)
        for name, value in (values | dict.fromkeys(COUNTS, 0)).items()
    )
    return cells.unionByName(
        cells.sparkSession.range(0, 1, numPartitions=1).select(*columns),
        allowMissingColumns=True,
    )


def cell_row_count() -> Column:
    """Return the number of input rows aggregated into a cell."""
    return expr(f"{POSITIVES} + {NEGATIVES}")


def replicate_per_value(
    cells: DataFrame, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Replicate the cells once per value, so that each model in a family gets the full dataset."""
    return cells.withColumn(column, explode(lit(list(values))))
