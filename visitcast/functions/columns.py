"""Small helpers for building columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal. Catalyst constant-folds the JSON at planning time, so it is not parsed per row."""
    return from_json(lit(json.dumps(value)), data_type)


def count_literals(**counts: int) -> list[Column]:
    """Return precomputed counts as named BIGINT literal columns."""
    return [lit(count).cast("bigint").alias(name) for name, count in counts.items()]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return coalesce(condition, lit(False)).cast("bigint")
