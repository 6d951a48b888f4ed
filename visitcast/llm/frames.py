"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, broadcast, coalesce, col, lit

from visitcast.functions.columns import quoted

MAX_BROADCAST_NUMBERS = 2_000_000


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column(name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def is_broadcastable(df: DataFrame, numbers: Column) -> bool:
    """Check whether a materialized DataFrame with ``numbers`` numeric values per row is small enough to broadcast."""
    return (df.agg(F.sum(numbers)).first()[0] or 0) <= MAX_BROADCAST_NUMBERS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized numeric DataFrame and add a broadcast hint if it is small; otherwise return it as is."""
    return broadcast(df) if is_broadcastable(df, lit(len(df.columns))) else df
