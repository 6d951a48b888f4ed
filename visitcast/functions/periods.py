"""Date range utilities."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``, compared as YYYYMMDD strings.

    Comparing the stored strings instead of parsed dates allows predicate pushdown to the Parquet scan.
    """

    first: str
    last: str

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The period ends on {self.last}, before it begins on {self.first}."
            )

    def __contains__(self, day: str) -> bool:
        return self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        """Return true for rows where ``column`` falls within the period."""
        return col(column).between(self.first, self.last)

    @classmethod
    def of_month(cls, month: str) -> "Period":
        """Return the period covering a YYYYMM month."""
        return cls(f"{month}01", f"{month}31")

    @classmethod
    def spanning(cls, *periods: "Period") -> "Period":
        """Return the shortest period that contains all the given periods."""
        return cls(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )


class PeriodUnion:
    """A union of periods, which need not be contiguous."""

    def __init__(self, *periods: Period):
        self.periods = periods

    def __contains__(self, day: str) -> bool:
        return any(day in period for period in self.periods)


def next_month(month: str) -> str:
    """Return the month after the given YYYYMM month."""
    if not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is no month such as 201701.")
    return (
        f"{int(month[:4]) + 1:04d}01"
        if month.endswith("12")
        else f"{int(month) + 1:06d}"
    )


def iter_months(first: str, last: str) -> Iterator[str]:
    """Yield each month from ``first`` to ``last``, inclusive."""
    while first <= last:
        yield first
        first = next_month(first)


def period_name(column: str, **periods: Period) -> Column:
    """Return the name of the first period that contains ``column``, or null if none matches."""
    return coalesce(
        *(when(period.covers(column), name) for name, period in periods.items())
    )
