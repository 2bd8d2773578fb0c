"""Helpers for calendar months, the unit in which trips are delivered, stored and overwritten."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.functions.logic import any_of
from meterhouse.schema import SOURCE_MONTH


class Month(NamedTuple):
    """A calendar month. Months sort in calendar order."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def following(self) -> "Month":
        """Return the next month."""
        return Month(self.year + self.month // 12, self.month % 12 + 1)


def parse_months(year: int | str, months: Iterable[int | str]) -> list[Month]:
    """Parse a year and month numbers, optionally zero-padded, into a sorted, deduplicated list of months."""
    parsed = sorted({Month(int(year), int(month)) for month in months})
    for month in parsed:
        if not 1 <= month.month <= 12:
            raise ValueError(f"{month.month} is not a month; expected 1 to 12")
    return parsed


def in_months(
    months: Iterable[Month], columns: tuple[str, str] = SOURCE_MONTH
) -> Column:
    """Build a predicate for the given months that supports partition and row group pruning."""
    year_column, month_column = columns
    months_by_year = defaultdict(list)
    for year, month in sorted(set(months)):
        months_by_year[year].append(f"{month:d}")
    predicates = (
        f"({year_column} = {year:d} AND {month_column} IN ({', '.join(month_numbers)}))"
        for year, month_numbers in months_by_year.items()
    )
    return F.expr(" OR ".join(predicates) or "false")


def with_source_month(df: DataFrame, month: Month) -> DataFrame:
    """Tag every row with the year and month of its source file."""
    return df.withColumns(
        {name: F.lit(value) for name, value in zip(SOURCE_MONTH, month)}
    )


def get_distinct_months(
    df: DataFrame, columns: tuple[str, str] = SOURCE_MONTH
) -> list[Month]:
    """Return the sorted distinct months in ``df``. The collected list grows with the number of months, not rows."""
    return sorted(Month(*row) for row in df.select(*columns).distinct().collect())


class TimeRange(NamedTuple):
    """The earliest and latest timestamps observed within a month, as strings."""

    month: Month
    first: str
    last: str


def get_time_ranges(df: DataFrame, time_column: str) -> list[TimeRange]:
    """Return the time range that ``df`` covers in each month. A streaming micro-batch usually spans only minutes."""
    bounds = (agg_func(time_column).cast("string") for agg_func in (F.min, F.max))
    monthly_bounds = df.groupBy(F.year(time_column), F.month(time_column)).agg(*bounds)
    return [
        TimeRange(Month(year, month), first, last)
        for year, month, first, last in monthly_bounds.collect()
    ]


def in_time_ranges(time_ranges: Iterable[TimeRange], time_column: str) -> Column:
    """Build a predicate for the given time ranges that supports Parquet row group pruning."""
    return any_of(
        F.col(time_column).between(
            timestamp_ntz_literal(time_range.first),
            timestamp_ntz_literal(time_range.last),
        )
        for time_range in time_ranges
    )


def describe(months: Iterable[Month]) -> str:
    """Format months for logs and error messages."""
    return ", ".join(str(Month(*month)) for month in sorted(months)) or "no month"
