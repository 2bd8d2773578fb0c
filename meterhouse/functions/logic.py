"""Helpers for building and combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, i.e. for the rows a filter on it would drop."""
    return ~condition.eqNullSafe(True)
