"""Column expressions shared by the operators."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies rows even when ids are null or repeated. Rows with equal keys are duplicates.
ROW_KEY = ("doc_id", "text_key")


def text_key() -> Column:
    """Return the text hash used as the second column of :data:`ROW_KEY`."""
    return F.xxhash64("text").alias("text_key")


def dedup_sort_key(*extra_columns: str) -> Column:
    """Return the deduplication sort key: id with nulls last, then an arbitrary but deterministic tiebreaker."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY, *extra_columns)


def pack_input_columns(with_text: bool = True) -> Column:
    """Pack all input columns into a ``document`` struct to avoid name collisions with intermediate columns.

    Set ``with_text`` to False to blank the struct's text when it is carried in a separate column.
    """
    return (
        F.struct("*") if with_text else F.struct("*").withField("text", F.lit(""))
    ).alias("document")


def unpack_input_columns(
    docs: DataFrame, but: Collection[str] = (), **overrides: Column
) -> list[Column]:
    """Extract the columns of ``docs`` from ``document``, excluding those in ``but`` and applying ``overrides``."""
    names = [name for name in docs.columns if name.lower() not in but]
    return [
        overrides.get(name.lower(), F.col("document")[name]).alias(name)
        for name in names
    ]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]
