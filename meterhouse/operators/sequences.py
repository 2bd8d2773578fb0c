"""Window operations on ordered groups that are too large for one window partition.

Each group is split into consecutive slices, such as the days of a timeline. Slices are processed
independently, and only their summaries are passed to the step that combines them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from meterhouse.functions.logic import ColumnOrName


def global_calendar_window(*columns: ColumnOrName) -> WindowSpec:
    """Return an unpartitioned window, which runs in one task. Use only on tables with one row per month or date."""
    return Window.orderBy(*columns)


def preceding_sum(value_column: str, window: WindowSpec) -> Column:
    """Sum ``value_column`` over all preceding rows of a window; 0 for its first row."""
    return F.sum(value_column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_column)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``value_column`` as ``output_column``, like ``lag`` partitioned by ``keys``.

    Rows are ordered by slice and then by ``order_by``, which must have no ties. Only the first and
    last row of each slice go through the window over the whole group.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy("slice", *order_by)
    flagged = df.withColumn("slice", slice_expr).withColumns(
        {
            output_column: F.lag(value_column).over(slice_window),
            "opens": F.row_number().over(slice_window) == 1,
            "closes": F.lead(F.lit(False), default=True).over(slice_window),
        }
    )
    boundary_rows = flagged.filter(F.col("opens") | F.col("closes")).withColumn(
        output_column, F.lag(value_column).over(group_window)
    )
    return (
        flagged.filter(~F.col("opens"))
        .unionByName(boundary_rows.filter("opens"))
        .drop("slice", "opens", "closes")
    )


def running_extremes(
    df: DataFrame,
    keys: Sequence[str],
    slices: Sequence[Column],
    position_column: str,
    delta_column: str,
) -> DataFrame:
    """Summarise the running sum of ``delta_column`` ordered by ``position_column``, which must be unique per group.

    Returns each group's ``highest`` and ``lowest`` running sum after any row, the earliest
    position of the highest (``highest_at``), the first position (``first_at``) and the ``total``.
    ``slices`` partition the positions from coarsest to finest, and are rolled up starting from the finest.
    """
    levels = {f"slice_{depth}": slice_expr for depth, slice_expr in enumerate(slices)}
    summaries = df.withColumns(
        {
            **levels,
            **dict.fromkeys(["first_at", "highest_at"], F.col(position_column)),
            **dict.fromkeys(["total", "highest", "lowest"], F.col(delta_column)),
        }
    )
    high = F.col("before") + F.col("highest")
    low = F.col("before") + F.col("lowest")
    aggregates = [
        F.min("first_at").alias("first_at"),
        F.sum("total").alias("total"),
        F.max(high).alias("highest"),
        F.min_by("highest_at", F.struct(-high, "highest_at")).alias("highest_at"),
        F.min(low).alias("lowest"),
    ]
    for depth in reversed(range(len(levels) + 1)):
        group_columns = [*keys, *list(levels)[:depth]]
        preceding_total = preceding_sum(
            "total", Window.partitionBy(*group_columns).orderBy("first_at")
        )
        summaries = (
            summaries.withColumn("before", preceding_total)
            .groupBy(*group_columns)
            .agg(*aggregates)
        )
    return summaries


def merge_spells(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    size: str,
    max_gap: Column,
) -> DataFrame:
    """Merge time intervals that overlap or are at most ``max_gap`` apart, summing ``size``.

    All of a group's intervals share one window partition, so pre-aggregate events into intervals per slice.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    merge_cutoff = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn("after_gap", F.col(start) > merge_cutoff)
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy(*keys, "spell")
        .agg(F.min(start).alias(start), F.max(end).alias(end), F.sum(size).alias(size))
        .drop("spell")
    )
