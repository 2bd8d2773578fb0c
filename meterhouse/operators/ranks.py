"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds all values of a group in the memory of one task, and a ranking
window sorts them in one task. This module first uses a histogram to find the narrow value ranges
(bands) that contain the requested positions, then sorts only the distinct values in those bands.

A position is a 1-based rank in ascending order. It is a SQL expression over ``n_values``, the size of
the group, such as ``ceil(n_values / 2)``.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import value_bands
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sequences import preceding_sum
from meterhouse.sources.scratch import materialize

MAX_VALUES_PER_SORT = 1_000_000


def nearest_rank(quantile: float) -> str:
    """Return SQL for the first position with at least the fraction ``quantile`` of the group at or below it."""
    fraction = Fraction(str(quantile))
    return f"ceil(n_values * {fraction.numerator} / {fraction.denominator})"


def values_at(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, str],
    weight: str | None = None,
    max_values_per_sort: int = MAX_VALUES_PER_SORT,
) -> DataFrame:
    """Return each group's non-null count as ``n_values`` and its value at each named position.

    ``weight`` optionally gives the frequency of each row's value. ``df`` is scanned twice. A band
    with more than ``max_values_per_sort`` entries is split into finer bands, using a
    materialized copy of its distinct values.
    """
    group_columns = [*keys, "n_values"]
    candidates = df.filter(all_not_null(value_column)).selectExpr(
        *keys,
        f"{value_column} AS value",
        f"{weight or 1} AS weight",
        "bigint(NULL) AS n_values",
        "0 AS below",
    )
    for band in value_bands("value"):
        banded = candidates.withColumn("band", band)
        target_bands = materialize(
            _find_buckets_at_positions(banded, keys, "band", positions),
            fullest=F.max("entries"),
        )
        band_lookup = target_bands.derive(
            target_bands.rows.select(*group_columns, "band", "below")
        )
        candidates = join_lookup(
            banded.drop("n_values", "below"), band_lookup, [*keys, "band"]
        )
        if (target_bands.metrics["fullest"] or 0) <= max_values_per_sort:
            break
        candidates = materialize(
            candidates.groupBy(*group_columns, "below", "value").agg(
                F.sum("weight").alias("weight")
            )
        ).rows
    aggregates = (
        F.expr(f"max(value) FILTER (WHERE {_contains_position(position)}) AS {name}")
        for name, position in positions.items()
    )
    return (
        _find_buckets_at_positions(candidates, keys, "value", positions)
        .groupBy(*group_columns)
        .agg(*aggregates)
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``n_values`` and each named quantile per group, interpolating linearly between the two nearest values."""
    positions, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        fraction = Fraction(str(probability))
        low = f"{name}_low"
        high = f"{name}_high"
        scaled_index = f"(n_values - 1) * {fraction.numerator}"
        positions[low] = f"floor({scaled_index} / {fraction.denominator}) + 1"
        positions[high] = f"ceil({scaled_index} / {fraction.denominator}) + 1"
        interpolation_weight = (
            f"({scaled_index} % {fraction.denominator} / {fraction.denominator})"
        )
        quantile_exprs.append(
            f"if({low} = {high}, {low}, {low} + ({high} - {low}) * {interpolation_weight}) AS {name}"
        )
    return values_at(df, keys, value_column, positions).selectExpr(
        *keys, "n_values", *quantile_exprs
    )


def _contains_position(position: str) -> str:
    """Return a SQL predicate for ``position`` falling in a bucket's ranks, ``below + 1`` to ``below + weight``."""
    return f"({position}) - below BETWEEN 1 AND weight"


def _find_buckets_at_positions(
    df: DataFrame, keys: Sequence[str], bucket_column: str, positions: Mapping[str, str]
) -> DataFrame:
    """Count values per bucket (a band or a single value), and keep the buckets containing a requested position.

    In the input, ``below`` is the number of values below the parent band, so it also identifies that band.
    """
    histogram = df.groupBy(*keys, "n_values", "below", bucket_column).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("entries")
    )
    if keys:
        # Few bands remain per group. Co-locating them avoids a shuffle in the caller's aggregation.
        histogram = histogram.repartition(*keys)
    parent_window = Window.partitionBy(*keys, "below").orderBy(bucket_column)
    total = F.sum("weight").over(
        parent_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_counts = histogram.withColumns(
        {
            "n_values": F.coalesce("n_values", total),
            "below": F.col("below") + preceding_sum("weight", parent_window),
        }
    )
    return cumulative_counts.filter(
        " OR ".join(map(_contains_position, positions.values()))
    )
