"""Month-by-month reconciliation of the stored layers against the raw files.

Layers drift apart when a stage is skipped, a reissue is applied to only some of them, or files are
deleted manually. Each layer is aggregated to one row per month before comparison.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import LoadError, MissingMonthsError
from meterhouse.functions.logic import all_of, any_of
from meterhouse.functions.numbers import money_sum, revenue
from meterhouse.months import Month, describe
from meterhouse.operators import cleaning, star
from meterhouse.operators.features import with_pickup_month
from meterhouse.operators.joins import join_null_safe, find_new_keys
from meterhouse.plans.lake import Lake
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schema import PICKUP_MONTH, SOURCE_MONTH
from meterhouse.sources.layouts import union_all

log = logging.getLogger(__name__)

_LAYER_COUNTS = ("processed_rows", "curated_rows", "fact_rows")
_LAYER_REVENUES = ("processed_revenue", "curated_revenue", "fact_revenue")
_KEY_VIOLATION_COLUMNS = ("orphan_rows", "missing_dates")


def reconcile(lake: Lake, months: Collection[Month] | None = None) -> DataFrame:
    """Return reconciliation metrics for each month present in any layer, optionally limited to ``months``.

    ``kept_rows`` and ``kept_revenue`` come from applying the current cleaning rules to the raw layer. A month is
    ``balanced`` if every downstream layer matches that row count and revenue, there are no
    ``orphan_rows`` (fact rows whose vendor, payment type or route is missing from its dimension), and
    there are no ``missing_dates`` (curated pickup times missing from ``dim_date``).
    """
    is_valid = cleaning.passes_all_rules()
    raw = _aggregate_by_month(
        lake.raw.read(months),
        raw_rows=F.count("*"),
        kept_rows=F.count_if(is_valid),
        kept_revenue=revenue(F.when(is_valid, F.col("total_amount"))),
    )
    processed = _aggregate_by_month(
        lake.processed.read(months),
        processed_rows=F.count("*"),
        processed_revenue=revenue(),
    )
    curated = _aggregate_by_month(
        lake.curated.read(months), curated_rows=F.count("*"), curated_revenue=revenue()
    )
    metrics = _aggregate_by_month(
        union_all(
            [
                raw,
                processed,
                curated,
                _compute_fact_metrics(lake.warehouse, months),
                _count_missing_dates(lake, months),
            ]
        ),
        **{
            name: F.zeroifnull(F.max(name))
            for name in (
                "raw_rows",
                "kept_rows",
                *_LAYER_COUNTS,
                *_KEY_VIOLATION_COLUMNS,
            )
        },
        **{name: F.max(name) for name in ("kept_revenue", *_LAYER_REVENUES)},
    )
    counts_match = all_of(F.col(name) == F.col("kept_rows") for name in _LAYER_COUNTS)
    revenue_matches = all_of(
        F.col(name).eqNullSafe(F.col("kept_revenue")) for name in _LAYER_REVENUES
    )
    return metrics.withColumn(
        "balanced",
        counts_match
        & revenue_matches
        & all_of(F.col(name) == 0 for name in _KEY_VIOLATION_COLUMNS),
    )


def require_reconciled(lake: Lake, months: Collection[Month] | None = None) -> None:
    """Log the metrics of each month that fails reconciliation, and raise :class:`LoadError` if any do."""
    metrics_by_month = {
        Month(row.src_year, row.src_month): row
        for row in reconcile(lake, months).collect()
    }
    if not metrics_by_month:
        raise MissingMonthsError(
            f"{lake.raw.root} and the layers beside it hold nothing to verify"
        )
    unbalanced_months = sorted(
        month for month, row in metrics_by_month.items() if not row.balanced
    )
    for month in unbalanced_months:
        log.error("%s does not balance: %s", month, metrics_by_month[month].asDict())
    if unbalanced_months:
        raise LoadError(
            f"The layers disagree about {describe(unbalanced_months)}; run these months again"
        )
    log.info("All layers agree about %s", describe(metrics_by_month))


def _count_missing_dates(lake: Lake, months: Collection[Month] | None) -> DataFrame:
    missing_keys = find_new_keys(
        star.DATE.keys_in(lake.curated.read(months)),
        lake.warehouse.dates.read(months),
        star.DATE.keys,
    )
    keys_with_month = with_pickup_month(
        missing_keys, *star.DATE.keys
    ).withColumnsRenamed(dict(zip(PICKUP_MONTH, SOURCE_MONTH)))
    return _aggregate_by_month(keys_with_month, missing_dates=F.count("*"))


def _compute_fact_metrics(
    warehouse: Warehouse, months: Collection[Month] | None
) -> DataFrame:
    """Compute monthly fact metrics, pre-aggregating by key so a high-volume vendor or route cannot skew the joins."""
    key_totals = (
        warehouse.fact.read(months)
        .withColumnsRenamed(dict(zip(PICKUP_MONTH, SOURCE_MONTH)))
        .groupBy(
            *SOURCE_MONTH,
            *(F.col(source).alias(key) for key, source in star.CODE_KEYS.items()),
        )
        .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("amount"))
    )
    for dimension in star.CODE_DIMENSIONS:
        dimension_keys = (
            warehouse.dimension(dimension)
            .select(*dimension.keys, F.lit(True).alias(dimension.name))
            .distinct()
        )
        key_totals = join_null_safe(key_totals, dimension_keys, dimension.keys, "left")
    is_orphan = any_of(F.isnull(dimension.name) for dimension in star.CODE_DIMENSIONS)
    return _aggregate_by_month(
        key_totals,
        fact_rows=F.sum("trips"),
        orphan_rows=F.sum(F.when(is_orphan, F.col("trips"))),
        fact_revenue=revenue("amount"),
    )


def _aggregate_by_month(rows: DataFrame, **metrics: Column) -> DataFrame:
    return rows.groupBy(*SOURCE_MONTH).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
