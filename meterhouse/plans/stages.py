"""The monthly batch: ingest, clean, transform, star schema, publish.

Every stage is idempotent, processes all its months in one pass, and overwrites only those months.
"""

import logging
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import MissingMonthsError
from meterhouse.months import Month, describe, in_months, get_distinct_months
from meterhouse.operators import cleaning, features, quality, star
from meterhouse.plans.lake import Lake
from meterhouse.plans.warehouse import Warehouse
from meterhouse.session import run_concurrently
from meterhouse.sources import files
from meterhouse.sources.database import Database
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """The number of rows read and written by a stage."""

    read: int
    written: int


class ValidationResult(NamedTuple):
    """Data quality check results, one row per month, and the months that passed."""

    verdicts: DataFrame
    passed: list[Month]


def ingest(
    incoming: DataFrame, lake: Lake, months: Collection[Month] | None = None
) -> list[Month]:
    """Write new months to the raw layer, optionally limited to ``months``, and return the months written.

    A month that is already in the raw layer is skipped without being read. An empty or
    partially written month does not count as ingested.
    """
    selected = incoming if months is None else incoming.filter(in_months(months))
    new_months = get_distinct_months(
        selected.filter(~in_months(lake.raw.finished_months()))
    )
    if new_months:
        lake.raw.replace(incoming, new_months)
    log.info("Landed %s", describe(new_months))
    return new_months


def validate_file(spark: SparkSession, path: str, year: int) -> None:
    """Validate a single file as delivered. Warnings are logged, and the first error is raised."""
    result = quality.validate(spark.read.parquet(path), year, subject=path)
    log.info("%s passed with %d rows", path, result.n_rows)


def clean(raw: DataFrame, lake: Lake, months: Collection[Month]) -> RowCounts:
    """Write the valid trips of the given raw months to the processed layer."""
    return _write_layer(raw, cleaning.clean, lake.processed, months)


def quarantine(raw: DataFrame, lake: Lake, months: Collection[Month]) -> RowCounts:
    """Write the rejected rows of the given raw months to the quarantine table, with their rejection reasons."""
    return _write_layer(raw, cleaning.rejected, lake.quarantine, months)


def clean_with_quarantine(
    raw: DataFrame, lake: Lake, months: Collection[Month]
) -> RowCounts:
    """Run :func:`clean` and :func:`quarantine` concurrently, and return the row counts from :func:`clean`."""
    return run_concurrently(
        raw.sparkSession,
        (partial(stage, raw, lake, months) for stage in (clean, quarantine)),
    )[0]


def transform(lake: Lake, months: Collection[Month]) -> RowCounts:
    """Add feature columns to the given processed months and write them to the curated layer."""
    return _write_layer(
        lake.processed.read_finished(months),
        features.add_features,
        lake.curated,
        months,
    )


def build_star(
    lake: Lake, months: Collection[Month], superseded_trips: DataFrame | None = None
) -> None:
    """Load the given curated months into the warehouse, plus the dimension keys of any ``superseded_trips``."""
    lake.warehouse.load(lake.curated.read_finished(months), months, superseded_trips)
    log.info("Loaded %s into %s", describe(months), lake.warehouse.root)


def publish(
    warehouse: Warehouse, database: Database, batch_bytes: int = 64 * 2**20
) -> dict[str, int]:
    """Replace the five tables of a SQL database with all stored months, dimensions first.

    The fact table is loaded by month, with small months batched up to ``batch_bytes`` of Parquet.
    Returns the row count of each table, as confirmed by the database. The database is left unchanged if
    a table is missing or a month is partially written, since analysts would treat incomplete data as final.
    """
    if incomplete_months := warehouse.fact.half_written_months():
        raise MissingMonthsError(
            f"Finish loading {describe(incomplete_months)} before publishing {warehouse.root}"
        )
    counts = {}
    for name, df in warehouse.tables().items():
        if name == star.FACT_TABLE:
            counts[name] = database.replace(
                name, df, _build_month_predicates(warehouse.fact, batch_bytes)
            )
        else:
            counts[name] = database.replace(name, df.distinct())
        log.info("Published %d rows of %s", counts[name], name)
    return counts


def run_months(
    raw: DataFrame,
    lake: Lake,
    months: Collection[Month],
    superseded_trips: DataFrame | None = None,
) -> None:
    """Run the given raw months through the processed and curated layers into the warehouse."""
    clean(raw, lake, months)
    transform(lake, months)
    build_star(lake, months, superseded_trips)


def run_all(
    incoming: DataFrame, lake: Lake, database: Database, months: Collection[Month]
) -> None:
    """Run all five stages. A failure in any month aborts the run before the next stage begins."""
    ingest(incoming, lake, months)
    run_months(lake.raw.read_finished(months), lake, months)
    publish(lake.warehouse, database)


def load_directly(
    raw: DataFrame, warehouse: Warehouse, months: Collection[Month] | None = None
) -> None:
    """Load raw months (all by default) into the warehouse without writing the intermediate layers."""
    months = get_distinct_months(raw) if months is None else months
    warehouse.load(features.curate(raw), months)


def load_unfinished(
    raw: DataFrame, warehouse: Warehouse, months: Collection[Month]
) -> list[Month]:
    """Load any of ``months`` that are missing or incomplete in the warehouse, and return them.

    This resumes an interrupted load, or backfills history, without rewriting completed months.
    """
    pending_months = warehouse.unfinished(months)
    if pending_months:
        load_directly(raw, warehouse, pending_months)
    log.info("Completed %s", describe(pending_months))
    return pending_months


def validate_months(raw: DataFrame) -> ValidationResult:
    """Run data quality checks on every raw month, and log its warnings and errors."""
    quality.require_columns(raw)
    check_results = materialize(quality.with_check_results(quality.measure(raw))).rows
    passed_months = []
    for result in sorted(check_results.collect()):
        month = Month(result.src_year, result.src_month)
        quality.log_warnings(month, result)
        if error := quality.get_quality_error(result):
            log.error("%s is held back by %s", month, error)
        else:
            passed_months.append(month)
    return ValidationResult(check_results, passed_months)


def _build_month_predicates(table: MonthTable, batch_bytes: int) -> list[str]:
    """Group all of the table's month partitions into batches by size, and return one SQL predicate per batch."""
    batches, current_bytes = [[]], 0
    for month in sorted(table.months()):
        month_bytes = files.size(table.spark, table.folder(month))
        if current_bytes and current_bytes + month_bytes > batch_bytes:
            batches, current_bytes = [*batches, []], 0
        batches[-1].append(
            " AND ".join(
                f"`{column}` = {value}" for column, value in zip(table.partition, month)
            )
        )
        current_bytes += month_bytes
    return [" OR ".join(batch) or "1 = 1" for batch in batches]


def _write_layer(
    source: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    layer: MonthTable,
    months: Collection[Month],
) -> RowCounts:
    """Apply ``step`` to the given months and write them. Row counts use observations to avoid extra scans."""
    if not months:
        return RowCounts(0, 0)
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = F.count("*").alias("n_rows")
    layer.replace(
        step(
            source.filter(in_months(months)).observe(input_metrics, row_count)
        ).observe(output_metrics, row_count),
        months,
    )
    counts = RowCounts(input_metrics.get["n_rows"], output_metrics.get["n_rows"])
    log.info("%s, %s: read %d rows, wrote %d", layer.root, describe(months), *counts)
    return counts
