"""Data quality checks that a monthly file must pass before it is loaded.

A single aggregation computes metrics for any number of files; each check is a condition on those metrics.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.errors import QualityError
from meterhouse.schema import PICKUP, REQUIRED_COLUMNS, SOURCE_MONTH

log = logging.getLogger(__name__)

# Per-file quality thresholds. A percentage exactly at its threshold passes.
MAX_NULL_PICKUP_PERCENT = 1
MAX_NEGATIVE_FARE_PERCENT = 5
MIN_EXPECTED_ROWS = 100_000

FILE_KEY = (*SOURCE_MONTH, "revision")


class QualityCheck(NamedTuple):
    """A quality check. All fields except ``severity`` are SQL expressions over the output of :func:`measure`."""

    severity: str
    observed: str
    threshold: str
    passed: str


def _max_percent_check(count_column: str, max_percent: int) -> QualityCheck:
    """Build a maximum-percentage check. It compares integers, so rounding cannot cause a false failure."""
    percent = f"try_divide(100 * {count_column}, n_rows)"
    return QualityCheck(
        "error",
        percent,
        f"{max_percent}",
        f"100 * {count_column} <= {max_percent} * n_rows",
    )


CHECKS = {
    "not_empty": QualityCheck("error", "n_rows", "0", "n_rows > 0"),
    "min_rows": QualityCheck(
        "warning", "n_rows", f"{MIN_EXPECTED_ROWS}", f"n_rows >= {MIN_EXPECTED_ROWS}"
    ),
    "null_pickup": _max_percent_check("n_null_pickup", MAX_NULL_PICKUP_PERCENT),
    "negative_fare": _max_percent_check("n_negative_fare", MAX_NEGATIVE_FARE_PERCENT),
    "pickup_year": QualityCheck(
        "warning", "year(first_pickup)", "src_year", "year(first_pickup) <=> src_year"
    ),
}


def measure(raw: DataFrame, keys: Sequence[str] = SOURCE_MONTH) -> DataFrame:
    """Compute the quality metrics for each group of raw rows. Supports streaming DataFrames."""
    return raw.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(PICKUP)).alias("n_null_pickup"),
        F.count_if(F.col("fare_amount") < 0).alias("n_negative_fare"),
        F.min(PICKUP).alias("first_pickup"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Return one row per source month and check, with the observed value and its threshold."""
    stack_args = ", ".join(
        f"'{name}', '{check.severity}', double({check.observed}), double({check.threshold}), {check.passed}"
        for name, check in CHECKS.items()
    )
    stack_expr = f"stack({len(CHECKS)}, {stack_args}) AS (check_name, severity, observed, threshold, passed)"
    return measure(raw).selectExpr(*SOURCE_MONTH, stack_expr)


def with_check_results(
    metrics: DataFrame, has_columns: Column | bool = True
) -> DataFrame:
    """Run the checks in order, stopping at the first error.

    Adds ``first_error`` and the warnings ``low_volume`` and ``year_mismatch``. A warning is null
    if its check was skipped because of an earlier error.
    """
    failed = {name: F.expr(f"NOT ({check.passed})") for name, check in CHECKS.items()}
    file_error = F.when(~F.lit(has_columns), "schema").when(
        failed["not_empty"], "empty"
    )
    data_error = F.when(failed["null_pickup"], "null_pickup").when(
        failed["negative_fare"], "negative_fare"
    )
    first_error = F.coalesce(file_error, data_error)
    return metrics.withColumns(
        {
            "first_error": first_error,
            "low_volume": F.when(file_error.isNull(), failed["min_rows"]),
            "year_mismatch": F.when(first_error.isNull(), failed["pickup_year"]),
        }
    )


def delivered_column_names() -> Column:
    """Return the distinct column names of a registered file; empty if the file was unreadable."""
    return F.coalesce(
        F.array_distinct(F.array_compact("column_names")),
        F.array().cast("array<string>"),
    )


def missing_column_names() -> Column:
    """Return the required columns missing from a registered file. Names must match exactly."""
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), delivered_column_names())


def check_registered_files(register: DataFrame, records: DataFrame) -> DataFrame:
    """Return check results for every registered file, given the records of all months and revisions."""
    metrics = register.join(measure(records, FILE_KEY), list(FILE_KEY), "left").fillna(
        0, ["n_rows"]
    )
    results = with_check_results(
        metrics, has_columns=F.size(missing_column_names()) == 0
    )
    return results.select(
        "file_path", "n_rows", "first_error", "low_volume", "year_mismatch"
    )


def require_columns(raw: DataFrame) -> None:
    """Raise :class:`QualityError` if any required column is missing. Names must match exactly."""
    missing = sorted(set(REQUIRED_COLUMNS).difference(raw.columns))
    if missing:
        raise QualityError(
            "schema", f"required columns are missing: {', '.join(missing)}"
        )


def log_warnings(subject: object, result: Row) -> None:
    """Log the warnings in a row from :func:`with_check_results`."""
    if result.low_volume:
        log.warning(
            "%s has only %d rows; %d or more are usual",
            subject,
            result.n_rows,
            MIN_EXPECTED_ROWS,
        )
    if result.year_mismatch:
        log.warning(
            "%s starts in %d, not in %d",
            subject,
            result.first_pickup.year,
            result.src_year,
        )


def get_quality_error(result: Row) -> QualityError | None:
    """Return the error for a row from :func:`with_check_results`, or None if it has no error."""
    match result.first_error:
        case None:
            return None
        case "null_pickup":
            detail = f"{result.n_null_pickup / result.n_rows:.2%} of the rows have no pickup time"
        case "negative_fare":
            detail = f"{result.n_negative_fare / result.n_rows:.2%} of the rows have a negative fare"
        case _:
            detail = "there are no usable rows"
    return QualityError(result.first_error, detail)


def validate(raw: DataFrame, year: int, subject: str = "The delivery") -> Row:
    """Validate the rows of one file. Logs warnings, then raises the first error or returns the check results."""
    require_columns(raw)
    result = with_check_results(
        measure(raw, keys=()).withColumn("src_year", F.lit(year))
    ).first()
    log_warnings(subject, result)
    if error := get_quality_error(result):
        raise error
    return result
