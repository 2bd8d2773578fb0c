"""Row-level validation rules for filtering meter records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import minutes_between, month_number
from meterhouse.functions.logic import is_false_or_null
from meterhouse.schema import DROPOFF, PICKUP, SOURCE_MONTH

# Conditions for a valid trip. Nulls fail; Spark treats NaN as greater than zero.
RECORD_RULES = {
    "fare": "fare_amount > 0",
    "distance": "trip_distance > 0",
    "pickup": f"{PICKUP} IS NOT NULL",
    "dropoff": f"{DROPOFF} IS NOT NULL",
    "order": f"{DROPOFF} > {PICKUP}",
}
# The pickup must fall in the month of the record's source file.
SOURCE_MONTH_RULES = {
    "year": f"year({PICKUP}) = src_year",
    "month": f"month({PICKUP}) = src_month",
}
RULES = RECORD_RULES | SOURCE_MONTH_RULES


def passes_rules(*rules: str) -> Column:
    """True for records that satisfy all the named ``RULES``."""
    return F.expr(" AND ".join(RULES[rule] for rule in rules))


def is_valid_trip() -> Column:
    """True for valid trip records, regardless of their source month."""
    return passes_rules(*RECORD_RULES)


def is_in_source_month() -> Column:
    """True for records whose pickup month matches their source month."""
    return passes_rules(*SOURCE_MONTH_RULES)


def passes_all_rules() -> Column:
    """True for the records that :func:`clean` keeps."""
    return passes_rules(*RULES)


def months_late() -> Column:
    """Return the calendar months from the pickup to the source month; negative for early records."""
    return month_number(*SOURCE_MONTH) - month_number(F.year(PICKUP), F.month(PICKUP))


def clean(raw: DataFrame) -> DataFrame:
    """Filter to valid records that match their source month, and add ``trip_duration_minutes``.

    Each row is checked against its own ``src_year`` and ``src_month``, so multiple months can be
    cleaned in one pass. Out-of-month records are dropped, not reassigned. All other columns pass through.
    """
    return raw.filter(passes_all_rules()).withColumn(
        "trip_duration_minutes", minutes_between(PICKUP, DROPOFF)
    )


def rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its condition. A null timestamp is not also flagged for order or month."""
    return {
        "fare": is_false_or_null(passes_rules("fare")),
        "distance": is_false_or_null(passes_rules("distance")),
        "no_pickup": ~passes_rules("pickup"),
        "no_dropoff": ~passes_rules("dropoff"),
        "time_order": ~passes_rules("order"),
        "wrong_month": ~is_in_source_month(),
    }


def rejected(raw: DataFrame) -> DataFrame:
    """Return exactly the records that :func:`clean` drops, each with a comma-separated list of ``reasons``."""
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in rejection_conditions().items()
        ),
    )
    return raw.filter(is_false_or_null(passes_all_rules())).withColumn(
        "reasons", reasons
    )
