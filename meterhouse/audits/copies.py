"""Audits for duplicate records and refunds. All audits take raw trips.

They use grouped counts instead of self-joins, so partial aggregation collapses duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import is_finite, money_sum, revenue
from meterhouse.months import Month, in_months, get_distinct_months
from meterhouse.operators.cleaning import passes_all_rules
from meterhouse.operators.features import with_pickup_month
from meterhouse.schema import CORE_COLUMNS, DROPOFF, PICKUP, PICKUP_MONTH, RIDE_KEY

_MONTHS_PER_MASK = 63


def duplicate_trips(raw_trips: DataFrame) -> DataFrame:
    """Return each duplicated record with its number of copies and the number of monthly files containing it."""
    return (
        raw_trips.groupBy(*CORE_COLUMNS)
        .agg(
            F.count("*").alias("n_copies"),
            _count_distinct_source_months(get_distinct_months(raw_trips)).alias(
                "n_files"
            ),
        )
        .filter(F.col("n_copies") > 1)
    )


def _count_distinct_source_months(months: Sequence[Month]) -> Column:
    """Build an aggregate expression that counts a group's distinct source months using bitmasks.

    ``count_distinct`` would shuffle every record a second time.
    """
    total = F.lit(0).cast("long")
    for start in range(0, len(months), _MONTHS_PER_MASK):
        mask_months = months[start : start + _MONTHS_PER_MASK]
        bits = (
            F.when(in_months([month]), 1 << bit)
            for bit, month in enumerate(mask_months)
        )
        total += F.bit_count(F.bit_or(F.coalesce(*bits, F.lit(0))))
    return total


def match_refunds(raw_trips: DataFrame) -> DataFrame:
    """Count refunds with and without a matching charge, per refunded ride and amount.

    Cleaning drops a refund for its negative fare but keeps the charge, which overstates revenue.
    """
    fare = F.col("fare_amount")
    refunded_rides = (
        raw_trips.filter(all_not_null(PICKUP, DROPOFF) & is_finite(fare) & (fare != 0))
        .groupBy(*RIDE_KEY, F.abs(fare).alias("amount"))
        .agg(
            F.count_if(fare < 0).alias("n_refunds"),
            F.count_if(fare > 0).alias("n_charges"),
        )
        .filter(F.col("n_refunds") > 0)
    )
    matched_count = F.least("n_refunds", "n_charges")
    return refunded_rides.withColumns(
        {"n_matched": matched_count, "n_orphans": F.col("n_refunds") - matched_count}
    )


def net_revenue(raw_trips: DataFrame) -> DataFrame:
    """Compute monthly trips and revenue, both as the warehouse reports them and net of duplicates and refunds.

    A charge is identified by its ride key and fare. Net figures deduplicate each charge's valid
    records, keeping the highest total, and exclude the charge if any file contains a matching refund.
    """
    fare = F.col("fare_amount")
    is_valid = passes_all_rules()
    not_refunded = ~F.col("is_refunded")
    valid_total = F.when(is_valid, F.col("total_amount"))
    charges = (
        raw_trips.filter(is_valid | (fare < 0))
        .groupBy(*RIDE_KEY, F.abs(fare))
        .agg(
            F.count_if(is_valid).alias("records"),
            money_sum(valid_total).alias("stated"),
            F.max(valid_total).alias("charged"),
            F.bool_or(fare < 0).alias("is_refunded"),
        )
        .filter(F.col("records") > 0)
    )
    return (
        with_pickup_month(charges)
        .groupBy(*PICKUP_MONTH)
        .agg(
            F.sum("records").alias("trip_count"),
            revenue("stated"),
            F.sum(F.col("records") - 1).alias("n_repeats"),
            F.count_if("is_refunded").alias("n_refunded"),
            F.count_if(not_refunded).alias("net_trips"),
            revenue(F.when(not_refunded, F.col("charged"))).alias("net_revenue"),
        )
    )
