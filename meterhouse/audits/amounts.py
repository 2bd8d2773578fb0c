"""Audits for anomalous amounts that pass the cleaning rules. All audits take curated trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import month_number
from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import (
    is_finite,
    money_sum,
    round_to_cents,
    value_bands,
)
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ranks import nearest_rank, values_at
from meterhouse.operators.sequences import global_calendar_window, running_extremes
from meterhouse.schema import PICKUP_MONTH, RIDE_KEY, ROUTE
from meterhouse.sources.scratch import materialize

EXTRA_CHARGE_COLUMNS = ("tip_amount", "surcharge_amount", "tolls_amount")
AMOUNT_TOLERANCE = 0.005


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Count trips whose total is above or below the fare plus extra charges, per month and vendor."""
    expected_total = sum(
        (F.zeroifnull(column) for column in EXTRA_CHARGE_COLUMNS), F.col("fare_amount")
    )
    discrepancy = F.col("gap")
    return (
        trips.withColumn("gap", F.col("total_amount") - expected_total)
        .filter(is_finite(discrepancy))
        .groupBy(*PICKUP_MONTH, "VendorID")
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(discrepancy > AMOUNT_TOLERANCE).alias("n_over"),
            F.count_if(discrepancy < -AMOUNT_TOLERANCE).alias("n_under"),
            round_to_cents(
                money_sum(
                    F.when(
                        F.abs(discrepancy) > AMOUNT_TOLERANCE, F.abs(discrepancy)
                    ).otherwise(0.0)
                )
            ).alias("gap_amount"),
        )
    )


def fare_outliers(trips: DataFrame, reach: float = 1.5) -> DataFrame:
    """Return trips whose fare is more than ``reach`` interquartile ranges outside their route's exact quartiles."""
    valid_trips = trips.filter(all_not_null(*ROUTE) & is_finite("fare_amount"))
    quartiles = materialize(
        values_at(
            valid_trips,
            ROUTE,
            "fare_amount",
            {"q1": nearest_rank(0.25), "q3": nearest_rank(0.75)},
        )
    )
    q1, q3 = F.col("q1"), F.col("q3")
    within_bounds = F.col("fare_amount").between(
        q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)
    )
    return (
        join_lookup(valid_trips, quartiles, ROUTE)
        .filter(~within_bounds)
        .select(*RIDE_KEY, "fare_amount", q1, q3)
    )


def fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each month's fares and the previous month's.

    Each distinct fare's relative frequency is added to its own month and subtracted from the next, so
    the running sum is the difference between the two empirical CDFs. Drift is its maximum absolute value.
    """
    frequencies = materialize(
        trips.filter(is_finite("fare_amount"))
        .groupBy(*PICKUP_MONTH, "fare_amount")
        .count()
        .withColumn("month", month_number(*PICKUP_MONTH))
    ).right_sized()
    monthly_counts = frequencies.groupBy("month", *PICKUP_MONTH).agg(
        F.sum("count").alias("trip_count")
    )
    share = F.col("count") / F.col("trip_count")
    cdf_diff_steps = (
        frequencies.join(monthly_counts.select("month", "trip_count"), "month")
        .select(
            "month",
            "fare_amount",
            F.posexplode(F.array(share, -share)).alias("months_on", "share"),
        )
        .groupBy((F.col("month") + F.col("months_on")).alias("month"), "fare_amount")
        .agg(F.sum("share").alias("step"))
    )
    cdf_diff_extremes = running_extremes(
        cdf_diff_steps, ["month"], value_bands("fare_amount"), "fare_amount", "step"
    )
    prev_month_window = global_calendar_window("month").rangeBetween(-1, -1)
    month_pairs = monthly_counts.withColumn(
        "prev_count", F.max("trip_count").over(prev_month_window)
    ).filter(all_not_null("prev_count"))
    drift = F.least(F.greatest(F.abs("highest"), F.abs("lowest")), F.lit(1.0))
    return month_pairs.join(cdf_diff_extremes, "month").select(
        *PICKUP_MONTH, "trip_count", "prev_count", drift.alias("drift")
    )
