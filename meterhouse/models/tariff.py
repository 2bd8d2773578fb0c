"""Estimation of the meter tariff from recorded fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.schema import PICKUP_MONTH

METERED_RATE_CODE = 1
MIN_TRIPS = 10
# Records above these limits are excluded as meter faults, because least squares is sensitive to outliers.
MAX_MILES, MAX_MINUTES, MAX_FARE = 100, 180, 500
# Relative tolerance: a smaller fraction of a variance is indistinguishable from rounding error.
_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` by least squares for each month.

    With two predictors there is a closed-form solution in means and covariances, so one aggregation
    fits all months. The fit is null for months with too few trips or with collinear miles and minutes.
    """
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration_minutes")
    fare = F.col("fare_amount")
    within_limits = (miles <= MAX_MILES) & (minutes <= MAX_MINUTES) & (fare <= MAX_FARE)
    stats = (
        trips.filter((F.col("rate_code") == METERED_RATE_CODE) & within_limits)
        .groupBy(*PICKUP_MONTH)
        .agg(
            F.count("*").alias("n_trips"),
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
            F.avg(miles).alias("mean_miles"),
            F.avg(minutes).alias("mean_minutes"),
            F.avg(fare).alias("mean_fare"),
            F.var_pop(miles).alias("var_miles"),
            F.var_pop(minutes).alias("var_minutes"),
            F.var_pop(fare).alias("var_fare"),
            F.covar_pop(miles, minutes).alias("miles_minutes"),
            F.covar_pop(miles, fare).alias("miles_fare"),
            F.covar_pop(minutes, fare).alias("minutes_fare"),
        )
    )
    determinant = (
        stats.var_miles * stats.var_minutes - stats.miles_minutes * stats.miles_minutes
    )
    is_solvable = (
        (stats.n_trips >= MIN_TRIPS)
        & stats.both_vary
        & (determinant > _EPSILON * stats.var_miles * stats.var_minutes)
    )
    divisor = F.when(is_solvable, determinant)
    per_mile = (
        stats.miles_fare * stats.var_minutes - stats.minutes_fare * stats.miles_minutes
    ) / divisor
    per_minute = (
        stats.minutes_fare * stats.var_miles - stats.miles_fare * stats.miles_minutes
    ) / divisor
    residual_variance = (
        stats.var_fare - per_mile * stats.miles_fare - per_minute * stats.minutes_fare
    )
    return stats.select(
        *PICKUP_MONTH,
        "n_trips",
        (
            stats.mean_fare
            - per_mile * stats.mean_miles
            - per_minute * stats.mean_minutes
        ).alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(residual_variance <= _EPSILON * stats.var_fare, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )
