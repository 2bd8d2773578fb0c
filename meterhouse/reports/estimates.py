"""Single-pass estimates over curated trips, with shuffle size independent of the trip count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import is_finite, trip_count
from meterhouse.operators.sequences import global_calendar_window
from meterhouse.schema import PICKUP, PICKUP_MONTH, ROUTE

MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000
# HyperLogLog with 2 ** 15 registers has a standard error of about 0.6%.
_SKETCH_BITS = 15


def trip_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of finite fares, distances and durations."""
    values = trips.unpivot(
        list(PICKUP_MONTH), list(MEASURES), "measure", "value"
    ).filter(is_finite("value"))
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), _QUANTILE_ACCURACY
    )
    return values.groupBy(*PICKUP_MONTH, "measure").agg(
        F.count("*").alias("n_values"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def dimension_sizes(trips: DataFrame) -> DataFrame:
    """Estimate distinct pickup times and routes per month, and cumulative distinct routes.

    The cumulative count merges the monthly HyperLogLog sketches, avoiding a second pass.
    """
    # xxhash64 skips nulls. Without the null flag, (null, 7) and (7, null) would collide.
    route_hash = F.xxhash64(*ROUTE, F.isnull("PULocationID"))
    monthly = trips.groupBy(*PICKUP_MONTH).agg(
        trip_count(),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(PICKUP), _SKETCH_BITS)).alias(
            "pickup_times"
        ),
        F.hll_sketch_agg(route_hash, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        global_calendar_window(*PICKUP_MONTH)
    )
    route_counts = {
        "routes": F.hll_sketch_estimate("sketch"),
        "routes_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return monthly.withColumns(route_counts).drop("sketch")


def heavy_routes(trips: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of trips with a known route.

    Counts are exact. Partial aggregation in generated code keeps one counter per route in each task,
    which is faster than updating a frequent-items sketch.
    """
    route_counts = (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("est_trips"))
    )
    total_trips = route_counts.agg(F.sum("est_trips")).scalar()
    return route_counts.filter(F.col("est_trips") * share_denominator >= total_trips)
