"""Route volume and travel time reports. All reports take the fact table or curated trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import (
    is_finite,
    money_sum,
    revenue,
    share_of_trips,
    trip_count,
)
from meterhouse.operators.features import FARE_PER_MILE, SPEED_MPH
from meterhouse.operators.joins import with_district
from meterhouse.operators.ranks import quantiles
from meterhouse.schema import PICKUP_MONTH, ROUTE


def top_routes_by_month(trips: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` routes by trip count, with their share of trips with a known route."""
    route_totals = (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*PICKUP_MONTH, *ROUTE)
        .agg(trip_count(), revenue())
    )
    rank_window = Window.partitionBy(*PICKUP_MONTH).orderBy(
        F.desc("trip_count"), *ROUTE
    )
    return route_totals.select(
        *PICKUP_MONTH,
        F.row_number().over(rank_window).alias("route_rank"),
        *ROUTE,
        "trip_count",
        share_of_trips(*PICKUP_MONTH).alias("trip_share"),
        "revenue",
    ).filter(F.col("route_rank") <= top)


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff district. Unknown zones map to a null district.

    Trips are aggregated by route before the district lookup, so a busy zone cannot skew the joins.
    """
    district_cols = ("pickup_district", "dropoff_district")
    route_totals = trips.groupBy(*ROUTE).agg(
        trip_count(), money_sum("total_amount").alias("amount")
    )
    for zone_col, district_col in zip(ROUTE, district_cols):
        route_totals = with_district(route_totals, zones, zone_col, district_col)
    flows = route_totals.groupBy(*district_cols).agg(
        F.sum("trip_count").alias("trip_count"), revenue("amount")
    )
    return flows.select(
        *district_cols,
        "trip_count",
        share_of_trips("pickup_district").alias("origin_share"),
        "revenue",
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration and the median distance per route."""
    measures = trips.filter(all_not_null(*ROUTE)).unpivot(
        list(ROUTE),
        [
            F.col("trip_duration_minutes").alias("minutes"),
            F.when(is_finite("trip_distance"), F.col("trip_distance")).alias("miles"),
        ],
        "measure",
        "value",
    )
    route_quantiles = quantiles(
        measures, [*ROUTE, "measure"], "value", {"median": 0.5, "p90": 0.9}
    )
    return route_quantiles.groupBy(*ROUTE).agg(
        _select_measure_statistic("minutes", "n_values").alias("trip_count"),
        _select_measure_statistic("minutes", "median").alias("median_minutes"),
        _select_measure_statistic("minutes", "p90").alias("p90_minutes"),
        _select_measure_statistic("miles", "median").alias("median_distance"),
    )


def zone_speed_and_yield(trips: DataFrame) -> DataFrame:
    """Compute the exact median speed and fare per mile by pickup zone and hour of the day.

    ``speed_index`` is the hour's median speed divided by the zone's all-day median; below 1 indicates congestion.
    """
    has_duration = F.col("trip_duration_minutes") > 0
    valid_trips = trips.filter(
        all_not_null("PULocationID")
        & is_finite("fare_amount")
        & is_finite("trip_distance")
        & has_duration
    )
    group_keys = ["PULocationID", "pickup_hour"]
    values = [
        F.expr(f"{SPEED_MPH} AS speed"),
        F.expr(f"{FARE_PER_MILE} AS yield"),
        F.expr(f"{SPEED_MPH} AS all_day"),
    ]
    measures = valid_trips.unpivot(group_keys, values, "measure", "value").withColumn(
        "pickup_hour", F.when(F.col("measure") != "all_day", F.col("pickup_hour"))
    )
    medians = quantiles(measures, [*group_keys, "measure"], "value", {"median": 0.5})
    return (
        medians.withColumn(
            "zone_speed",
            _select_measure_statistic("all_day", "median").over(
                Window.partitionBy("PULocationID")
            ),
        )
        .filter(all_not_null("pickup_hour"))
        .groupBy(*group_keys)
        .agg(
            _select_measure_statistic("speed", "n_values").alias("trip_count"),
            _select_measure_statistic("speed", "median").alias("median_speed_mph"),
            _select_measure_statistic("yield", "median").alias(
                "median_revenue_per_mile"
            ),
            F.try_divide(
                _select_measure_statistic("speed", "median"), F.max("zone_speed")
            ).alias("speed_index"),
        )
    )


def _select_measure_statistic(measure: str, statistic: str) -> Column:
    """Build a conditional aggregate that selects ``statistic`` for one ``measure`` from long-format rows."""
    return F.max(F.when(F.col("measure") == measure, F.col(statistic)))
