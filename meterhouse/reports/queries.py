"""Entry points that run each report on the curated trips from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.queries import curated_trips
from meterhouse.reports import demand, estimates, fleet, marts, routes
from meterhouse.sources.deliveries import read_zones


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by month to show seasonality.

    Returns one row per month of the year, aggregated across years and starting with January.
    """
    return marts.revenue_by_month(curated_trips(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by month to show seasonality and reveal missing months.

    Returns one row per month of the year, aggregated across years and starting with January.
    """
    return marts.trips_by_month(curated_trips(spark, data_dir))


def trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by meter vendor to compare market share.

    Returns one row per ``vendor_name``, largest first. Trips with a null vendor code are excluded.
    """
    return marts.trips_by_vendor(curated_trips(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak pickup hours.

    Returns the five hours of the day with the most trips, busiest first.
    """
    return marts.peak_hours(curated_trips(spark, data_dir))


def avg_fare_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares across days of the week.

    Returns the mean fare, rounded to cents, for each weekday (1 = Sunday).
    """
    return marts.avg_fare_by_weekday(curated_trips(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly revenue growth.

    Returns one row per calendar month, with revenue, month-over-month and year-over-year ratios,
    and the year-to-date total.
    """
    return marts.monthly_revenue_trend(curated_trips(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a revenue cube for dashboards.

    Returns trip count, distinct routes and revenue for each combination of month, vendor and payment
    type, including all subtotals.
    """
    return marts.revenue_cube(curated_trips(spark, data_dir))


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the payment type mix and tipping over time.

    Returns one row per pickup month and payment type, with its trip share, share of tipped trips,
    and tips as a fraction of fares.
    """
    return marts.payment_and_tip_mix(curated_trips(spark, data_dir))


def fares_by_distance_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per mile between short and long trips.

    Returns one row per trip distance decile, using exact boundaries.
    """
    return marts.fares_by_distance_decile(curated_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand by weekday and hour for shift planning.

    Returns all 168 hours of the week, with total trips, trips per day, mean fare and mean duration
    in minutes.
    """
    return demand.weekday_hour_demand(curated_trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand spikes caused by events such as concerts.

    Returns the top 100 zone-hours, ranked by how far pickups exceeded the zone's ``expected`` count.
    """
    return demand.demand_spikes(curated_trips(spark, data_dir))


def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per pickup zone, with rolling totals to smooth weekly seasonality.

    Returns one row per zone and date, including dates with no trips, with daily and seven-day trips and revenue.
    """
    return demand.zone_rolling_revenue(curated_trips(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's routes by trip count.

    Returns the top ten routes per pickup month, with trip count, share of monthly trips and revenue.
    """
    return routes.top_routes_by_month(curated_trips(spark, data_dir))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate routes into a district-level origin-destination matrix.

    Returns trip count and revenue per district pair, and the pair's share of its origin's trips.
    """
    return routes.district_flows(
        curated_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time percentiles by route.

    Returns one row per route, with the exact median and 90th percentile duration in minutes and the
    median distance in miles.
    """
    return routes.route_travel_times(curated_trips(spark, data_dir))


def zone_speed_and_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion and its effect on fare per mile.

    Returns one row per pickup zone and hour of the day, with exact medians and a ``speed_index``.
    """
    return routes.zone_speed_and_yield(curated_trips(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's net inflow of cabs over the day.

    Returns one row per zone and clock hour with traffic: departures, arrivals, net flow and its
    running total since midnight.
    """
    return fleet.zone_hourly_net_flow(curated_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent trips, a lower bound on the required fleet size.

    Returns one row per date, with the peak count and the timestamp when it was first reached.
    """
    return fleet.peak_concurrent_trips(curated_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure potential demand for ride pooling.

    Returns one row per pickup month and zone, with the number of trips that began within five minutes
    of another on the same route and their total number of matches.
    """
    return fleet.shareable_trips(curated_trips(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zones by the wait between a dropoff and the next pickup.

    Returns one row per dropoff zone and hour of the day, with the mean and maximum time to the next
    pickup.
    """
    return fleet.wait_for_next_pickup(curated_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly fare, distance and duration quantiles in a single pass.

    Returns one row per pickup month and ``measure``, with the estimated ``p50``, ``p90`` and ``p99``.
    """
    return estimates.trip_quantiles(curated_trips(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``dim_date`` and ``dim_location`` cardinality for storage planning, without building them.

    Returns one row per pickup month, with estimated distinct pickup times, distinct routes and
    cumulative distinct routes.
    """
    return estimates.dimension_sizes(curated_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes (heavy hitters).

    Returns each route with at least 0.1% of trips with a known route, and its trip count as ``est_trips``.
    """
    return estimates.heavy_routes(curated_trips(spark, data_dir))
