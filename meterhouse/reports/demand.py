"""Demand reports by time and pickup zone. All reports take curated trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import HOUR, period_start
from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import (
    is_finite,
    money_sum,
    round_to_cents,
    trip_count,
)
from meterhouse.schema import PICKUP
from meterhouse.sources.scratch import materialize

_HOUR_OF_WEEK = ("pickup_weekday", "pickup_hour")


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Return trip count, mean fare and mean duration for all 168 hours of the week, including those with no trips.

    ``trips_per_day`` divides by the number of dates for that weekday with at least one pickup.
    """
    hourly = trips.groupBy(F.to_date(PICKUP).alias("date"), *_HOUR_OF_WEEK).agg(
        trip_count(),
        F.sum("fare_amount").alias("fares"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    # Flag each date's first hour with trips to count distinct dates without a second pass.
    is_first_hour = (
        F.row_number().over(Window.partitionBy("date").orderBy("pickup_hour")) == 1
    )
    hour_of_week_stats = (
        hourly.withColumn("opens_date", is_first_hour)
        .groupBy(*_HOUR_OF_WEEK)
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count_if("opens_date").alias("dates"),
            (F.sum("fares") / F.sum("trip_count")).alias("avg_fare"),
            (F.sum("minutes") / F.sum("trip_count")).alias("avg_minutes"),
        )
    )
    hour_spine = trips.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("pickup_weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"),
    )
    n_dates = F.sum("dates").over(Window.partitionBy("pickup_weekday"))
    trips_per_day = F.try_divide("trip_count", n_dates).alias("trips_per_day")
    all_hours = hour_spine.join(hour_of_week_stats, list(_HOUR_OF_WEEK), "left").fillna(
        0, ["trip_count"]
    )
    return all_hours.select(
        *_HOUR_OF_WEEK, "trip_count", trips_per_day, "avg_fare", "avg_minutes"
    )


def demand_spikes(trips: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` zone-hours where pickups most exceeded the zone's mean for that hour of the week."""
    hourly = materialize(
        trips.filter(all_not_null("PULocationID"))
        .groupBy("PULocationID", period_start(PICKUP, HOUR).alias("hour_start"))
        .agg(trip_count())
    ).rows.withColumns(
        {"weekday": F.dayofweek("hour_start"), "hour": F.hour("hour_start")}
    )
    dates_per_weekday = hourly.groupBy("weekday").agg(
        F.count_distinct(F.to_date("hour_start")).alias("dates")
    )
    hour_of_week_total = F.sum("trip_count").over(
        Window.partitionBy("PULocationID", "weekday", "hour")
    )
    with_expected = hourly.join(F.broadcast(dates_per_weekday), "weekday").select(
        "PULocationID",
        "hour_start",
        "trip_count",
        (hour_of_week_total / F.col("dates")).alias("expected"),
    )
    sort_keys = [
        (F.col("trip_count") - F.col("expected")).desc(),
        "hour_start",
        "PULocationID",
    ]
    # orderBy + limit takes the top N per partition and merges them, so only N rows reach the ranking window.
    return (
        with_expected.orderBy(*sort_keys)
        .limit(top)
        .withColumn("spike_rank", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def zone_rolling_revenue(trips: DataFrame) -> DataFrame:
    """Return trip count and revenue for every pickup zone and date, with trailing seven-day totals.

    Null or non-finite amounts count as 0, so one bad record cannot corrupt the rolling totals.
    """
    amount = F.when(is_finite("total_amount"), F.col("total_amount")).otherwise(0.0)
    daily = materialize(
        trips.filter(all_not_null("PULocationID"))
        .groupBy("PULocationID", F.unix_date(F.to_date(PICKUP)).alias("busy_day"))
        .agg(trip_count(), money_sum(amount).alias("amount")),
        first_day=F.min("busy_day"),
        last_day=F.max("busy_day"),
    )
    first_day, last_day = (
        F.lit(daily.metrics[name]).cast("int") for name in ("first_day", "last_day")
    )

    # Fill date gaps: each row generates the missing days after it, and a zone's first row also those before it.
    zone_window = Window.partitionBy("PULocationID").orderBy("busy_day")
    start = F.when(F.row_number().over(zone_window) == 1, first_day).otherwise(
        F.col("busy_day")
    )
    end = F.coalesce(F.lead("busy_day").over(zone_window) - 1, last_day)
    has_trips = F.col("day") == F.col("busy_day")
    gap_filled = (
        daily.rows.withColumns({"start": start, "end": end})
        .withColumn("day", F.explode(F.sequence("start", "end")))
        .withColumns(
            {
                name: F.when(has_trips, F.col(name)).otherwise(0)
                for name in ("trip_count", "amount")
            }
        )
    )
    rolling_window = (
        Window.partitionBy("PULocationID")
        .orderBy("day")
        .rowsBetween(-6, Window.currentRow)
    )
    return gap_filled.select(
        "PULocationID",
        F.date_from_unix_date("day").alias("pickup_date"),
        "trip_count",
        round_to_cents("amount").alias("revenue"),
        F.sum("trip_count").over(rolling_window).alias("trips_7d"),
        round_to_cents(F.sum("amount").over(rolling_window)).alias("revenue_7d"),
    )
