"""Fleet utilization reports. All reports take curated trips.

These reports analyse intervals and temporal proximity without self-joins. Events are aggregated
per timestamp and bucketed by time so that no window partition holds all of a zone's events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions import clock
from meterhouse.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE
from meterhouse.functions.logic import all_not_null
from meterhouse.operators.features import explode_trip_events, with_pickup_month
from meterhouse.operators.sequences import (
    global_calendar_window,
    running_extremes,
    preceding_sum,
)
from meterhouse.schema import PICKUP, PICKUP_MONTH, ROUTE

# Time bucket width as a multiple of the match tolerance. At 12, a sixth of pickups are replicated to adjacent buckets.
_REACHES_PER_SLICE = 12


def _zone_traffic(trips: DataFrame, period: Column) -> DataFrame:
    """Count ``departures`` and ``arrivals`` per non-null zone and period of ``time``."""
    return (
        explode_trip_events(trips)
        .filter(all_not_null("location_id"))
        .groupBy("location_id", period)
        .agg(
            F.count_if("is_pickup").alias("departures"),
            F.count_if(~F.col("is_pickup")).alias("arrivals"),
        )
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return hourly arrivals minus departures per zone, with a running total since midnight."""
    hourly = _zone_traffic(trips, clock.period_start("time", HOUR).alias("hour_start"))
    day_window = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    net_flow = F.col("arrivals") - F.col("departures")
    return hourly.withColumns(
        {"net_flow": net_flow, "day_balance": F.sum(net_flow).over(day_window)}
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the timestamp when it was first reached.

    Intervals are half-open, so back-to-back trips do not overlap. A trip counts on every date it spans.
    """
    deltas = (
        explode_trip_events(trips)
        .groupBy("time")
        .agg(F.sum(F.when(F.col("is_pickup"), 1).otherwise(-1)).alias("change"))
    )
    daily = running_extremes(
        deltas.withColumn("date", F.to_date("time")),
        ["date"],
        [clock.period_number("time", MINUTE)],
        "time",
        "change",
    )

    # The data now has one row per date. Each row also fills in the following dates that have no events.
    date_window = global_calendar_window("date")
    daily = daily.withColumns(
        {
            "carried_in": preceding_sum("total", date_window),
            "next": F.lead("date").over(date_window),
        }
    )
    active_at_day_end = F.col("carried_in") + F.col("total")
    last_date = F.when(active_at_day_end > 0, F.date_sub("next", 1)).otherwise(
        F.col("date")
    )
    daily = daily.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.date_diff(last_date, "date")))
    )

    service_date = F.date_add("date", "offset")
    midnight = service_date.cast("timestamp_ntz")
    is_gap_date = F.col("offset") > 0
    peaks_at_midnight = (F.col("highest") <= 0) & (F.col("first_at") > midnight)
    peak_delta = (
        F.when(is_gap_date, F.col("total"))
        .when(peaks_at_midnight, 0)
        .otherwise(F.col("highest"))
    )
    return daily.select(
        service_date.alias("service_date"),
        (F.col("carried_in") + peak_delta).alias("peak_trips"),
        F.when(is_gap_date | peaks_at_midnight, midnight)
        .otherwise(F.col("highest_at"))
        .alias("peak_at"),
    ).filter(F.col("peak_trips") > 0)


def shareable_trips(trips: DataFrame, max_seconds_apart: int = 300) -> DataFrame:
    """Count trips starting within ``max_seconds_apart`` of another on the same route, per month and pickup zone.

    Matches are counted as the difference of two running totals, so cost does not grow with the number
    of matches. Pickups near a time bucket boundary are replicated to the adjacent bucket.
    """
    tolerance_micros = max_seconds_apart * MICROS_PER_SECOND
    bucket_seconds = _REACHES_PER_SLICE * max(max_seconds_apart, 1)
    pickup_counts = (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE, PICKUP)
        .agg(F.count("*").alias("trips"))
    )

    def get_bucket(offset: int) -> Column:
        return F.floor((clock.to_epoch_seconds(PICKUP) + offset) / bucket_seconds)

    overlapping_buckets = F.sequence(
        get_bucket(-max_seconds_apart), get_bucket(max_seconds_apart)
    )
    bucket_window = Window.partitionBy(*ROUTE, "slice").orderBy(
        clock.to_epoch_micros(PICKUP)
    )

    def count_trips_up_to(offset: int) -> Column:
        return F.coalesce(
            F.sum("trips").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    match_counts = (
        pickup_counts.withColumn("slice", F.explode(overlapping_buckets))
        .withColumn(
            "partners",
            count_trips_up_to(tolerance_micros)
            - count_trips_up_to(-tolerance_micros - 1)
            - 1,
        )
        .filter(F.col("slice") == get_bucket(0))
    )
    return (
        with_pickup_month(match_counts)
        .groupBy(*PICKUP_MONTH, "PULocationID")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(F.when(F.col("partners") > 0, F.col("trips")).otherwise(0)).alias(
                "shareable_trips"
            ),
            F.sum(F.col("trips") * F.col("partners")).alias("partner_total"),
        )
    )


def wait_for_next_pickup(trips: DataFrame) -> DataFrame:
    """Summarize the seconds from a dropoff to the next pickup in the same zone, by zone and hour of the day.

    Most waits end within the same clock hour. The rest all end at the zone's first pickup in a
    later hour, so they are pre-aggregated per hour and resolved together.
    """
    per_second = _zone_traffic(trips, clock.to_epoch_seconds("time").alias("second"))
    per_second = per_second.withColumns(
        {"hour": F.floor(F.col("second") / HOUR), "at": F.pmod("second", F.lit(HOUR))}
    )
    second_of_hour = F.col("at")
    arrivals = F.col("arrivals")
    wait = F.col("wait")
    pickup_at = F.when(F.col("departures") > 0, second_of_hour)
    has_open_wait = (arrivals > 0) & wait.isNull()
    hourly = (
        per_second.withColumn(
            "wait",
            _min_over_following(pickup_at, ["location_id", "hour"], "at")
            - second_of_hour,
        )
        .groupBy("location_id", "hour")
        .agg(
            F.min(pickup_at).alias("first_pickup_at"),
            F.sum(arrivals).alias("dropoffs"),
            F.sum(arrivals * wait).alias("ended_seconds"),
            F.max(F.when(arrivals > 0, wait)).alias("longest_ended"),
            F.sum(F.when(has_open_wait, arrivals).otherwise(0)).alias("open"),
            F.sum(F.when(has_open_wait, arrivals * second_of_hour)).alias(
                "open_at_total"
            ),
            F.min(F.when(has_open_wait, second_of_hour)).alias("first_open_at"),
        )
    )

    hour_start = F.col("hour") * HOUR
    next_pickup_at = F.col("next_pickup_at")
    hourly = hourly.withColumn(
        "next_pickup_at",
        _min_over_following(
            hour_start + F.col("first_pickup_at"), ["location_id"], "hour"
        )
        - hour_start,
    )
    open_wait_seconds = F.col("open") * next_pickup_at.cast("double") - F.col(
        "open_at_total"
    )
    n_waits = F.sum(
        F.col("dropoffs") - F.when(next_pickup_at.isNull(), F.col("open")).otherwise(0)
    )
    total_seconds = F.sum(
        F.zeroifnull("ended_seconds") + F.zeroifnull(open_wait_seconds)
    )
    hour_of_day = F.pmod("hour", F.lit(24)).cast("int")
    return (
        hourly.filter(F.col("dropoffs") > 0)
        .groupBy(
            F.col("location_id").alias("DOLocationID"),
            hour_of_day.alias("dropoff_hour"),
        )
        .agg(
            F.sum("dropoffs").alias("n_dropoffs"),
            n_waits.alias("n_waits"),
            F.try_divide(total_seconds, n_waits).alias("avg_wait_seconds"),
            F.max(
                F.greatest("longest_ended", next_pickup_at - F.col("first_open_at"))
            ).alias("max_wait_seconds"),
        )
    )


def _min_over_following(
    value: Column, partition_keys: list[str], sort_key: str
) -> Column:
    """Return the minimum ``value`` over the following rows, excluding the current row.

    The window sorts descending because Spark updates a growing frame incrementally but recomputes a shrinking one.
    """
    descending_window = Window.partitionBy(*partition_keys).orderBy(F.desc(sort_key))
    return F.min(value).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
