"""Month-ahead forecast of daily pickups per zone.

A forecast is the product of the zone's daily mean, its weekday factor and the expected citywide
level. Days whose citywide count is an outlier among neighbouring days, for example after a duplicate
file delivery, are down-weighted. The forecast still adapts quickly to a sustained level shift.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import to_column, all_not_null
from meterhouse.months import Month
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.sequences import global_calendar_window
from meterhouse.schema import PICKUP
from meterhouse.sources.scratch import materialize

_ZONE = "PULocationID"
# A day gets half weight if its pickups differ from the centred rolling median by this factor.
_OUTLIER_FACTOR = 3
_WINDOW_RADIUS_DAYS = 7
# At this many expected trips on a weekday, the zone's weekday factor and the citywide one have equal weight.
_PRIOR_TRIPS = 100
_RECENT_PERIOD = timedelta(weeks=4)
_YEAR = timedelta(weeks=52)
# Days of data at which the recent trend and last year's seasonality, respectively, get half weight in the level.
_PRIOR_RECENT_DAYS, _PRIOR_SEASON_DAYS = 0.5, 3


def forecast_pickups(trips: DataFrame, month: Month) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per zone and date of ``month``, training only on earlier trips."""
    start = date(*month, 1)
    end = date(*month.following(), 1)
    daily_counts = materialize(
        trips.filter(all_not_null(_ZONE))
        .groupBy(_ZONE, F.to_date(PICKUP).alias("pickup_date"))
        .count()
    ).rows
    history = daily_counts.filter(F.col("pickup_date") < start)
    dates = F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1))))
    forecasts = _forecast_by_weekday(history, start, end).withColumn(
        "pickup_date", dates
    )
    return (
        forecasts.filter(F.dayofweek("pickup_date") == F.col("weekday"))
        .join(
            daily_counts.filter(F.col("pickup_date") >= start),
            [_ZONE, "pickup_date"],
            "left",
        )
        .select(
            _ZONE,
            "pickup_date",
            F.zeroifnull("count").alias("actual_trips"),
            "forecast_trips",
        )
    )


def _forecast_by_weekday(history: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``forecast_trips`` for every zone in ``history`` and each day of the week."""
    city_daily = materialize(
        _weighted_daily_pickups(history),
        level=_expected_level(start, end),
        mean=_mean_pickups(),
        days=F.sum("weight"),
    )
    weekday = F.dayofweek("pickup_date").alias("weekday")
    weighted_days = F.sum("weight")
    city_factor = _smoothed_ratio(
        F.sum(F.col("pickups") * F.col("weight")),
        weighted_days * city_daily.metrics["mean"],
        F.lit(1.0),
    )
    city_weekdays = city_daily.rows.groupBy(weekday).agg(
        weighted_days.alias("days"), city_factor.alias("city_factor")
    )

    weighted = history.join(broadcast_if_small(city_daily), "pickup_date")
    observed_counts = weighted.select(
        _ZONE, weekday, (F.col("count") * F.col("weight")).alias("trips")
    )
    zero_counts = (
        history.select(_ZONE)
        .distinct()
        .select(_ZONE, F.explode(F.sequence(F.lit(1), F.lit(7))), F.lit(0))
    )
    zone_weekdays = (
        observed_counts.union(zero_counts)
        .groupBy(_ZONE, "weekday")
        .agg(F.sum("trips").alias("trips"))
    )
    zone_mean = F.sum("trips").over(Window.partitionBy(_ZONE)) / (
        city_daily.metrics["days"] or 1
    )
    zone_factor = _smoothed_ratio(
        F.col("trips"),
        zone_mean * F.zeroifnull("days"),
        F.coalesce("city_factor", F.lit(1.0)),
    )
    forecast = (zone_mean * zone_factor * city_daily.metrics["level"]).alias(
        "forecast_trips"
    )
    return zone_weekdays.join(F.broadcast(city_weekdays), "weekday", "left").select(
        _ZONE, "weekday", forecast
    )


def _weighted_daily_pickups(history: DataFrame) -> DataFrame:
    """Return citywide ``pickups`` per date, with a ``weight`` in (0, 1] that discounts outliers."""
    daily_pickups = history.groupBy("pickup_date").agg(F.sum("count").alias("pickups"))
    rolling_window = global_calendar_window("pickup_date").rowsBetween(
        -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS
    )
    sorted_pickups = F.sort_array(F.collect_list("pickups").over(rolling_window))
    deviation = F.log(
        F.col("pickups") / F.expr("around[size(around) div 2]")
    ) / math.log(_OUTLIER_FACTOR)
    return daily_pickups.withColumn("around", sorted_pickups).select(
        "pickup_date", "pickups", (1 / (1 + deviation**8)).alias("weight")
    )


def _mean_pickups(weight: Column | str = "weight") -> Column:
    return F.sum(F.col("pickups") * to_column(weight)) / F.sum(weight)


def _expected_level(start: date, end: date) -> Column:
    """Estimate citywide demand relative to its mean: the recent level times last year's seasonal change.

    Both ratios are shrunk towards 1, more strongly when based on fewer days.
    """

    def period_weight(period_start: date, period_end: date) -> Column:
        return F.when(
            (F.col("pickup_date") >= period_start)
            & (F.col("pickup_date") < period_end),
            F.col("weight"),
        )

    def demand_ratio(
        target_weight: Column, baseline_weight: Column, prior_days: float
    ) -> Column:
        weighted_days = F.least(F.sum(target_weight), F.sum(baseline_weight))
        return F.coalesce(
            (_mean_pickups(target_weight) / _mean_pickups(baseline_weight))
            ** (weighted_days / (weighted_days + prior_days)),
            F.lit(1.0),
        )

    year_ago = start - _YEAR
    recent_level = demand_ratio(
        period_weight(start - _RECENT_PERIOD, start),
        F.col("weight"),
        _PRIOR_RECENT_DAYS,
    )
    return recent_level * demand_ratio(
        period_weight(year_ago, end - _YEAR),
        period_weight(year_ago - _RECENT_PERIOD, year_ago),
        _PRIOR_SEASON_DAYS,
    )


def _smoothed_ratio(observed: Column, expected: Column, prior: Column) -> Column:
    """Return the ratio of observed to expected trips, shrunk towards ``prior`` for small counts."""
    return (observed + _PRIOR_TRIPS * prior) / (expected + _PRIOR_TRIPS)
