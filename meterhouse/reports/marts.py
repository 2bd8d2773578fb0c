"""Standard data marts built on the star schema.

Each takes the fact table. Curated trips also work, since they include all fact columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import month_number
from meterhouse.functions.numbers import (
    is_finite,
    money_sum,
    revenue,
    share_of_trips,
    round_to_cents,
    trip_count,
)
from meterhouse.operators import star
from meterhouse.operators.ranks import nearest_rank, values_at
from meterhouse.operators.sequences import global_calendar_window
from meterhouse.schema import PICKUP_MONTH, ROUTE
from meterhouse.sources.scratch import materialize


def revenue_by_month(fact: DataFrame, by_year: bool = False) -> DataFrame:
    """Sum revenue per month, aggregating across years unless ``by_year`` is set."""
    return _aggregate_by_month(fact, revenue(), by_year)


def trips_by_month(fact: DataFrame, by_year: bool = False) -> DataFrame:
    """Count trips per month, aggregating across years unless ``by_year`` is set."""
    return _aggregate_by_month(fact, trip_count(), by_year)


def _aggregate_by_month(fact: DataFrame, aggregate: Column, by_year: bool) -> DataFrame:
    keys = PICKUP_MONTH if by_year else ("pickup_month",)
    return fact.groupBy(*keys).agg(aggregate).orderBy(*keys)


def trips_by_vendor(fact: DataFrame, dim_vendor: DataFrame | None = None) -> DataFrame:
    """Count trips per vendor name in descending order, excluding trips with a null vendor code.

    The fact table is aggregated by code before the join to avoid skew from the largest vendor. If
    ``dim_vendor`` is omitted, names are derived directly from the codes.
    """
    counts = (
        fact.filter(F.col("VendorID").isNotNull())
        .groupBy(F.col("VendorID").alias("vendor_id"))
        .agg(trip_count())
    )
    with_names = (
        counts.withColumns(star.VENDOR.attributes())
        if dim_vendor is None
        else counts.join(dim_vendor, "vendor_id")
    )
    return (
        with_names.groupBy("vendor_name")
        .agg(F.sum("trip_count").alias("trip_count"))
        .orderBy(F.desc("trip_count"), "vendor_name")
    )


def peak_hours(fact: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` hours of the day by pickup count, breaking ties by earliest hour."""
    return (
        fact.groupBy("pickup_hour")
        .agg(trip_count())
        .orderBy(F.desc("trip_count"), "pickup_hour")
        .limit(top)
    )


def avg_fare_by_weekday(fact: DataFrame) -> DataFrame:
    """Return the mean fare per day of the week, starting with Sunday."""
    avg_fare = round_to_cents(
        money_sum("fare_amount") / F.count("fare_amount"), reliable_places=10
    ).alias("avg_fare")
    return fact.groupBy("pickup_weekday").agg(avg_fare).orderBy("pickup_weekday")


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year ratios and a year-to-date total."""
    month_window = global_calendar_window(month_number(*PICKUP_MONTH))

    def get_revenue_ratio(months_ago: int) -> Column:
        return F.try_divide(
            "revenue",
            F.max("revenue").over(month_window.rangeBetween(-months_ago, -months_ago)),
        )

    ytd_revenue = F.sum("revenue").over(
        Window.partitionBy("pickup_year").orderBy("pickup_month")
    )
    monthly = fact.groupBy(*PICKUP_MONTH).agg(trip_count(), revenue())
    return monthly.withColumns(
        {
            "vs_prev_month": get_revenue_ratio(1),
            "vs_prev_year": get_revenue_ratio(12),
            "ytd_revenue": round_to_cents(ytd_revenue),
        }
    )


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Aggregate trips, distinct routes and revenue by month, vendor and payment type, with all subtotals.

    The ``all_*`` flags distinguish subtotals from null codes in the data. The cube expands its
    input eightfold, so trips are pre-aggregated by route.
    """
    grouping_flags = {
        "month_start": "all_months",
        "VendorID": "all_vendors",
        "payment_type": "all_payments",
    }
    route_totals = (
        fact.groupBy(*PICKUP_MONTH, "VendorID", "payment_type", *ROUTE)
        .agg(trip_count(), money_sum("total_amount").alias("amount"))
        .withColumn("month_start", F.make_date(*PICKUP_MONTH, F.lit(1)))
    )
    return route_totals.cube(*grouping_flags).agg(
        *((F.grouping(name) == 1).alias(flag) for name, flag in grouping_flags.items()),
        F.sum("trip_count").alias("trip_count"),
        F.count_distinct(F.struct(*ROUTE)).alias("n_routes"),
        revenue("amount"),
    )


def payment_and_tip_mix(fact: DataFrame) -> DataFrame:
    """Return each payment type's monthly trip share, share of tipped trips and tip rate.

    Tip metrics only include trips with a non-null, finite tip.
    """
    tip = F.when(is_finite("tip_amount"), F.col("tip_amount"))
    fare_with_valid_tip = F.when(tip.isNotNull(), F.col("fare_amount"))
    payment_stats = fact.groupBy(*PICKUP_MONTH, "payment_type").agg(
        trip_count(),
        F.try_divide(F.count_if(tip > 0), F.count(tip)).alias("tipped_share"),
        F.try_divide(F.sum(tip), F.sum(fare_with_valid_tip)).alias("tip_rate"),
    )
    trip_share = share_of_trips(*PICKUP_MONTH).alias("trip_share")
    return payment_stats.select(
        *PICKUP_MONTH,
        "payment_type",
        "trip_count",
        trip_share,
        "tipped_share",
        "tip_rate",
    )


def fares_by_distance_decile(fact: DataFrame) -> DataFrame:
    """Return mean fare and revenue per mile by distance decile, where decile 1 holds the shortest trips.

    The nine boundaries are exact. Trips of equal distance share a decile, so some deciles may be absent.
    """
    per_distance = materialize(
        fact.filter(is_finite("fare_amount") & is_finite("trip_distance"))
        .groupBy("trip_distance")
        .agg(trip_count(), F.sum("fare_amount").alias("fares"))
    ).right_sized()
    ranks = {f"border_{i}": nearest_rank(i / 10) for i in range(1, 10)}
    boundaries = (
        values_at(per_distance, [], "trip_distance", ranks, weight="trip_count")
        .select(*ranks)
        .first()
    )
    distance = F.col("trip_distance")
    decile = sum(
        ((distance > boundary).cast("int") for boundary in boundaries or ()), F.lit(1)
    )
    return per_distance.groupBy(decile.alias("decile")).agg(
        F.sum("trip_count").alias("trip_count"),
        F.min(distance).alias("min_distance"),
        F.max(distance).alias("max_distance"),
        (F.sum("fares") / F.sum("trip_count")).alias("avg_fare"),
        (F.sum("fares") / F.sum(distance * F.col("trip_count"))).alias(
            "revenue_per_mile"
        ),
    )
