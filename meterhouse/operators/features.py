"""Derived feature columns for curated trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import round_to_hundredths
from meterhouse.operators.cleaning import clean
from meterhouse.schema import DROPOFF, PICKUP

# Unrounded ratios. Fare per mile is null for zero distance; speed is null for a trip within one second.
FARE_PER_MILE = "try_divide(fare_amount, trip_distance)"
SPEED_MPH = (
    "if(trip_duration_minutes > 0, trip_distance / (trip_duration_minutes / 60), NULL)"
)


def date_parts(time_column: str = PICKUP) -> dict[str, Column]:
    """Extract the year, month, hour (0 to 23) and weekday (1 is Sunday) from a pickup timestamp."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "hour": F.hour,
        "weekday": F.dayofweek,
    }
    return {
        f"pickup_{name}": extract(time_column) for name, extract in extractors.items()
    }


def with_pickup_month(trips: DataFrame, time_column: str = PICKUP) -> DataFrame:
    """Add only the partition columns of the trip tables, ``pickup_year`` and ``pickup_month``."""
    return trips.withColumns(
        {"pickup_year": F.year(time_column), "pickup_month": F.month(time_column)}
    )


def add_features(cleaned: DataFrame) -> DataFrame:
    """Add the date parts, ``revenue_per_mile`` and ``avg_speed_mph``. No rows are added or dropped."""
    return cleaned.withColumns(
        {
            **date_parts(),
            "revenue_per_mile": round_to_hundredths(FARE_PER_MILE),
            "avg_speed_mph": round_to_hundredths(SPEED_MPH),
        }
    )


def curate(raw: DataFrame) -> DataFrame:
    """Clean raw trips and add the features, without a shuffle. Supports streaming DataFrames."""
    return add_features(clean(raw))


def explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup and a dropoff event, with ``location_id``, ``time`` and ``is_pickup``."""

    def make_event(zone_column: str, time_column: str) -> Column:
        return F.struct(
            F.col(zone_column).alias("location_id"),
            F.col(time_column).alias("time"),
            F.lit(time_column == PICKUP).alias("is_pickup"),
        )

    return trips.select(
        F.inline(
            F.array(
                make_event("PULocationID", PICKUP), make_event("DOLocationID", DROPOFF)
            )
        )
    )
