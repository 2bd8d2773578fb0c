"""Entry points that train the models on a data directory. Predictions use a time-based train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.models import anomalies, duration, forecast, rhythms, tariff, tipping
from meterhouse.months import Month
from meterhouse.operators.queries import curated_trips
from meterhouse.schema import PICKUP, RIDE_KEY, ROUTE

FIRST_SCORED_MONTH = Month(2025, 1)
FORECAST_MONTH = Month(2025, 2)


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly tariff from metered fares, which also shows when it changed.

    Returns one row per pickup month: base fare, price per mile and per minute, and the fit's ``rmse``.
    """
    return tariff.fit_tariffs(curated_trips(spark, data_dir))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, first_scored_month: Month = FIRST_SCORED_MONTH
) -> DataFrame:
    """Predict trip duration at pickup time.

    Returns every curated trip from ``first_scored_month`` onwards, with its actual duration and
    ``predicted_minutes``.
    """
    train_trips, test_trips = _split(curated_trips(spark, data_dir), first_scored_month)
    scored = duration.predict_minutes(duration.fit_pace_model(train_trips), test_trips)
    return scored.select(
        "VendorID",
        PICKUP,
        *ROUTE,
        "trip_distance",
        "trip_duration_minutes",
        "predicted_minutes",
    )


def predict_card_tip(
    spark: SparkSession, data_dir: str, first_scored_month: Month = FIRST_SCORED_MONTH
) -> DataFrame:
    """Predict the probability of a tip before the rider pays.

    Returns every card trip from ``first_scored_month`` onwards, with its ``tipped`` label and
    ``tip_probability``.
    """
    train_trips, test_trips = _split(
        tipping.label_card_trips(curated_trips(spark, data_dir)), first_scored_month
    )
    scored = tipping.predict_tip_probability(
        tipping.fit_tipping_model(train_trips), test_trips
    )
    return scored.select(
        *RIDE_KEY, "trip_distance", "fare_amount", "tipped", "tip_probability"
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, month: Month = FORECAST_MONTH
) -> DataFrame:
    """Forecast a month of demand for fleet planning and compare it with actual demand.

    Returns one row per known pickup zone and date of ``month``, with forecast and actual trips.
    """
    return forecast.forecast_pickups(curated_trips(spark, data_dir), month)


def cluster_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile.

    Returns one row per zone, with its ``cluster_id`` and its distance from the cluster centroid.
    """
    return rhythms.cluster_zones(curated_trips(spark, data_dir))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips for review to find multivariate outliers that pass every validation rule.

    Returns every curated trip with its three ``*_surprise`` z-scores, ``anomaly_score``,
    ``is_anomaly`` and ``main_reason``.
    """
    trips = curated_trips(spark, data_dir).select(
        *RIDE_KEY, "trip_distance", "trip_duration_minutes", "fare_amount"
    )
    return anomalies.fit_anomaly_model(trips).score(trips)


def _split(trips: DataFrame, month: Month) -> tuple[DataFrame, DataFrame]:
    is_before_month = F.col(PICKUP) < timestamp_ntz_literal(f"{month}-01")
    return trips.filter(is_before_month), trips.filter(~is_before_month)
