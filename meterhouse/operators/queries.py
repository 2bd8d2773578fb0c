"""Queries that apply the cleaning, quality and star schema operators to a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators import cleaning, features, quality, revisions, star
from meterhouse.schema import DROPOFF, PICKUP
from meterhouse.sources.deliveries import (
    read_file_register,
    read_legacy_trips,
    read_reissues,
    read_trips,
)
from meterhouse.sources.layouts import union_all

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips of all initial deliveries, with features. This is the input to most reports."""
    return features.curate(read_trips(spark, data_dir))


def preview_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of cleaned trips with their duration."""
    cleaned = cleaning.clean(read_trips(spark, data_dir))
    return cleaned.select(
        PICKUP, DROPOFF, "fare_amount", "trip_distance", "trip_duration_minutes"
    ).limit(PREVIEW_ROWS)


def preview_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of curated trips with their features, and log the full curated schema."""
    curated = curated_trips(spark, data_dir)
    log.info("Curated schema:\n%s", curated.schema.treeString())
    base_columns = (PICKUP, "fare_amount", "trip_distance", "trip_duration_minutes")
    feature_columns = (
        "pickup_hour",
        "pickup_weekday",
        "revenue_per_mile",
        "avg_speed_mph",
    )
    return curated.select(*base_columns, *feature_columns).limit(PREVIEW_ROWS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: distinct pickup times with their month, hour and weekday."""
    return star.DATE.build(curated_trips(spark, data_dir))


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension: distinct payment codes in use."""
    return star.PAYMENT.build(curated_trips(spark, data_dir))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension: distinct vendor codes in use, with their names."""
    return star.VENDOR.build(curated_trips(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: distinct pairs of pickup and dropoff zones in use."""
    return star.LOCATION.build(curated_trips(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's quality metrics with their thresholds.

    Returns one row per source month and check, with its severity, the ``observed`` value, the
    ``threshold`` and whether it ``passed``.
    """
    return quality.quality_report(read_trips(spark, data_dir))


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-load quality checks on delivered files of every layout and revision.

    Returns one row per registered file: its row count, its ``first_error`` and its two warning flags.
    """
    initial_trips = union_all(
        [read_trips(spark, data_dir), read_legacy_trips(spark, data_dir)]
    )
    records = union_all(
        [revisions.with_initial_revision(initial_trips), read_reissues(spark, data_dir)]
    )
    return quality.check_registered_files(read_file_register(spark, data_dir), records)
