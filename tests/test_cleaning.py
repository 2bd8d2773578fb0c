"""Test cleaning rules, features and the star schema against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from meterhouse import Month
from meterhouse.functions import clock
from meterhouse.months import with_source_month
from meterhouse.operators import cleaning, features, queries, star
from meterhouse.reports import marts
from meterhouse.schema import CURATED, PICKUP, SOURCE_MONTH
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    create_dataframe,
    collect_sorted_rows,
    trip,
)

VALID_TRIPS = {
    "plain": trip(),
    "ends next month": trip(
        "2024-01-31 23:50:00", 1_200, VendorID=2, trip_distance=5.0, fare_amount=12.0
    ),
    "within a second": trip(
        "2024-01-01 00:00:00.1", 0.8, VendorID=2, trip_distance=1.0, fare_amount=3.0
    ),
    "across a second": trip(
        "2024-01-01 00:00:00.9", 0.2, VendorID=2, trip_distance=1.0, fare_amount=3.0
    ),
    "no vendor": trip(
        "2024-01-08 08:00:00", 90, VendorID=None, trip_distance=0.5, fare_amount=4.0
    ),
    "half a cent": trip(
        "2024-01-13 23:59:59", 3_600, VendorID=6, trip_distance=2.0, fare_amount=2.01
    ),
    "fare not a number": trip(VendorID=2, fare_amount=NAN),
    "endless": trip(trip_distance=INF),
}
INVALID_TRIPS = [
    ("fare", trip(fare_amount=0.0)),
    ("fare", trip(fare_amount=None)),
    ("fare", trip(fare_amount=-5.0)),
    ("distance", trip(trip_distance=0.0)),
    ("distance", trip(trip_distance=None)),
    ("no_pickup", trip(None)),
    ("no_dropoff", trip(seconds=None)),
    ("time_order", trip(seconds=0)),
    ("time_order", trip(seconds=-1)),
    ("wrong_month", trip("2024-02-01 00:00:00", src_month=1)),
    ("wrong_month", trip("2023-12-31 23:59:59.999999", src_year=2024, src_month=1)),
    ("wrong_month", trip("2023-01-15 10:00:00", src_year=2024)),
    (
        "fare,distance,no_pickup,no_dropoff",
        trip(None, None, fare_amount=None, trip_distance=-1.0),
    ),
    ("no_dropoff,wrong_month", trip("2024-03-01 00:00:00", None, src_month=1)),
]


@pytest.fixture(scope="module")
def january(spark):
    return create_dataframe(
        spark,
        [
            record | {"meter_note": note}
            for note, record in [*VALID_TRIPS.items(), *INVALID_TRIPS]
        ],
    )


def test_clean_keeps_only_valid_records_in_source_month(january):
    assert_rows_equal(
        cleaning.clean(january).select("meter_note"), [(note,) for note in VALID_TRIPS]
    )


def test_clean_single_file_with_explicit_source_month(january):
    actual = cleaning.clean(
        with_source_month(january.drop(*SOURCE_MONTH), Month(2024, 1))
    ).drop(*SOURCE_MONTH)
    assert_rows_equal(actual, cleaning.clean(january).drop(*SOURCE_MONTH))


def test_clean_handles_year_boundary(january):
    december_df = cleaning.clean(with_source_month(january, Month(2023, 12)))
    assert collect_sorted_rows(december_df.select(PICKUP)) == [
        (at("2023-12-31 23:59:59.999999"),)
    ]


def test_rejected_records_list_all_rejection_reasons(january):
    assert_rows_equal(
        cleaning.rejected(january).select("meter_note", "reasons"),
        [(reasons, reasons) for reasons, _ in INVALID_TRIPS],
    )


def test_features(january):
    curated_df = features.curate(january)
    assert curated_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CURATED
    ]
    assert_rows_equal(
        curated_df.select("meter_note", *CURATED.names[-7:]),
        [
            ("plain", 30.0, 2024, 1, 10, 1, 2.5, 20.0),
            ("ends next month", 20.0, 2024, 1, 23, 4, 2.4, 15.0),
            ("within a second", 0.0, 2024, 1, 0, 2, 3.0, None),
            ("across a second", 1 / 60, 2024, 1, 0, 2, 3.0, 3_600.0),
            ("no vendor", 1.5, 2024, 1, 8, 2, 8.0, 20.0),
            ("half a cent", 60.0, 2024, 1, 23, 7, 1.01, 2.0),
            ("fare not a number", 30.0, 2024, 1, 10, 1, NAN, 20.0),
            ("endless", 30.0, 2024, 1, 10, 1, 0.0, INF),
        ],
    )


def test_features_handle_zero_distance(spark):
    raw_df = create_dataframe(spark, [trip(trip_distance=0.0)]).withColumn(
        "trip_duration_minutes", F.lit(30.0)
    )
    assert_rows_equal(
        features.add_features(raw_df).select("revenue_per_mile", "avg_speed_mph"),
        [(None, 0.0)],
    )


def test_timestamps_ignore_daylight_saving(spark):
    dst_gap_df = features.curate(
        create_dataframe(spark, [trip("2024-03-10 02:30:00.25", 3_600)])
    )
    time_columns = [
        clock.period_start(PICKUP, clock.HOUR),
        clock.to_epoch_micros(PICKUP),
    ]
    assert_rows_equal(
        dst_gap_df.select("pickup_hour", "trip_duration_minutes", *time_columns),
        [(2, 60.0, at("2024-03-10 02:00:00"), 1_710_037_800_250_000)],
    )


def test_star_schema(january):
    curated_df = features.curate(january)
    vendors = [
        (None, "Unknown"),
        (1, "Creative Mobile Technologies"),
        (2, "VeriFone Inc"),
        (6, "Unknown"),
    ]
    assert_rows_equal(star.VENDOR.build(curated_df), vendors)
    assert_rows_equal(star.PAYMENT.build(curated_df), [(1,)])
    assert_rows_equal(star.LOCATION.build(curated_df), [(1, 2)])
    assert star.DATE.build(curated_df).count() == 6
    assert star.fact_trip(curated_df).count() == len(VALID_TRIPS)


def test_marts_are_sorted(january):
    curated_df = features.curate(january)
    fact_df = star.fact_trip(curated_df)
    vendor_counts = [
        ("VeriFone Inc", 4),
        ("Creative Mobile Technologies", 2),
        ("Unknown", 1),
    ]
    assert (
        marts.trips_by_vendor(fact_df, star.VENDOR.build(curated_df)).collect()
        == vendor_counts
    )
    assert marts.peak_hours(fact_df, top=3).collect() == [(10, 3), (0, 2), (23, 2)]
    assert [
        row.pickup_weekday for row in marts.avg_fare_by_weekday(fact_df).collect()
    ] == [1, 2, 4, 7]


def test_monthly_marts_optionally_group_by_year(spark):
    rows = [
        trip("2025-01-07 10:00:00", total_amount=1.005),
        trip(total_amount=0.1),
        trip(total_amount=0.2),
    ]
    fact_df = star.fact_trip(features.curate(create_dataframe(spark, rows)))
    assert marts.revenue_by_month(fact_df).collect() == [(1, 1.31)]
    assert marts.revenue_by_month(fact_df, by_year=True).collect() == [
        (2024, 1, 0.3),
        (2025, 1, 1.01),
    ]
    assert marts.trips_by_month(fact_df, by_year=True).collect() == [
        (2024, 1, 2),
        (2025, 1, 1),
    ]


@pytest.mark.parametrize("preview", [queries.preview_cleaned, queries.preview_curated])
def test_preview_returns_five_valid_trips(spark, sample_dir, preview):
    preview_df = preview(spark, sample_dir)
    rows = collect_sorted_rows(preview_df)
    assert len(rows) == 5
    assert set(rows) <= set(
        collect_sorted_rows(
            queries.curated_trips(spark, sample_dir).select(*preview_df.columns)
        )
    )
