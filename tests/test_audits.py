"""Test audits against hand-computed results."""

from meterhouse.audits import copies, feeds, reissues
from meterhouse.operators.features import curate
from meterhouse.schema import REISSUED, ZONES
from tests.support import assert_rows_equal, at, create_dataframe, trip


def test_net_revenue_excludes_duplicate_and_refunded_charges(spark):
    duplicates = [trip(), trip(), trip(total_amount=32.0)]
    refunded_later = [
        trip(VendorID=2),
        trip(VendorID=2, fare_amount=-25.0, total_amount=-30.0, src_month=2),
    ]
    unmatched_refund = [
        trip(VendorID=3, total_amount=27.5),
        trip(VendorID=3, fare_amount=-9.0),
    ]
    actual = copies.net_revenue(
        create_dataframe(spark, duplicates + refunded_later + unmatched_refund)
    )
    assert_rows_equal(
        actual, [(2024, 1, 5, 30 + 30 + 32 + 30 + 27.5, 2, 1, 2, 32 + 27.5)]
    )


def test_restatement_deltas_are_relative_to_previous_revision(spark):
    initial_df = create_dataframe(spark, [trip(), trip(), trip("2024-02-02 08:00:00")])
    reissued = [
        trip(total_amount=31.25, revision=1),
        trip(seconds=0, revision=3),
        trip("2024-03-02 08:00:00", revision=1),
    ]
    assert_rows_equal(
        reissues.compute_restatements(
            initial_df, create_dataframe(spark, reissued, REISSUED)
        ),
        [
            (2024, 1, 1, 1, 31.25, -1, -28.75),
            (2024, 1, 3, 0, 0.0, -1, -31.25),
            (2024, 3, 1, 1, 30.0, 1, 30.0),
        ],
    )


def test_unmatched_zones_include_pickups_and_dropoffs_of_valid_trips(spark):
    trips = [
        trip("2024-01-03 09:00:00", PULocationID=9),
        trip("2024-01-05 09:00:00", PULocationID=9, DOLocationID=9),
        trip("2024-01-08 09:00:00", PULocationID=None, DOLocationID=9),
        trip("2024-01-09 09:00:00", PULocationID=8, fare_amount=0.0),
    ]
    actual = feeds.find_unmatched_zones(
        curate(create_dataframe(spark, trips)),
        create_dataframe(spark, [{"location_id": 2}], ZONES),
    )
    assert_rows_equal(
        actual, [(9, 2, 2, at("2024-01-03 09:00:00"), at("2024-01-08 09:30:00"))]
    )
