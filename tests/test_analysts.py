"""Test that SQL written for the published database returns the same results on the stored warehouse."""

from decimal import Decimal

from meterhouse.plans import queries, stages
from meterhouse.reports import queries as reports
from tests.support import NAN, assert_rows_equal, create_dataframe, trip


def test_analyst_statements_match_reports(spark, data_dir):
    all_rows = (
        queries.run_analyst_statements(spark, data_dir)
        .toArrow()
        .sort_by("row_no")
        .to_pylist()
    )
    marts = (
        reports.revenue_by_month,
        reports.trips_by_vendor,
        reports.peak_hours,
        reports.avg_fare_by_weekday,
    )
    for statement_no, mart in enumerate(marts, 1):
        expected = mart(spark, data_dir).toArrow()
        actual = [row for row in all_rows if row["statement_no"] == statement_no]
        assert [row["row_no"] for row in actual] == list(range(1, len(expected) + 1))
        # Skip pickup_hour because the order of tied hours is unspecified.
        for name in set(expected.column_names) - {"pickup_hour"}:
            assert [repr(row[name]) for row in actual] == list(
                map(repr, expected[name].to_pylist())
            )


def test_quoted_identifiers_and_numeric_casts_without_precision(spark, lake):
    stages.load_directly(
        create_dataframe(spark, [trip(total_amount=20881.64, tip_amount=NAN)]),
        lake.warehouse,
    )
    actual = lake.warehouse.sql(
        """SELECT "VendorID", total_amount::numeric, CAST(total_amount AS NUMERIC), total_amount :: numeric(9, 1),
                  tip_amount::decimal, 'it''s x::numeric' AS numeric -- isn't cast
           FROM fact_trip WHERE total_amount::numeric < 20881.7"""
    )
    assert_rows_equal(
        actual.toDF(*"abcdef"),
        [(1, 20881.64, 20881.64, Decimal("20881.6"), NAN, "it's x::numeric")],
    )
    assert actual.columns[-1] == "numeric"
    assert_rows_equal(spark.sql('SELECT "still text"'), [("still text",)])
