"""Test the data quality checks at and just beyond their thresholds."""

import pytest
from pyspark.sql import functions as F

from meterhouse import Month
from meterhouse.errors import QualityError
from meterhouse.operators.quality import validate
from meterhouse.plans import stages
from tests.support import NAN, create_dataframe, trip


def make_hundred_trips(null_pickups=0, negative_fares=0, **overrides):
    invalid_rows = [trip(None, **overrides)] * null_pickups + [
        trip(**overrides) | {"fare_amount": -1.0}
    ] * negative_fares
    return invalid_rows + [trip(**overrides)] * (100 - len(invalid_rows))


def test_missing_and_misspelled_columns_are_listed_in_order(spark):
    raw_df = (
        create_dataframe(spark, [trip()])
        .drop("total_amount", "fare_amount")
        .withColumnRenamed("PULocationID", "pulocationid")
    )
    with pytest.raises(QualityError, match="PULocationID, fare_amount, total_amount"):
        validate(raw_df, 2024)
    with pytest.raises(QualityError, match="schema"):
        stages.validate_months(raw_df)


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "empty"),
        (make_hundred_trips(null_pickups=2), "null_pickup: 2.00%"),
        (make_hundred_trips(negative_fares=6), "negative_fare: 6.00%"),
        (make_hundred_trips(null_pickups=2, negative_fares=50), "null_pickup"),
    ],
)
def test_validate_raises_on_first_failed_check(spark, rows, message):
    with pytest.raises(QualityError, match=message):
        validate(create_dataframe(spark, rows), 2024)


@pytest.mark.parametrize(
    "rows",
    [
        make_hundred_trips(1, 5),
        make_hundred_trips(fare_amount=0.0),
        make_hundred_trips(fare_amount=None),
        make_hundred_trips(fare_amount=NAN),
    ],
    ids=["at both limits", "zero fares", "null fares", "NaN fares"],
)
def test_validate_accepts_data_within_thresholds(spark, rows):
    assert validate(create_dataframe(spark, rows), 2024).first_error is None


@pytest.mark.parametrize(("size", "warns"), [(99_999, True), (100_000, False)])
def test_low_volume_only_warns(spark, caplog, size, warns):
    raw_df = create_dataframe(spark, [trip()]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(size)))
    )
    assert validate(raw_df, 2024).low_volume is warns
    assert ("only 99999 rows" in caplog.text) is warns


@pytest.mark.parametrize(
    ("stray", "warns"), [("2023-12-31 23:00:00", True), ("2031-01-01 00:00:00", False)]
)
def test_year_mismatch_check_uses_only_earliest_pickup(spark, caplog, stray, warns):
    assert (
        validate(create_dataframe(spark, [trip(), trip(stray)]), 2024).year_mismatch
        is warns
    )
    assert ("starts in 2023" in caplog.text) is warns


def test_validate_months_excludes_failing_months_and_logs_reason(spark, caplog):
    rows = (
        make_hundred_trips(1, 5)
        + make_hundred_trips(null_pickups=2, src_month=2)
        + make_hundred_trips(negative_fares=6, src_month=3)
    )
    _, valid_months = stages.validate_months(create_dataframe(spark, rows))
    assert valid_months == [Month(2024, 1)]
    assert "2024-02 is held back by null_pickup" in caplog.text
    assert "2024-03 is held back by negative_fare" in caplog.text
