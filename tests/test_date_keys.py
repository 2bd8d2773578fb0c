"""Test that the number of date keys per task stays bounded, however many pickup times a load contains."""

from pyspark.sql import functions as F

from meterhouse.months import Month
from meterhouse.operators import joins, star
from meterhouse.schema import PICKUP
from meterhouse.session import with_settings
from tests.support import (
    assert_rows_equal,
    with_read_counter,
    create_dataframe,
    table,
    trip,
)


def test_partition_count_scales_with_new_date_keys(spark, lake):
    base_trip_df = create_dataframe(spark, [trip("2024-01-01 00:00:00")])
    replicated_df = spark.range(600_000, numPartitions=1).crossJoin(
        F.broadcast(base_trip_df)
    )
    trips_df = replicated_df.withColumn(PICKUP, F.timestamp_add("SECOND", "id", PICKUP))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        lake.warehouse.add_dimension_keys(trips_df, [Month(2024, 1)])
    # In a single-month load each task writes one file, so rows per file equals keys per task.
    key_counts = [
        row["count"]
        for row in lake.warehouse.dimension(star.DATE)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(key_counts) == 600_000
    assert max(key_counts) <= 500_000


def test_new_keys_are_deduplicated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 4)
    incoming_df = table(
        spark, [(key,) for key in (1, 2, None, 1, 3, None, 1, 2, 1)], "key int"
    )
    for existing_keys, new_keys in (((2, 2, 9), (1, 3, None)), ((None, 1), (2, 3))):
        actual = joins.find_new_keys_high_cardinality(
            incoming_df,
            table(spark, [(key,) for key in existing_keys], "key int"),
            "key",
        )
        assert_rows_equal(actual, [(key,) for key in new_keys])


def test_counting_trips_needs_no_extra_scan(spark, lake, monkeypatch):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 2)
    records = [trip(VendorID=None), trip(VendorID=None), trip("2024-01-08 10:00:00")]
    for batch in ([], records, records, []):
        trips_df, read_counter = with_read_counter(create_dataframe(spark, batch))
        lake.warehouse.add_dimension_keys(trips_df, [Month(2024, 1)])
        assert read_counter.value == 2 * len(batch)
    key_counts_df = lake.warehouse.dimension_keys().groupBy("dimension").count()
    assert_rows_equal(
        key_counts_df,
        [("dim_date", 2), ("dim_location", 1), ("dim_payment", 1), ("dim_vendor", 2)],
    )


def test_add_dimension_keys_requires_only_key_columns(spark, lake):
    trips_df = create_dataframe(spark, [trip()]).select(
        PICKUP, *star.CODE_KEYS.values()
    )
    lake.warehouse.add_dimension_keys(trips_df, [Month(2024, 1)])
    assert lake.warehouse.dimension_keys().count() == len(star.DIMENSIONS)
