"""Test physical plan properties that matter at scale but would go unnoticed on small datasets."""

import re

import pytest

from meterhouse import Month
from meterhouse.catalog import all_queries
from meterhouse.months import in_months
from meterhouse.operators import cleaning, joins
from meterhouse.plans import queries
from meterhouse.schema import CORE_COLUMNS, DROPOFF, PICKUP, REISSUED, SOURCE_MONTH
from meterhouse.sources.deliveries import read_reissues, read_trips
from meterhouse.sources.scratch import Stored
from tests.support import (
    assert_rows_equal,
    with_read_counter,
    create_dataframe,
    get_query_plan,
    trip,
)

CLEANING_COLUMNS = {PICKUP, DROPOFF, "fare_amount", "trip_distance", *SOURCE_MONTH}


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "further_columns"),
    [
        ("peak_hours", set()),
        ("revenue_by_month", {"total_amount"}),
        ("dim_vendor", {"VendorID"}),
    ],
)
def test_reports_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, name, further_columns
):
    plan = get_query_plan(all_queries()[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == CLEANING_COLUMNS | further_columns
    assert "GreaterThan(fare_amount,0.0)" in plan


def test_month_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(
        cleaning.clean(
            read_trips(spark, sample_dir).filter(in_months([Month(2024, 12)]))
        )
    )
    assert "EqualTo(src_year,2024)" in plan and "EqualTo(src_month,12)" in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("curated_trips", 0),
        ("read_mixed_layouts", 0),
        ("quality_report", 1),
        ("dim_date", 1),
        ("duplicate_trips", 1),
    ],
)
def test_number_of_shuffles(spark, sample_dir, name, expected):
    assert (
        count_shuffles(get_query_plan(all_queries()[name](spark, sample_dir)))
        == expected
    )


def test_find_new_keys_uses_one_shuffle_and_no_sort(spark, sample_dir):
    plan = get_query_plan(
        joins.find_new_keys(
            read_reissues(spark, sample_dir),
            read_trips(spark, sample_dir),
            CORE_COLUMNS,
        )
    )
    assert count_shuffles(plan) == 1
    assert "Sort" not in plan


def test_vendor_silences_applies_partial_top_n_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        all_queries()["vendor_silences"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "size", [joins.MAX_BROADCAST_ROWS, joins.MAX_BROADCAST_ROWS + 1]
)
def test_only_tables_within_row_limit_are_broadcast(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(10)
    lookup = Stored(session.range(size), size, {})
    for result_df in (
        df.join(joins.broadcast_if_small(lookup), "id"),
        joins.prefilter_by_keys(df, lookup, ["id"]),
    ):
        assert ("BroadcastExchange" in get_query_plan(result_df)) == (
            size <= joins.MAX_BROADCAST_ROWS
        )


def test_shuffled_lookup_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(64_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    lookup = Stored(session.range(64_000), joins.MAX_BROADCAST_ROWS + 1, {})
    partition_counts_df = (
        joins.join_lookup(skewed_df, lookup, ["id"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 4


@pytest.mark.parametrize(
    ("n_first", "n_reissued", "vendors"),
    [
        (2, 2, [(None, False), (2, True)]),
        (0, 2, [(None, True), (2, True)]),
        (2, 0, [(None, False)]),
        (0, 0, []),
    ],
)
def test_merge_dimensions_flags_added_keys_without_shuffle(
    spark, monkeypatch, n_first, n_reissued, vendors
):
    base_rows = [trip(f"2024-0{month}-05", VendorID=None) for month in (1, 2)]
    reissued_rows = [
        row | {"revision": 1} for row in (*base_rows, trip(VendorID=2))
    ] * n_reissued
    initial_df, initial_reads = with_read_counter(
        create_dataframe(spark, base_rows * n_first)
    )
    reissues_df, reissue_reads = with_read_counter(
        create_dataframe(spark, reissued_rows, REISSUED)
    )
    monkeypatch.setattr(queries, "read_trips", lambda *_: initial_df)
    monkeypatch.setattr(queries, "read_reissues", lambda *_: reissues_df)

    keys_df = queries.merge_dimensions(spark, "unused")
    assert count_shuffles(get_query_plan(keys_df)) == 0
    assert_rows_equal(
        keys_df.filter("dimension = 'dim_vendor'").select("vendor_id", "added"), vendors
    )
    expected_date_flags = [
        (added,)
        for vendor, added in vendors
        for _ in range(1 if vendor else len(base_rows))
    ]
    assert_rows_equal(
        keys_df.filter("dimension = 'dim_date'").select("added"), expected_date_flags
    )
    # Each merge scans its input twice: once for the dimension codes and once for the pickup times.
    assert (initial_reads.value, reissue_reads.value) == (
        2 * len(base_rows) * n_first,
        4 * len(reissued_rows),
    )
