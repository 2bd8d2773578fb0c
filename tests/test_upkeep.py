"""Tests for data lake failure recovery, cross-layer reconciliation and compaction."""

import shutil

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterhouse import Month, Warehouse, catalog
from meterhouse.errors import MissingMonthsError, MissingTablesError
from meterhouse.plans import corrections, reconciliation, stages
from meterhouse.schema import INT, REISSUED
from meterhouse.sources.compaction import compact
from meterhouse.sources.deliveries import read_trips
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.staging import StagingArea
from meterhouse.statements import statement
from tests import support
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_parquet_mtimes,
    create_dataframe,
    collect_sorted_rows,
    stopped_at,
    trip,
)

MONTHS = [Month(2024, number) for number in range(1, 6)]


@pytest.fixture
def trips(spark):
    return create_dataframe(
        spark,
        [
            trip(f"{month}-05 08:00:00", VendorID=vendor_id)
            for month in MONTHS
            for vendor_id in (1, None)
        ],
    )


def test_retried_write_tasks_leave_no_partial_output(spark, lake, awkward_dir):
    @F.udf(INT)
    def fail_first_attempt_on_null(vendor_id):
        if vendor_id is None and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")
        return vendor_id

    raw_df = read_trips(spark, awkward_dir)
    stages.ingest(
        raw_df.withColumn("VendorID", fail_first_attempt_on_null("VendorID")), lake
    )
    assert_rows_equal(lake.raw.read(), raw_df)
    stages.load_directly(
        raw_df.withColumn("VendorID", fail_first_attempt_on_null("VendorID")),
        lake.warehouse,
    )
    for name, df in lake.warehouse.tables().items():
        assert_matches_sql(
            df,
            awkward_dir,
            statement("build_star_schema" if name == "fact_trip" else name),
        )


def test_month_missing_dimension_keys_is_incomplete_and_not_published(
    lake, trips, monkeypatch
):
    def fail(*_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "add_dimension_keys", fail)
        stages.load_directly(trips, lake.warehouse, MONTHS[:1])
    with pytest.raises(MissingMonthsError, match="2024-01"):
        stages.publish(lake.warehouse, None)
    assert stages.load_unfinished(trips, lake.warehouse, MONTHS[:1]) == MONTHS[:1]
    assert lake.warehouse.fact.half_written_months() == set()


def test_reconcile_flags_count_and_revenue_mismatches_and_orphan_rows(lake, trips):
    stages.ingest(trips, lake)
    stages.run_months(trips, lake, MONTHS[:4])
    fact_table = lake.warehouse.fact
    lake.curated.replace(lake.curated.read().filter("VendorID = 1"), MONTHS[1:2])
    fact_table.replace(
        fact_table.read().withColumn("total_amount", F.lit(30.01)), MONTHS[2:3]
    )
    fact_table.replace(fact_table.read().fillna(9, ["VendorID"]), MONTHS[3:4])
    assert_rows_equal(
        reconciliation.reconcile(lake).select(
            "src_month", "curated_rows", "fact_revenue", "orphan_rows", "balanced"
        ),
        [
            (1, 2, 60.0, 0, True),
            (2, 1, 60.0, 0, False),
            (3, 2, 60.02, 0, False),
            (4, 2, 60.0, 1, False),
            (5, 0, None, 0, False),
        ],
    )


def test_reconcile_flags_intermediate_revenue_mismatches_and_missing_dates(lake, trips):
    stages.ingest(trips, lake)
    stages.run_months(trips, lake, MONTHS)
    for layer, month in ((lake.processed, MONTHS[0]), (lake.curated, MONTHS[1])):
        layer.replace(
            layer.read().withColumn("total_amount", 2 * F.col("total_amount")), [month]
        )
    shutil.rmtree(lake.warehouse.dates.folder(MONTHS[2]))
    reconciliation_df = reconciliation.reconcile(lake, MONTHS[:4])
    assert_rows_equal(
        reconciliation_df.select(
            "src_month",
            "processed_revenue",
            "curated_revenue",
            "missing_dates",
            "balanced",
        ),
        [
            (1, 120.0, 60.0, 0, False),
            (2, 60.0, 120.0, 0, False),
            (3, 60.0, 60.0, 1, False),
            (4, 60.0, 60.0, 0, True),
        ],
    )


def test_empty_warehouse_is_accepted_but_missing_table_blocks_publish(
    spark, lake, trips
):
    warehouse = lake.warehouse
    stages.load_directly(create_dataframe(spark, [trip(fare_amount=0.0)]), warehouse)
    assert_rows_equal(
        warehouse.inventory().select("n_rows", "accepted"), [(0, True)] * 5
    )
    stages.load_directly(trips, warehouse)
    shutil.rmtree(f"{warehouse.root}/dim_location")
    assert warehouse.missing_tables() == ["dim_location"]
    with pytest.raises(MissingTablesError, match="dim_location"):
        stages.publish(warehouse, None)


@pytest.mark.parametrize("moment", ["staging", "swapping", "clearing"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    lake, trips, monkeypatch, moment
):
    table = lake.raw
    table.replace(trips, MONTHS)
    table.append(trips)
    initial_rows = collect_sorted_rows(table.read())
    failure_points = {
        "staging": (StagingArea, "hold"),
        "swapping": (
            MonthTable,
            "_overwrite_partitions",
            lambda: shutil.rmtree(table.folder(MONTHS[1])),
        ),
        "clearing": (StagingArea, "clear"),
    }
    with stopped_at(monkeypatch, *failure_points[moment]):
        compact(table)
    assert_rows_equal(table.read_finished(MONTHS), initial_rows)
    table.append(trips)
    assert_rows_equal(
        table.read_finished(MONTHS), initial_rows + collect_sorted_rows(trips)
    )


def test_upsert_interrupted_during_partition_overwrite_does_not_lose_rows(
    spark, lake, monkeypatch
):
    table = lake.current_rides

    def upsert(vendor_id):
        corrections.upsert_trips(
            create_dataframe(
                spark, [trip(VendorID=vendor_id, revision=vendor_id)], REISSUED
            ),
            table,
        )

    upsert(1)
    with stopped_at(
        monkeypatch,
        MonthTable,
        "_overwrite_partitions",
        lambda: shutil.rmtree(table.folder(MONTHS[0])),
    ):
        upsert(2)
    assert_rows_equal(table.read().select("VendorID"), [(1,), (2,)])
    upsert(3)
    assert_rows_equal(
        spark.read.parquet(table.root).select("VendorID"), [(1,), (2,), (3,)]
    )


def test_compaction_writes_multiple_files_when_partition_exceeds_target_size(
    spark, lake
):
    table, target_bytes = lake.raw, 200_000
    notes_df = spark.range(0, 20_000, numPartitions=30).select(
        F.md5(F.col("id").cast("string")).alias("meter_note")
    )
    table.append(notes_df.withColumns({"src_year": F.lit(2024), "src_month": F.lit(1)}))
    assert compact(table, target_bytes) == MONTHS[:1]
    file_sizes = sorted(
        path.stat().st_size for path in get_parquet_mtimes(table.folder(MONTHS[0]))
    )
    assert 1 < len(file_sizes) < 6 and sum(file_sizes[:2]) >= target_bytes / 2
    assert compact(table, target_bytes) == []
    assert_rows_equal(table.read().select("meter_note"), notes_df)


def test_compaction_preserves_rows_and_markers_and_skips_compact_partitions(
    lake, trips
):
    assert compact(lake.raw) == []
    lake.raw.replace(trips.coalesce(1), MONTHS[:2])
    for _ in range(2):
        lake.raw.append(trips.filter("src_month IN (2, 3)"))
    initial_rows = collect_sorted_rows(lake.raw.read())
    january_mtimes = get_parquet_mtimes(lake.raw.folder(MONTHS[0]))

    assert compact(lake.raw) == MONTHS[1:3]
    assert compact(lake.raw) == []
    assert_rows_equal(lake.raw.read(), initial_rows)
    assert [len(get_parquet_mtimes(lake.raw.folder(month))) for month in MONTHS] == [
        1,
        1,
        1,
        0,
        0,
    ]
    assert get_parquet_mtimes(lake.raw.folder(MONTHS[0])) == january_mtimes
    assert lake.raw.finished_months() == set(MONTHS[:2])


def test_all_reports_resolve_columns_against_stored_layers(lake, trips):
    stages.ingest(trips, lake)
    stages.run_months(trips, lake, MONTHS)
    reports = {
        name: catalog.lake_report(name, lake, MONTHS[:2])
        for name in catalog.lake_report_names()
    }
    assert_rows_equal(reports["trips_by_vendor"], [("Creative Mobile Technologies", 2)])
    assert_rows_equal(reports["revenue_by_month"], [(1, 60.0), (2, 60.0)])


def test_partition_overwrite_does_not_buffer_rows(spark, lake):
    source_df = create_dataframe(
        spark, support.make_alternating_month_trips()
    ).coalesce(1)
    with support.written_as_they_come(spark, lake.raw.root, lake.processed.root):
        lake.raw.replace(source_df, MONTHS[:2])
        stages.clean_with_quarantine(source_df, lake, MONTHS[:2])
    assert lake.processed.read().count() == 10
