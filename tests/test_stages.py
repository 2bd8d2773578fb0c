"""Test that batch jobs write the expected output, leave unrelated data unchanged and are idempotent."""

import pytest

from meterhouse import Lake, Month
from meterhouse.errors import MissingMonthsError
from meterhouse.operators import features, star
from meterhouse.plans import corrections, stages
from meterhouse.schema import PICKUP_MONTH, RAW, REISSUED, TEXT, layout
from tests.support import (
    NAN,
    assert_rows_equal,
    get_parquet_mtimes,
    create_dataframe,
    collect_sorted_rows,
    trip,
)

JANUARY, FEBRUARY, MARCH = MONTHS = [Month(2024, 1), Month(2024, 2), Month(2024, 3)]
IN_FEBRUARY = "2024-02-10 08:00:00"
IN_MARCH = "2024-03-05 08:00:00"


@pytest.fixture(scope="module")
def trips(spark):
    return create_dataframe(
        spark,
        [
            *[trip(VendorID=None, PULocationID=None)] * 2,
            trip(fare_amount=-1.0),
            trip(IN_FEBRUARY, VendorID=None, payment_type=None),
            trip(IN_FEBRUARY, src_month=3),
            trip(IN_MARCH, VendorID=2, PULocationID=None),
        ],
    )


def snapshot_warehouse(lake):
    return {
        name: collect_sorted_rows(df) for name, df in lake.warehouse.tables().items()
    }


def test_ingest_skips_ingested_month_even_if_source_changed(spark, lake, trips):
    assert stages.ingest(trips, lake, [JANUARY]) == [JANUARY]
    mtimes_before = get_parquet_mtimes(lake.raw.root)
    assert stages.ingest(create_dataframe(spark, [trip(VendorID=9)]), lake) == []
    assert get_parquet_mtimes(lake.raw.root) == mtimes_before


def test_empty_and_partially_written_months_do_not_count_as_ingested(
    spark, lake, trips
):
    assert stages.ingest(create_dataframe(spark, []), lake, [JANUARY]) == []
    lake.raw.append(create_dataframe(spark, [trip(IN_FEBRUARY, VendorID=9)]))
    assert stages.ingest(trips, lake) == MONTHS
    assert_rows_equal(lake.raw.read(), trips)


def test_stages_return_row_counts_and_preserve_extra_columns(spark, lake):
    raw_df = create_dataframe(
        spark,
        [trip(extra="x"), trip(seconds=0), trip(IN_MARCH)],
        layout(*RAW, extra=TEXT),
    )
    assert stages.clean(raw_df, lake, [JANUARY, FEBRUARY]) == (2, 1)
    assert stages.transform(lake, [JANUARY, FEBRUARY]) == (1, 1)
    assert_rows_equal(lake.curated.read().select("extra"), [("x",)])


def test_rerun_also_overwrites_quarantine_partition(spark, lake, trips):
    stages.clean_with_quarantine(trips, lake, MONTHS)
    assert_rows_equal(
        lake.processed.read()
        .select(*RAW.names)
        .union(lake.quarantine.read().drop("reasons")),
        trips,
    )
    stages.clean_with_quarantine(create_dataframe(spark, [trip()]), lake, [JANUARY])
    assert_rows_equal(
        lake.quarantine.read().select("src_month", "reasons"), [(3, "wrong_month")]
    )


def test_incremental_and_repeated_runs_match_full_load(spark, lake, trips, tmp_path):
    stages.run_months(trips, lake, MONTHS)
    incremental_lake = Lake(spark, str(tmp_path / "other"))
    for months in ([MARCH], [FEBRUARY, JANUARY, FEBRUARY], [JANUARY, MARCH]):
        stages.run_months(trips, incremental_lake, months)
    assert snapshot_warehouse(incremental_lake) == snapshot_warehouse(lake)


def test_missing_month_aborts_run_before_downstream_stages(lake, trips):
    with pytest.raises(MissingMonthsError, match="2024-04"):
        stages.run_all(trips, lake, None, [JANUARY, Month(2024, 4)])
    assert lake.processed.months() == lake.warehouse.fact.months() == set()


def test_resume_rewrites_only_incomplete_partitions(spark, lake, trips, tmp_path):
    warehouse = lake.warehouse
    stages.load_directly(trips, warehouse, [JANUARY])
    warehouse.fact.append(
        star.fact_trip(
            features.curate(create_dataframe(spark, [trip(IN_FEBRUARY, VendorID=9)]))
        )
    )
    january_mtimes = get_parquet_mtimes(warehouse.fact.folder(JANUARY))

    assert stages.load_unfinished(trips, warehouse, MONTHS) == [FEBRUARY, MARCH]
    assert stages.load_unfinished(trips, warehouse, MONTHS) == []
    assert get_parquet_mtimes(warehouse.fact.folder(JANUARY)) == january_mtimes
    reference_lake = Lake(spark, str(tmp_path / "unbroken"))
    stages.load_directly(trips, reference_lake.warehouse)
    assert snapshot_warehouse(lake) == snapshot_warehouse(reference_lake)


def test_adding_existing_dimension_keys_writes_no_files(lake, trips):
    lake.warehouse.add_dimension_keys(features.curate(trips), MONTHS)
    mtimes_before = get_parquet_mtimes(lake.warehouse.root)
    lake.warehouse.add_dimension_keys(features.curate(trips), MONTHS)
    assert get_parquet_mtimes(lake.warehouse.root) == mtimes_before


def test_latest_revision_overwrites_partition_even_with_no_valid_rows(
    spark, lake, trips
):
    warehouse = lake.warehouse
    stages.load_directly(trips, warehouse)
    january_mtimes = get_parquet_mtimes(warehouse.fact.folder(JANUARY))
    reissues = [
        trip(IN_FEBRUARY, VendorID=7, revision=1),
        trip(IN_FEBRUARY, VendorID=8, revision=2),
        trip(IN_MARCH, revision=1),
        trip(IN_MARCH, seconds=0, revision=2),
    ]
    assert corrections.replace_reissued_months(
        create_dataframe(spark, reissues, REISSUED), warehouse
    ) == [FEBRUARY, MARCH]
    assert_rows_equal(
        warehouse.fact.read().select("pickup_month", "VendorID"),
        [(1, None), (1, None), (2, 8)],
    )
    assert_rows_equal(
        warehouse.dimension(star.VENDOR).select("vendor_id"), [(None,), (2,), (8,)]
    )
    assert get_parquet_mtimes(warehouse.fact.folder(JANUARY)) == january_mtimes


def test_append_deduplicates_trips_without_rewriting_files(spark, lake, tmp_path):
    table = lake.distinct_trips
    null_and_nan_trip = trip(VendorID=None, tip_amount=NAN)
    corrections.append_new_trips(
        create_dataframe(spark, [null_and_nan_trip | {"revision": 0}] * 2, REISSUED),
        table,
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    for _ in range(2):
        corrections.append_new_trips(
            create_dataframe(
                spark, [null_and_nan_trip | {"revision": 1}, trip(revision=1)], REISSUED
            ),
            table,
        )
    assert_rows_equal(
        table.read().select("VendorID", "first_revision"), [(None, 0), (1, 1)]
    )
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1)])
def test_upserts_are_order_independent(spark, lake, order):
    rows_by_revision = {
        0: [trip(VendorID=None, total_amount=99.0), trip(VendorID=2)],
        1: [
            trip(VendorID=None, total_amount=50.0),
            trip(total_amount=NAN),
            trip(total_amount=7.0),
        ],
        2: [
            trip(VendorID=None, total_amount=None),
            trip(VendorID=None, total_amount=-1.0),
        ],
    }
    table = lake.current_rides
    corrections.upsert_trips(
        create_dataframe(spark, [trip(IN_MARCH, VendorID=3, revision=0)], REISSUED),
        table,
    )
    march_mtimes = get_parquet_mtimes(table.folder(MARCH))
    for revision in order:
        updates = [row | {"revision": revision} for row in rows_by_revision[revision]]
        corrections.upsert_trips(create_dataframe(spark, updates, REISSUED), table)
    expected = [(None, -1.0, 2), (1, NAN, 1), (2, 30.0, 0), (3, 30.0, 0)]
    assert_rows_equal(
        table.read().select("VendorID", "total_amount", "revision"), expected
    )
    assert get_parquet_mtimes(table.folder(MARCH)) == march_mtimes


def test_late_trips_are_stored_once_in_pickup_month_partition(
    spark, trips, lake, either_join
):
    table = lake.late_trips
    late_duplicate_df = create_dataframe(
        spark, [trip(VendorID=None, PULocationID=None, src_month=2)]
    )
    for _ in range(2):
        corrections.recover_late_trips(trips.union(late_duplicate_df), table)
    assert_rows_equal(
        spark.read.parquet(table.root).select(*PICKUP_MONTH, "months_late"),
        [(2024, 2, 1)],
    )


def test_daily_summary_refresh_drops_stale_days_and_preserves_other_months(
    spark, trips, lake
):
    table = lake.daily_summary
    corrections.refresh_daily_summary(trips, table, MONTHS)
    january_mtimes = get_parquet_mtimes(table.folder(JANUARY))
    corrections.refresh_daily_summary(
        create_dataframe(spark, [trip(IN_MARCH, PULocationID=5)]),
        table,
        [FEBRUARY, MARCH],
    )
    assert_rows_equal(table.read().drop("pickup_date"), [(None, 2, 60.0), (5, 1, 30.0)])
    assert get_parquet_mtimes(table.folder(JANUARY)) == january_mtimes


def test_warehouse_sql_resolves_tables_by_name(lake, trips):
    stages.load_directly(trips, lake.warehouse)
    query = "SELECT vendor_name FROM fact_trip JOIN dim_vendor ON VendorID = vendor_id WHERE pickup_month = :month"
    assert_rows_equal(lake.warehouse.sql(query, {"month": 3}), [("VeriFone Inc",)])
