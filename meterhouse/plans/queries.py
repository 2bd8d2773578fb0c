"""End-to-end batch jobs: each runs on a data directory and returns what it stored.

They start from an empty lake in scratch space, so they act as a dry run of a delivery. To persist
the layers, use the command line, or call :mod:`~meterhouse.plans.stages` and
:mod:`~meterhouse.plans.corrections` with your own lake.
"""

from collections.abc import Collection
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.numbers import money_sum, revenue, trip_count
from meterhouse.months import Month, in_months, get_distinct_months
from meterhouse.operators import cleaning, revisions, star
from meterhouse.operators.joins import broadcast_if_small, join_null_safe
from meterhouse.plans import corrections, reconciliation, register, stages
from meterhouse.plans.lake import Lake
from meterhouse.plans.warehouse import Warehouse
from meterhouse.reports.analysts import combine_statement_results
from meterhouse.reports.scorecard import VENDOR_SCORECARD
from meterhouse.schema import FACT_TRIP, PICKUP_MONTH, REISSUED, ROUTE, SOURCE_MONTH
from meterhouse.sources import compaction
from meterhouse.sources.database import Database, get_configured_database
from meterhouse.sources.deliveries import (
    read_all_records,
    read_file_register,
    read_legacy_trips,
    read_reissues,
    read_trips,
)
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.scratch import create_scratch_folder, materialize

FIRST_TWO_MONTHS = (Month(2024, 1), Month(2024, 2))


def ingest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each month's first delivered file into the raw layer, unmodified.

    The initial deliveries are ingested first, then the latest reissues for any months not yet present.
    Returns every stored record.
    """
    lake = _create_empty_lake(spark)
    stages.ingest(read_trips(spark, data_dir), lake)
    reissued, months = corrections.get_latest_reissues(read_reissues(spark, data_dir))
    stages.ingest(reissued, lake, months)
    return lake.raw.read()


def clean_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid trips that arrived in the correct month's file.

    Returns the processed layer: the raw columns of every valid trip, plus ``trip_duration_minutes``.
    """
    lake = _create_empty_lake(spark)
    trips = read_trips(spark, data_dir)
    stages.clean(trips, lake, get_distinct_months(trips))
    return lake.processed.read()


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all months and quarantine the rejected records for follow-up with the vendor.

    Returns the quarantine table: every rejected record, unmodified, with its ``reasons``.
    """
    lake = _create_empty_lake(spark)
    trips = read_trips(spark, data_dir)
    stages.clean_with_quarantine(trips, lake, get_distinct_months(trips))
    return lake.quarantine.read()


def transform_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the derived columns that analysts group and filter by.

    Returns the curated layer, built from the stored processed layer: every valid trip with its date
    parts, ``revenue_per_mile`` and ``avg_speed_mph``.
    """
    lake = _create_empty_lake(spark)
    trips = read_trips(spark, data_dir)
    months = get_distinct_months(trips)
    stages.clean(trips, lake, months)
    stages.transform(lake, months)
    return lake.curated.read()


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months into ``fact_trip`` and its date, payment, vendor and location dimensions.

    Returns the stored fact table, which has one row per valid trip.
    """
    return _create_loaded_warehouse(spark, data_dir).fact.read()


def run_listed_months(
    spark: SparkSession, data_dir: str, months: Collection[Month] = FIRST_TWO_MONTHS
) -> DataFrame:
    """Run the regular monthly batch: clean, transform and load the given months without reading any others.

    Returns the stored fact table.
    """
    lake = _create_empty_lake(spark)
    stages.run_months(read_trips(spark, data_dir), lake, months)
    return lake.warehouse.fact.read()


def rerun_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate idempotency by loading all months and then reloading the latest one.

    Returns the row count of each warehouse table before and after the rerun.
    """
    lake = _create_empty_lake(spark)
    trips = read_trips(spark, data_dir)
    months = get_distinct_months(trips)
    stages.run_months(trips, lake, months)
    counts_before = materialize(_table_row_counts(lake.warehouse, "rows_before")).rows
    stages.run_months(trips, lake, months[-1:])
    return counts_before.join(
        _table_row_counts(lake.warehouse, "rows_after"), "table_name"
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all months through every layer, then reconcile row counts, revenue and dimension keys.

    Returns one row per month with each layer's row count, and whether the layers are ``balanced``.
    """
    lake = _create_empty_lake(spark)
    months = stages.ingest(read_trips(spark, data_dir), lake)
    stages.run_months(lake.raw.read(), lake, months)
    return reconciliation.reconcile(lake)


def load_validated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the months that pass validation into the warehouse, skipping those that fail.

    Returns one row per source month with its ``status`` (``loaded`` or the name of the failed check)
    and its row counts in the raw file, the fact table and ``dim_date``.
    """
    warehouse = _create_empty_lake(spark).warehouse
    trips = read_trips(spark, data_dir)
    check_results, passed_months = stages.validate_months(trips)
    stages.load_directly(trips, warehouse, passed_months)
    status = F.coalesce("first_error", F.lit("loaded"))
    return (
        check_results.select(
            *SOURCE_MONTH, F.col("n_rows").alias("raw_rows"), status.alias("status")
        )
        .join(
            _monthly_row_counts(warehouse.fact, "fact_rows"), list(SOURCE_MONTH), "left"
        )
        .join(
            _monthly_row_counts(warehouse.dates, "date_rows"),
            list(SOURCE_MONTH),
            "left",
        )
        .fillna(0, ["fact_rows", "date_rows"])
    )


def backfill_legacy_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a loaded warehouse from historical files that use the legacy schema.

    Returns trips, passengers and revenue per stored month, and whether it was ``backfilled``.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    legacy_trips = read_legacy_trips(spark, data_dir)
    backfilled_months = stages.load_unfinished(
        legacy_trips, warehouse, get_distinct_months(legacy_trips)
    )
    return (
        warehouse.fact.read()
        .groupBy(
            *PICKUP_MONTH,
            in_months(backfilled_months, PICKUP_MONTH).alias("backfilled")
        )
        .agg(trip_count(), F.sum("passenger_count").alias("passengers"), revenue())
    )


def replace_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a loaded warehouse by overwriting each reissued month with its latest revision.

    Returns the stored fact table.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    corrections.replace_reissued_months(read_reissues(spark, data_dir), warehouse)
    return warehouse.fact.read()


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reissues' keys into the dimensions twice, to show that no duplicates are inserted.

    Returns one row per stored key, with its ``dimension`` and whether the reissues ``added`` it.
    """
    warehouse = _create_empty_lake(spark).warehouse
    trips = read_trips(spark, data_dir)
    reissues = read_reissues(spark, data_dir)
    warehouse.add_dimension_keys(cleaning.clean(trips))
    # Merges write new keys to files with new names, so a row's file name shows whether its key already existed.
    existing_files = _input_file_names(warehouse.dimension_keys()).withColumn(
        "added", F.lit(False)
    )
    for _ in range(2):
        warehouse.add_dimension_keys(cleaning.clean(reissues))
    keys = warehouse.dimension_keys().withColumn(
        "file_name", F.substring_index(F.input_file_name(), "/", -1)
    )
    return (
        join_null_safe(keys, existing_files, ["file_name"], "left")
        .drop("file_name")
        .fillna(True, ["added"])
    )


def append_trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct trips from every revision of every file into an append-only table.

    Returns the core columns of each distinct valid trip, and the ``first_revision`` that contained it.
    """
    table = _create_empty_lake(spark).distinct_trips
    for delivery in _read_deliveries(spark, data_dir):
        corrections.append_new_trips(delivery, table)
    return table.read()


def upsert_corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections as row-level upserts, for users who need to retain rides that a reissue omits.

    Returns one row per ride, with the amounts and the ``revision`` of its latest version.
    """
    table = _create_empty_lake(spark).current_rides
    for delivery in _read_deliveries(spark, data_dir):
        corrections.upsert_trips(delivery, table)
    return table.read()


def recover_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trips that cleaning rejects only because they arrived in a later month's file.

    Returns the core columns and ``months_late`` of each late trip that was not also delivered on time.
    """
    table = _create_empty_lake(spark).late_trips
    corrections.recover_late_trips(read_trips(spark, data_dir), table)
    return table.read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small summary table for dashboards, then recompute only its reissued months.

    Returns trips and revenue per pickup date and zone.
    """
    table = _create_empty_lake(spark).daily_summary
    trips = read_trips(spark, data_dir)
    corrections.refresh_daily_summary(trips, table, get_distinct_months(trips))
    reissued, months = corrections.get_latest_reissues(read_reissues(spark, data_dir))
    corrections.refresh_daily_summary(reissued, table, months)
    return table.read()


def adhoc_warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = VENDOR_SCORECARD
) -> DataFrame:
    """Run an ad hoc Spark SQL query with the five warehouse tables available as views.

    By default it returns a monthly scorecard of vendors and payment types that uses all five.
    """
    return _create_loaded_warehouse(spark, data_dir).sql(statement)


def run_analyst_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysts' four standard SQL statements, unchanged, against the warehouse instead of the database.

    Returns their rows by ``statement_no`` and ``row_no``: revenue by month, trips by vendor, the five
    busiest hours, and the mean fare by weekday. The columns of the other statements are null.
    """
    columns = (
        "pickup_month",
        "revenue",
        "vendor_name",
        "pickup_hour",
        "trip_count",
        "pickup_weekday",
        "avg_fare",
    )
    return combine_statement_results(_create_loaded_warehouse(spark, data_dir)).select(
        "statement_no", "row_no", *columns
    )


def load_delivery_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the register of delivered files, so that each month holds its latest valid revision.

    Returns one row per file: its ``outcome``, whether it is ``in_force``, and its fact row count and revenue.
    """
    lake = _create_empty_lake(spark)
    register.load_new_files(
        read_file_register(spark, data_dir), read_all_records(spark, data_dir), lake
    )
    return register.build_file_report(lake)


def compact_appended_months(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Append every delivery unmodified, in revision order, then compact the resulting small files.

    Returns every stored record with its ``revision``, and its month's ``files_before`` and ``files_after``.
    """
    table = MonthTable(
        spark, create_scratch_folder(spark, "deliveries"), REISSUED, SOURCE_MONTH
    )
    initial_delivery, reissues = _read_deliveries(spark, data_dir)
    table.append(initial_delivery)
    for (revision,) in sorted(reissues.select("revision").distinct().collect()):
        table.append(reissues.filter(F.col("revision") == revision))

    def count_files(name: str) -> DataFrame:
        counts = (
            compaction.list_data_files(table)
            .groupBy(*SOURCE_MONTH)
            .agg(F.count("*").alias(name))
        )
        return broadcast_if_small(materialize(counts))

    counts_before = count_files("files_before")
    compaction.compact(table, target_bytes)
    with_counts = (
        table.read()
        .join(counts_before, list(SOURCE_MONTH))
        .join(count_files("files_after"), list(SOURCE_MONTH))
    )
    return with_counts.select(*REISSUED.names, "files_before", "files_after")


def _create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_scratch_folder(spark, "lake"))


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_lake(spark).warehouse
    stages.load_directly(read_trips(spark, data_dir), warehouse)
    return warehouse


def _read_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        revisions.with_initial_revision(read_trips(spark, data_dir)),
        read_reissues(spark, data_dir),
    ]


def _input_file_names(rows: DataFrame) -> DataFrame:
    """Return each distinct ``file_name`` among the input files of ``rows``, without opening them."""
    file_names = sorted({path.rpartition("/")[2] for path in rows.inputFiles()})
    single_row = rows.sparkSession.range(1, numPartitions=1)
    return single_row.select(
        F.explode(F.lit(file_names).cast("array<string>")).alias("file_name")
    )


def _table_row_counts(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.inventory().select("table_name", F.col("n_rows").alias(name))


def _monthly_row_counts(table: MonthTable, name: str) -> DataFrame:
    """Count stored rows per month, renaming the partition columns to the source month columns."""
    return table.read().groupBy(*table.partition).count().toDF(*SOURCE_MONTH, name)
