"""CLI command handlers. Their docstrings are used as the help text."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterhouse import catalog, schema
from meterhouse.errors import MissingMonthsError, SettingError
from meterhouse.months import describe, in_months
from meterhouse.plans import corrections, reconciliation, register, stages
from meterhouse.plans.lake import Lake
from meterhouse.sources import compaction
from meterhouse.sources.database import (
    SETTING_PREFIX,
    Database,
    get_configured_database,
)
from meterhouse.sources.deliveries import (
    read_all_records,
    read_delivery,
    read_file_register,
)
from meterhouse.streaming import layers, summaries
from meterhouse.streaming.arrivals import (
    run_available_now,
    start_stream,
    read_file_stream,
)
from meterhouse.streaming.tables import LiveTables

log = logging.getLogger(__name__)

# Streaming jobs, keyed by their target table in LiveTables.
STREAMS = {
    "curated": layers.curate,
    "warehouse": layers.feed_warehouse,
    "unique_trips": layers.deduplicate,
    "month_status": summaries.monitor_quality,
    "daily_totals": summaries.track_reissues,
    "demand_updates": summaries.track_district_demand,
    "busy_spells": summaries.track_busy_spells,
}
# Merge strategies, keyed by their target table in Lake.
MERGES = {
    "distinct_trips": corrections.append_new_trips,
    "current_rides": corrections.upsert_trips,
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest months into the raw layer, skipping those already loaded."""
    lake = Lake(spark, args.lake)
    stages.ingest(read_delivery(spark, args.source, args.months), lake, args.months)
    lake.raw.require_finished(args.months)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality checks on one file, failing on the first error."""
    stages.validate_file(spark, args.file, args.year)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean months from the raw layer and write them to the processed layer."""
    lake = Lake(spark, args.lake)
    stage = stages.clean_with_quarantine if args.quarantine else stages.clean
    stage(lake.raw.read_finished(args.months), lake, args.months)


def transform(spark: SparkSession, args: Namespace) -> None:
    """Transform months from the processed layer and write them to the curated layer."""
    stages.transform(Lake(spark, args.lake), args.months)


def star(spark: SparkSession, args: Namespace) -> None:
    """Load curated months into the fact and dimension tables."""
    stages.build_star(Lake(spark, args.lake), args.months)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the full warehouse to a SQL database, overwriting all five tables."""
    stages.publish(Lake(spark, args.lake).warehouse, _get_database(spark))


def run(spark: SparkSession, args: Namespace) -> None:
    """Clean, transform and load months; optionally also ingest, validate and publish."""
    lake, months = Lake(spark, args.lake), args.months
    database = _get_database(spark) if args.publish else None
    if args.source:
        ingest(spark, args)
    if args.resume:
        months = lake.warehouse.unfinished(months)
    passed_months = (
        stages.validate_months(lake.raw.read_finished(months)).passed
        if args.validate
        else months
    )
    if passed_months:
        corrections.rebuild_months(lake, passed_months)
    if database:
        stages.publish(lake.warehouse, database)
    if failed_months := set(months) - set(passed_months):
        raise MissingMonthsError(
            f"Held back {describe(failed_months)} for quality; loaded {describe(passed_months)}"
        )


def reissue(spark: SparkSession, args: Namespace) -> None:
    """Overwrite months in every layer with a newer delivery."""
    corrections.reissue_months(
        read_delivery(spark, args.source, args.months),
        Lake(spark, args.lake),
        args.months,
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Validate and load the unprocessed files in the delivery register."""
    register_df = read_file_register(spark, args.data_dir)
    records_df = read_all_records(spark, args.data_dir)
    register.load_new_files(register_df, records_df, Lake(spark, args.lake))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the distinct_trips or current_rides table at trip level."""
    delivery_df = read_delivery(spark, args.source, args.months).filter(
        in_months(args.months)
    )
    if "revision" not in delivery_df.columns:
        delivery_df = delivery_df.withColumn("revision", F.lit(args.revision))
    MERGES[args.into](delivery_df, getattr(Lake(spark, args.lake), args.into))


def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover valid late-arriving trips, which appear only in a later month's raw file."""
    lake = Lake(spark, args.lake)
    corrections.recover_late_trips(
        lake.raw.read(lake.raw.finished_months()), lake.late_trips
    )


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily summary for the given months from the raw layer."""
    lake = Lake(spark, args.lake)
    corrections.refresh_daily_summary(
        lake.raw.read_finished(args.months), lake.daily_summary, args.months
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Reconcile each layer's row counts, revenue and keys against the raw layer, failing on a mismatch."""
    reconciliation.require_reconciled(Lake(spark, args.lake), args.months)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written by appends and streams. Stop the streams first."""
    lake = Lake(spark, args.lake)
    target_bytes = args.target_mb * 2**20
    compacted_months = {
        table.root: compaction.compact(table, target_bytes)
        for table in lake.appended_tables()
    }
    for root, months in (
        compacted_months | LiveTables(spark, args.lake).compact(target_bytes)
    ).items():
        log.info("%s: compacted %s", root, describe(months))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream files added to a directory since the last run into a table."""
    tables = LiveTables(spark, args.lake)
    writer = _build_stream_writer(spark, args, tables)
    checkpoint = tables.checkpoint(args.table)
    if args.every:
        start_stream(writer, checkpoint, args.every).awaitTermination()
    else:
        run_available_now(writer, checkpoint)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over fact_trip and the four dimension tables."""
    _write_or_show(Lake(spark, args.lake).warehouse.sql(args.statement), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or audit on the stored layers."""
    _write_or_show(
        catalog.lake_report(args.name, Lake(spark, args.lake), args.months), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or dry run on a directory of source tables."""
    _write_or_show(catalog.all_queries()[args.name](spark, args.data_dir), args)


def _get_database(spark: SparkSession) -> Database:
    database = get_configured_database(spark)
    if database is None:
        raise SettingError(f"Name the database with --conf {SETTING_PREFIX}url=...")
    return database


def _build_stream_writer(
    spark: SparkSession, args: Namespace, tables: LiveTables
) -> DataStreamWriter:
    inputs = [
        read_file_stream(
            spark,
            args.source,
            schema.REISSUED if args.table == "daily_totals" else schema.RAW,
        )
    ]
    if args.table == "demand_updates":
        if not args.zones:
            raise SettingError("Name the list of zones with --zones")
        inputs.append(spark.read.schema(schema.ZONES).parquet(args.zones))
    return STREAMS[args.table](*inputs, getattr(tables, args.table))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=40)
