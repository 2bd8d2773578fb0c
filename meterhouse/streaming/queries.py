"""Queries that run a streaming job over all available files in a data folder and return its output.

They write to scratch space. For persistent tables, use ``meterhouse stream``, or start the jobs in
:mod:`~meterhouse.streaming.layers` and :mod:`~meterhouse.streaming.summaries` directly. Results are
independent of file order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators import star
from meterhouse.operators.joins import join_null_safe
from meterhouse.schema import CORE_COLUMNS, CURATED, RAW, REISSUED
from meterhouse.sources.deliveries import read_zones, table_path
from meterhouse.sources.layouts import union_all
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.streaming import layers, summaries
from meterhouse.streaming.arrivals import run_available_now, read_file_stream
from meterhouse.streaming.tables import LiveTables


def stream_curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated layer incrementally, so analysts do not have to wait for month end.

    Returns one row per valid trip, with its core columns, duration and features.
    """
    tables = _create_empty_tables(spark)
    run_available_now(
        layers.curate(_read_trip_stream(spark, data_dir), tables.curated),
        tables.checkpoint("curated"),
    )
    return tables.curated.read().select(
        *CORE_COLUMNS, *(name for name in CURATED.names if name not in RAW.names)
    )


def stream_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact and dimension tables from incoming files.

    Returns one row per stored dimension key, with the number of ``fact_rows`` that reference it. The
    count is null for ``dim_date``, because the fact table has no foreign key to it.
    """
    tables = _create_empty_tables(spark)
    warehouse = tables.warehouse
    run_available_now(
        layers.feed_warehouse(_read_trip_stream(spark, data_dir), warehouse),
        tables.checkpoint("warehouse"),
    )
    code_keys = warehouse.dimension_keys(star.CODE_DIMENSIONS)
    key_usage = join_null_safe(
        code_keys,
        star.count_key_usage(warehouse.fact.read()),
        code_keys.columns,
        "left",
    )
    # Exclude dates from the join, where they would all share the same join key.
    return union_all([warehouse.dimension_keys([star.DATE]), key_usage])


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that a vendor resends, even months later.

    Returns one row per distinct valid trip, with its core columns.
    """
    tables = _create_empty_tables(spark)
    writer = layers.deduplicate(_read_trip_stream(spark, data_dir), tables.unique_trips)
    run_available_now(writer, tables.checkpoint("unique_trips"))
    return tables.unique_trips.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor data quality to give early warning of months that will fail validation.

    Returns one row per source month, with the counts used by the checks and a ``status`` holding the
    first failing check or ``ok``.
    """
    tables = _create_empty_tables(spark)
    writer = summaries.monitor_quality(
        _read_trip_stream(spark, data_dir), tables.month_status
    )
    run_available_now(writer, tables.checkpoint("month_status"))
    return tables.month_status.read()


def stream_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily totals as the publisher's corrections arrive.

    Returns one row per pickup date in a reissued month, with the latest ``revision``, its trip count and revenue.
    """
    tables = _create_empty_tables(spark)
    reissues = read_file_stream(spark, table_path(data_dir, "trip_reissues"), REISSUED)
    run_available_now(
        summaries.track_reissues(reissues, tables.daily_totals),
        tables.checkpoint("daily_totals"),
    )
    return tables.daily_totals.read()


def stream_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate district demand for dispatchers over one-hour windows that slide every 15 minutes.

    Returns trip count and revenue per ``period_start`` and pickup district; unknown zones have a null district.
    """
    tables = _create_empty_tables(spark)
    zones = read_zones(spark, data_dir)
    writer = summaries.track_district_demand(
        _read_trip_stream(spark, data_dir), zones, tables.demand_updates
    )
    run_available_now(writer, tables.checkpoint("demand_updates"))
    return summaries.get_latest_demand(tables.demand_updates.read())


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups, starting a new session after a gap of more than 30 minutes.

    Returns one row per session, with its first pickup, last pickup and trip count.
    """
    tables = _create_empty_tables(spark)
    writer = summaries.track_busy_spells(
        _read_trip_stream(spark, data_dir), tables.busy_spells
    )
    run_available_now(writer, tables.checkpoint("busy_spells"))
    return summaries.merge_sessions(tables.busy_spells.read())


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, "trips"))


def _create_empty_tables(spark: SparkSession) -> LiveTables:
    return LiveTables(spark, create_scratch_folder(spark, "stream"))
