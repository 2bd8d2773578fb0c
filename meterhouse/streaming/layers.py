"""Streaming jobs that write trips. All are stateless and idempotent when a batch is replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.months import in_time_ranges, get_time_ranges
from meterhouse.operators import cleaning, features
from meterhouse.operators.joins import prefilter_by_keys, find_new_keys
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schema import CORE_COLUMNS, FACT_TRIP, PICKUP, RIDE_KEY
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.scratch import Stored, cached, stored_briefly


def curate(arrivals: DataFrame, curated: MonthTable) -> DataStreamWriter:
    """Clean and transform incoming trips into the curated layer, using Spark's exactly-once file sink."""
    curated.reserve_for_stream()
    writer = features.curate(arrivals).writeStream.format("parquet")
    return writer.partitionBy(*curated.partition).option("path", curated.root)


def feed_warehouse(arrivals: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append incoming trips to the fact table and their keys to the dimension tables."""
    warehouse.fact.reserve_for_stream()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as trips:
            warehouse.append_batch(trips, batch_id)

    return (
        features.curate(arrivals)
        .select(PICKUP, *FACT_TRIP.names)
        .writeStream.foreachBatch(load_batch)
    )


def deduplicate(arrivals: DataFrame, table: MonthTable) -> DataStreamWriter:
    """Write each valid trip once, no matter how late its duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep every trip in state indefinitely, so batches are
    deduplicated against the target table instead. Each batch reads only the month partitions it touches,
    filters each to the batch's pickup time range, and shuffles only trips with a matching ride key.
    """

    def append_new_trips(batch_df: DataFrame, _batch_id: int) -> None:
        table.complete_rewrite()
        with stored_briefly(batch_df) as trips:
            new_trips = find_new_keys(
                trips.rows, read_duplicate_candidates(table, trips), CORE_COLUMNS
            )
            table.append(table.in_few_files(features.with_pickup_month(new_trips)))

    return (
        cleaning.clean(arrivals)
        .select(*CORE_COLUMNS)
        .writeStream.foreachBatch(append_new_trips)
    )


def read_duplicate_candidates(table: MonthTable, batch: Stored) -> DataFrame:
    """Read the existing trips that could be duplicates of trips in the batch."""
    time_ranges = get_time_ranges(batch.rows, PICKUP)
    return prefilter_by_keys(
        table.read([time_range.month for time_range in time_ranges]).filter(
            in_time_ranges(time_ranges, PICKUP)
        ),
        batch,
        RIDE_KEY,
    )
