"""Streaming jobs that maintain summary tables.

Records can arrive months late and must still be counted, so no watermarks are used. State still
stays small: it has one row per month, day or 15-minute interval, regardless of trip volume.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.functions.clock import period_number
from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import revenue, trip_count
from meterhouse.operators import cleaning, quality
from meterhouse.operators.features import with_pickup_month
from meterhouse.operators.joins import with_district
from meterhouse.operators.sequences import merge_spells
from meterhouse.schema import BUSY_SPELLS, PICKUP, PICKUP_MONTH, SOURCE_MONTH
from meterhouse.sources.month_table import BATCH_ID, MonthTable
from meterhouse.sources.snapshots import SnapshotTable

SESSION_GAP_SECONDS = 1_800

_ZONE = "PULocationID"


def monitor_quality(arrivals: DataFrame, status: SnapshotTable) -> DataStreamWriter:
    """Maintain a ``MONTH_STATUS`` table with each month's quality metrics and its first error, or ``ok``."""
    check_results = quality.with_check_results(quality.measure(arrivals))
    month_status = check_results.withColumn(
        "status", F.coalesce("first_error", F.lit("ok"))
    )
    return month_status.writeStream.outputMode("complete").foreachBatch(status.write)


def track_reissues(
    reissues: DataFrame, totals_table: SnapshotTable
) -> DataStreamWriter:
    """Maintain a ``DAILY_TOTALS`` table using the highest revision received for each month.

    Revisions are aggregated separately, so they can arrive out of order and across batches. Rejected
    rows are grouped under a null date, so a revision with no valid trips still supersedes older ones.
    """
    pickup_date = F.when(cleaning.passes_all_rules(), F.to_date(PICKUP)).alias(
        "pickup_date"
    )
    revision_totals = reissues.groupBy(*quality.FILE_KEY, pickup_date).agg(
        trip_count(), revenue()
    )

    def write_latest_revision(batch_df: DataFrame, batch_id: int) -> None:
        with_max_revision = batch_df.withColumn(
            "newest", F.max("revision").over(Window.partitionBy(*SOURCE_MONTH))
        )
        totals_table.write(
            with_max_revision.filter(
                (F.col("revision") == F.col("newest")) & all_not_null("pickup_date")
            ),
            batch_id,
        )

    return revision_totals.writeStream.outputMode("complete").foreachBatch(
        write_latest_revision
    )


def track_district_demand(
    arrivals: DataFrame, zones: DataFrame, updates_table: MonthTable
) -> DataStreamWriter:
    """Aggregate trip count and revenue per pickup district over one-hour windows sliding every 15 minutes.

    Each batch appends only the totals it changed to a ``DEMAND_UPDATES`` table; see
    :func:`get_latest_demand`.
    """
    updates_table.reserve_for_stream()
    trips = with_district(cleaning.clean(arrivals), zones, "PULocationID", "district")
    windowed = trips.groupBy(
        F.window(PICKUP, "60 minutes", "15 minutes"), "district"
    ).agg(trip_count(), revenue())
    totals = windowed.withColumn("period_start", F.col("window.start")).drop("window")

    def append_updates(batch_df: DataFrame, batch_id: int) -> None:
        # A month has only about 3,000 rows per district, so write one file rather than one per state partition.
        updates_table.append_batch(
            with_pickup_month(batch_df, "period_start").repartition(*PICKUP_MONTH),
            batch_id,
        )

    return totals.writeStream.outputMode("update").foreachBatch(append_updates)


def get_latest_demand(updates: DataFrame) -> DataFrame:
    """Return the latest totals for each window and district in the given months of ``DEMAND_UPDATES``."""
    latest_values = (
        F.max_by(name, BATCH_ID).alias(name) for name in ("trip_count", "revenue")
    )
    return updates.groupBy("period_start", "district").agg(*latest_values)


def fold_demand(updates: DataFrame) -> DataFrame:
    """Compact ``DEMAND_UPDATES`` to the latest row for each window and district."""
    return with_pickup_month(get_latest_demand(updates), "period_start")


def track_busy_spells(arrivals: DataFrame, pieces: MonthTable) -> DataStreamWriter:
    """Maintain a table of partial pickup sessions for each zone; see :func:`merge_sessions`.

    A session window would cause skew by sending all pickups of the busiest zone to one task. Instead, each
    batch appends one partial session per zone and time bucket. Buckets are as wide as the session gap, so
    none can span two sessions. A batch reads no existing data and writes only to its own month partitions.
    """
    pieces.reserve_for_stream()

    def append_partial_sessions(batch_df: DataFrame, batch_id: int) -> None:
        pieces.append_batch(fold_pieces(batch_df).repartition(*PICKUP_MONTH), batch_id)

    pickups = (
        cleaning.clean(arrivals)
        .filter(all_not_null(_ZONE))
        .select(_ZONE, PICKUP, PICKUP, F.lit(1))
    )
    return pickups.toDF(*BUSY_SPELLS.names).writeStream.foreachBatch(
        append_partial_sessions
    )


def fold_pieces(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions in the same zone and time bucket, and add the pickup month columns."""
    time_bucket = period_number("first_pickup", SESSION_GAP_SECONDS)
    pickup_bounds = F.min("first_pickup").alias("first_pickup"), F.max(
        "last_pickup"
    ).alias("last_pickup")
    merged = pieces.groupBy(_ZONE, time_bucket).agg(
        *pickup_bounds, F.sum("trip_count").alias("trip_count")
    )
    return with_pickup_month(merged.select(*BUSY_SPELLS.names), "first_pickup")


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge stored partial sessions into ``BUSY_SPELLS``, so that a late pickup can bridge two sessions.

    Merges within each zone and month first. Only sessions near a month boundary are then merged across months.
    """
    max_gap = F.lit(timedelta(seconds=SESSION_GAP_SECONDS))
    merge = partial(
        merge_spells,
        start="first_pickup",
        end="last_pickup",
        size="trip_count",
        max_gap=max_gap,
    )
    monthly_sessions = merge(fold_pieces(pieces), [_ZONE, *PICKUP_MONTH])
    is_within_month = F.month(F.col("first_pickup") - max_gap) == F.month(
        F.col("last_pickup") + max_gap
    )
    rekeyed_sessions = monthly_sessions.withColumns(
        {name: F.when(is_within_month, F.col(name)) for name in PICKUP_MONTH}
    )
    return merge(rekeyed_sessions, [_ZONE, *PICKUP_MONTH]).select(*BUSY_SPELLS.names)
