"""Query entry points that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.audits import amounts, copies, feeds, reissues, rejects, resends
from meterhouse.operators.queries import curated_trips
from meterhouse.sources.deliveries import (
    read_file_register,
    read_reissues,
    read_trips,
    read_zones,
)


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the publisher's files.

    Returns one row per file: the ``missing`` required columns, and the columns ``added`` and
    ``dropped`` since the previous file, each as a sorted, comma-separated list.
    """
    return feeds.detect_schema_changes(read_file_register(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns by month to reveal missing, constant or out-of-range values.

    Returns one row per source month and numeric core column, computed from the raw records.
    """
    return feeds.column_profile(read_trips(spark, data_dir))


def vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a vendor's pickups that suggest outages or truncated files.

    Returns each vendor's ten longest gaps, ranked, with their start, end and duration in seconds.
    """
    return feeds.vendor_silences(curated_trips(spark, data_dir))


def unlisted_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for an outdated zone lookup, which would exclude trips from district reports.

    Returns one row per zone ID that appears in curated trips but is missing from the lookup.
    """
    return feeds.find_unmatched_zones(
        curated_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each cleaning stage to show where records are dropped.

    Returns one row per source month, with the number of rows remaining after each successive rule.
    """
    return rejects.cleaning_funnel(read_trips(spark, data_dir))


def rejects_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by vendor and rejection reason.

    Returns one row per source month, vendor and ``reason``, with its count and its share of the
    vendor's records.
    """
    return rejects.faults_by_vendor(read_trips(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue excluded by dropping records that fall outside their source month.

    Returns one row per source month and pickup month, with the revenue of the otherwise valid records.
    """
    return rejects.misfiled_trips(read_trips(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, which inflate totals because cleaning does not remove them.

    Returns the core columns of each duplicated raw record, with ``n_copies`` and ``n_files``.
    """
    return copies.duplicate_trips(read_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to charges and identify refunds with no matching charge.

    Returns one row per refunded ride and amount, with refund, charge, match and orphan counts.
    """
    return copies.match_refunds(read_trips(spark, data_dir))


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and refunded rides inflate reported revenue.

    Returns one row per pickup month, with reported and net trip counts and revenue.
    """
    return copies.net_revenue(read_trips(spark, data_dir))


def resent_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trips by matching timestamps with a one-minute tolerance.

    Returns one row per group of matching curated trips: their shared values, time range and ``n_records``.
    """
    return resends.resent_groups(curated_trips(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reissued file against its previous revision to preview changes before loading.

    Returns one row per reissued file and changed record. ``delta`` is the number of copies added or,
    if negative, removed.
    """
    return reissues.find_changed_records(
        read_trips(spark, data_dir), read_reissues(spark, data_dir)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each reissue changes a month's previously reported trip count and revenue.

    Returns one row per reissued file, with its trip count and revenue and the change in both.
    """
    return reissues.compute_restatements(
        read_trips(spark, data_dir), read_reissues(spark, data_dir)
    )


def stale_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale keys left in the append-only dimensions after months are replaced.

    Returns one row per key used only by superseded files, with the name of its ``dimension``.
    """
    return reissues.find_stale_dimension_keys(
        read_trips(spark, data_dir), read_reissues(spark, data_dir)
    )


def total_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of fare, tip, surcharge and tolls.

    Returns one row per pickup month and vendor, with counts of overcharged and undercharged trips
    and the total absolute discrepancy.
    """
    return amounts.reconcile_totals(curated_trips(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers in curated trips that suggest overcharges or meter faults.

    Returns each trip whose fare is outside the Tukey fences of its route, with the route's quartiles.
    """
    return amounts.fare_outliers(curated_trips(spark, data_dir))


def fare_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the fare distribution, which can indicate a new tariff or a corrupt file.

    Returns one row per pair of consecutive months, with a ``drift`` from 0 (identical) to 1 (disjoint).
    """
    return amounts.fare_drift(curated_trips(spark, data_dir))
