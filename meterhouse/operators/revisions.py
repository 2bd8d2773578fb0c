"""Revision handling for months that the publisher delivered more than once. Each revision is a complete file."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.logic import any_of
from meterhouse.months import Month, in_months
from meterhouse.schema import RIDE_KEY, SOURCE_MONTH

# Deduplication keeps the version of a ride that sorts highest by these columns, in order.
PRECEDENCE_COLUMNS = ("revision", "total_amount", "fare_amount", "tip_amount")


def with_initial_revision(trips: DataFrame) -> DataFrame:
    """Mark an initial delivery as revision 0."""
    return trips.withColumn("revision", F.lit(0))


def get_latest_revisions(reissues: DataFrame) -> dict[Month, int]:
    """Return the highest revision of each month, even if none of its rows pass cleaning."""
    latest = reissues.groupBy(*SOURCE_MONTH).agg(F.max("revision"))
    return {Month(year, month): revision for year, month, revision in latest.collect()}


def in_revisions(revisions: Iterable[tuple[Month, int]]) -> Column:
    """True for rows in the given (month, revision) pairs. Unlike a join, this filter is pushed down to the scan."""
    months_by_revision = defaultdict(list)
    for month, revision in revisions:
        months_by_revision[revision].append(month)
    return any_of(
        (F.col("revision") == revision) & in_months(months)
        for revision, months in months_by_revision.items()
    )


def get_latest_versions(trips: DataFrame) -> DataFrame:
    """Deduplicate to one row per ride, keeping the amounts of its highest-precedence version.

    Using ``max`` makes merges idempotent and order-independent, and lets duplicates be
    combined map-side before the shuffle.
    """
    latest = trips.groupBy(*RIDE_KEY).agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner")
    )
    return latest.select(*RIDE_KEY, "winner.*")
