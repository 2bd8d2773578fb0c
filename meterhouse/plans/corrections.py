"""Jobs that apply reissued months and late-arriving records to stored tables.

Each job is idempotent, and reads and writes only the months affected by a delivery.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import MissingMonthsError
from meterhouse.functions.numbers import revenue, trip_count
from meterhouse.months import Month, describe, in_months, get_distinct_months
from meterhouse.operators import cleaning, revisions
from meterhouse.operators.features import with_pickup_month
from meterhouse.operators.joins import prefilter_by_keys, find_new_keys
from meterhouse.plans import stages
from meterhouse.plans.lake import Lake
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schema import CORE_COLUMNS, PICKUP, PICKUP_MONTH
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.scratch import materialize


def get_latest_reissues(reissues: DataFrame) -> tuple[DataFrame, list[Month]]:
    """Return the rows of each reissued month's latest revision, and the sorted list of those months."""
    latest_revisions = revisions.get_latest_revisions(reissues)
    return reissues.filter(revisions.in_revisions(latest_revisions.items())).drop(
        "revision"
    ), sorted(latest_revisions)


def replace_reissued_months(reissues: DataFrame, warehouse: Warehouse) -> list[Month]:
    """Overwrite each reissued month's fact partition with its latest revision, even if that leaves it empty."""
    latest_rows, months = get_latest_reissues(reissues)
    stages.load_directly(latest_rows, warehouse, months)
    return months


def reissue_months(delivery: DataFrame, lake: Lake, months: Collection[Month]) -> None:
    """Replace months in every layer, so that a later rerun from the raw layer keeps the correction.

    If the delivery has a ``revision`` column, only each month's latest revision is used. A month
    missing from the delivery raises an error, so that a wrong input path cannot delete its data.
    """
    incoming = delivery.filter(in_months(months))
    rows, found_months = (
        get_latest_reissues(incoming)
        if "revision" in incoming.columns
        else (incoming, get_distinct_months(incoming))
    )
    if missing_months := set(months) - set(found_months):
        raise MissingMonthsError(
            f"The delivery has no rows for {describe(missing_months)}"
        )
    replace_in_all_layers(rows, lake, months)


def replace_in_all_layers(
    raw: DataFrame,
    lake: Lake,
    months: Collection[Month],
    superseded_trips: DataFrame | None = None,
) -> None:
    """Overwrite the given months with ``raw``. If interrupted, rerun or call :func:`rebuild_months` to recover.

    Downstream tables are marked outdated first, so that stale partitions are never treated as finished.
    ``superseded_trips`` holds valid trips from earlier revisions of these months, used only to add dimension keys.
    """
    for table in (
        lake.warehouse.fact,
        lake.curated,
        lake.processed,
        lake.quarantine,
        lake.daily_summary,
    ):
        table.refuse_if_streamed()
        table.mark_outdated(months)
    lake.raw.replace(raw, months)
    rebuild_months(lake, months, superseded_trips)


def rebuild_months(
    lake: Lake, months: Collection[Month], superseded_trips: DataFrame | None = None
) -> None:
    """Reprocess stored raw months into the warehouse, and into any optional tables where they are incomplete."""
    raw = lake.raw.read_finished(months)
    stages.quarantine(raw, lake, lake.quarantine.half_written_months() & set(months))
    refresh_daily_summary(
        raw, lake.daily_summary, lake.daily_summary.half_written_months() & set(months)
    )
    # Write the fact table last, since its marker signals that a month is complete.
    stages.run_months(raw, lake, months, superseded_trips)


def append_new_trips(delivery: DataFrame, table: MonthTable) -> None:
    """Deduplicate a delivery's valid trips and append those not already in the table.

    A delivery may mix revisions; the result is the same as loading them sequentially, oldest first.
    """
    table.complete_rewrite()
    existing_trips = table.read(get_distinct_months(delivery))
    first_revision = F.min("revision").alias("first_revision")
    new_trips = find_new_keys(
        cleaning.clean(delivery), existing_trips, CORE_COLUMNS, first_revision
    )
    table.append(table.in_few_files(with_pickup_month(new_trips)))


def upsert_trips(delivery: DataFrame, table: MonthTable) -> None:
    """Upsert a delivery's rides. Rides absent from the delivery are preserved, even after an interrupted run."""
    table.complete_rewrite()
    months = get_distinct_months(delivery)
    versions = table.read(months).unionByName(
        cleaning.clean(delivery).select(*table.schema.names)
    )
    latest_versions = with_pickup_month(revisions.get_latest_versions(versions))
    if table.months().isdisjoint(months):
        table.overwrite(table.in_few_files(latest_versions), months)
    else:
        table.rewrite(latest_versions, months)
    table.mark_finished(months)


def recover_late_trips(raw: DataFrame, table: MonthTable) -> None:
    """Append valid trips that arrived only in later months' files, partitioned by pickup month.

    ``raw`` must include the pickup month's file, which is needed to check whether the
    trip was also delivered on time.
    """
    table.complete_rewrite()
    months = get_distinct_months(raw)
    late_trips = materialize(
        with_pickup_month(
            raw.filter(cleaning.is_valid_trip() & (cleaning.months_late() > 0))
        )
        .filter(in_months(months, PICKUP_MONTH))
        .groupBy(*CORE_COLUMNS)
        .agg(F.min(cleaning.months_late()).alias("months_late"))
    )
    on_time_trips = prefilter_by_keys(
        raw.filter(cleaning.passes_all_rules()), late_trips, CORE_COLUMNS
    )
    existing_keys = on_time_trips.select(*CORE_COLUMNS).unionByName(
        table.read(months).select(*CORE_COLUMNS)
    )
    recovered = find_new_keys(
        late_trips.rows,
        existing_keys,
        CORE_COLUMNS,
        F.min("months_late").alias("months_late"),
    )
    table.append(table.in_few_files(with_pickup_month(recovered)))
    late_trips.release()


def refresh_daily_summary(
    raw: DataFrame, table: MonthTable, months: Collection[Month]
) -> None:
    """Recompute trip counts and revenue per day and pickup zone from the given months' raw rows."""
    trips = cleaning.clean(raw.filter(in_months(months)))
    summary = trips.groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID").agg(
        trip_count(), revenue()
    )
    table.replace(
        with_pickup_month(summary, "pickup_date").hint("rebalance", *PICKUP_MONTH),
        months,
    )
