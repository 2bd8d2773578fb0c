"""Incremental loading of a lake from the register of delivered files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import revenue
from meterhouse.months import Month, in_months
from meterhouse.operators import cleaning, quality, revisions
from meterhouse.operators.quality import FILE_KEY
from meterhouse.plans import corrections
from meterhouse.plans.lake import Lake
from meterhouse.schema import PICKUP_MONTH, SOURCE_MONTH

log = logging.getLogger(__name__)

LOADED, OUTDATED = "loaded", "outdated"


def load_new_files(
    register: DataFrame, records: DataFrame, lake: Lake
) -> dict[str, str]:
    """Process the files with no recorded outcome, in arrival order, and return the outcome of each.

    ``records`` holds the rows of all files, by source month and ``revision``. An invalid file is rejected with
    the name of its first failed check. A valid file is ``outdated`` if its month already has
    the same or a higher revision; otherwise it is ``loaded`` and replaces its month in every layer.

    All files are validated in one pass and all months replaced in another. A file superseded
    within the same run only adds its dimension keys. Outcomes are written last, so a run
    interrupted at any point can safely be retried.
    """
    previous_outcomes = lake.file_outcomes.read()
    latest_revisions = revisions.get_latest_revisions(
        previous_outcomes.filter(F.col("outcome") == LOADED)
    )
    pending = register.join(
        previous_outcomes.select("file_path"), "file_path", "left_anti"
    )
    pending_files = (
        pending.orderBy("received_at", "file_path")
        .select("file_path", *FILE_KEY)
        .collect()
    )
    if not pending_files:
        return {}
    incoming = records.filter(
        in_months({Month(file.src_year, file.src_month) for file in pending_files})
    )
    errors = dict(
        quality.check_registered_files(pending, incoming)
        .select("file_path", "first_error")
        .collect()
    )

    outcomes, loaded_revisions = {}, []
    for path, year, month_number, revision in pending_files:
        month = Month(year, month_number)
        outcomes[path] = errors[path] or (
            OUTDATED
            if month in latest_revisions and revision <= latest_revisions[month]
            else LOADED
        )
        log.log(
            logging.WARNING if errors[path] else logging.INFO,
            "%s: %s",
            path,
            outcomes[path],
        )
        if outcomes[path] == LOADED:
            latest_revisions[month] = revision
            loaded_revisions.append((month, revision))

    if current_revisions := dict(loaded_revisions):
        superseded_revisions = sorted(
            set(loaded_revisions) - set(current_revisions.items())
        )
        superseded_trips = (
            cleaning.clean(
                incoming.filter(revisions.in_revisions(superseded_revisions))
            )
            if superseded_revisions
            else None
        )
        latest_rows = incoming.filter(
            revisions.in_revisions(current_revisions.items())
        ).drop("revision")
        corrections.replace_in_all_layers(
            latest_rows, lake, sorted(current_revisions), superseded_trips
        )
    lake.file_outcomes.append(
        [(*file, outcomes[file.file_path]) for file in pending_files]
    )
    return outcomes


def build_file_report(lake: Lake) -> DataFrame:
    """Report each file's ``outcome``, whether it is current (``in_force``), and its ``fact_rows`` and ``revenue``."""
    outcomes = lake.file_outcomes.read()
    is_loaded = F.col("outcome") == LOADED
    is_current = is_loaded & revisions.in_revisions(
        revisions.get_latest_revisions(outcomes.filter(is_loaded)).items()
    )
    monthly_totals = (
        lake.warehouse.fact.read().groupBy(*PICKUP_MONTH).agg(F.count("*"), revenue())
    )
    return outcomes.join(
        monthly_totals.toDF(*SOURCE_MONTH, "fact_rows", "revenue"),
        list(SOURCE_MONTH),
        "left",
    ).select(
        "file_path",
        "outcome",
        is_current.alias("in_force"),
        F.zeroifnull(F.when(is_current, F.col("fact_rows"))).alias("fact_rows"),
        F.when(is_current, F.col("revenue")).alias("revenue"),
    )
