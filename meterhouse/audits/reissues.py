"""Audits for changes between revisions of a month. All audits take raw initial deliveries and reissues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import revenue, round_to_cents
from meterhouse.months import in_months, get_distinct_months
from meterhouse.operators import cleaning, revisions, star
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.quality import FILE_KEY
from meterhouse.schema import CORE_COLUMNS, SOURCE_MONTH
from meterhouse.sources.scratch import materialize


def find_changed_records(initial_trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return records whose number of copies differs between a reissued file and its previous revision.

    Each record contributes +1 to its own revision and -1 to the next, so a single aggregation
    diffs all revisions of all months.
    """
    revision_window = Window.partitionBy(*SOURCE_MONTH).orderBy("revision")
    revision_history = materialize(
        reissues.select(*FILE_KEY)
        .distinct()
        .withColumns(
            {
                "successor": F.lead("revision").over(revision_window),
                "is_oldest": F.row_number().over(revision_window) == 1,
            }
        )
    )
    oldest_reissues = revision_history.derive(revision_history.rows.filter("is_oldest"))

    def build_delta(revision_column: str, delta: int) -> Column:
        return F.struct(
            F.col(revision_column).alias("revision"), F.lit(delta).alias("copies")
        )

    def explode_deltas(records: DataFrame, *deltas: Column) -> DataFrame:
        return records.select(
            *SOURCE_MONTH, *CORE_COLUMNS, F.inline(F.array(*deltas))
        ).filter(all_not_null("revision"))

    superseded_trips = join_lookup(
        initial_trips.filter(in_months(get_distinct_months(oldest_reissues.rows))),
        oldest_reissues,
        SOURCE_MONTH,
    )
    record_deltas = explode_deltas(
        superseded_trips, build_delta("revision", -1)
    ).unionByName(
        explode_deltas(
            join_lookup(reissues, revision_history, FILE_KEY),
            build_delta("revision", 1),
            build_delta("successor", -1),
        )
    )
    return (
        record_deltas.groupBy(*FILE_KEY, *CORE_COLUMNS)
        .agg(F.sum("copies").alias("delta"))
        .filter(F.col("delta") != 0)
    )


def compute_restatements(initial_trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Compute each reissued file's valid trip count and revenue, and their change from the previous revision.

    A revision with no valid trips counts as zero, as does a missing initial delivery.
    """
    superseded_trips = revisions.with_initial_revision(
        initial_trips.filter(in_months(get_distinct_months(reissues)))
    )
    records = superseded_trips.withColumn("is_reissue", F.lit(False)).unionByName(
        reissues.withColumn("is_reissue", F.lit(True))
    )
    is_valid = cleaning.passes_all_rules()
    file_totals = records.groupBy(*FILE_KEY, "is_reissue").agg(
        F.count_if(is_valid).alias("trip_count"),
        F.zeroifnull(revenue(F.when(is_valid, F.col("total_amount")))).alias("revenue"),
    )
    revision_window = Window.partitionBy(*SOURCE_MONTH).orderBy(
        "is_reissue", "revision"
    )

    def compute_change(metric: str) -> Column:
        return F.col(metric) - F.lag(metric, default=0).over(revision_window)

    changes = {
        "trip_change": compute_change("trip_count"),
        "revenue_change": round_to_cents(compute_change("revenue")),
    }
    return file_totals.withColumns(changes).filter("is_reissue").drop("is_reissue")


def find_stale_dimension_keys(
    initial_trips: DataFrame, reissues: DataFrame
) -> DataFrame:
    """Return dimension keys that are no longer referenced by the latest revision of any month."""
    latest_revisions = revisions.get_latest_revisions(reissues)
    all_trips = initial_trips.withColumn(
        "in_force", ~in_months(latest_revisions)
    ).unionByName(
        reissues.withColumn(
            "in_force", revisions.in_revisions(latest_revisions.items())
        ),
        allowMissingColumns=True,
    )
    keys = star.aggregate_by_dimension_keys(
        cleaning.clean(all_trips), F.bool_or("in_force").alias("in_use")
    )
    return keys.filter(~F.col("in_use")).drop("in_use")
