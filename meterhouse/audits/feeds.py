"""Audits for publisher and vendor feeds: schemas, value ranges, coverage and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterhouse.functions.clock import DAY, from_epoch_seconds, to_epoch_seconds
from meterhouse.functions.logic import all_not_null
from meterhouse.operators.cleaning import is_in_source_month
from meterhouse.operators.features import explode_trip_events
from meterhouse.operators.quality import delivered_column_names, missing_column_names
from meterhouse.operators.sequences import with_lag
from meterhouse.schema import CORE, DOUBLE, LONG, PICKUP, SOURCE_MONTH

NUMERIC_CORE_COLUMNS = tuple(
    field.name for field in CORE if isinstance(field.dataType, NumericType)
)


def detect_schema_changes(file_register: DataFrame) -> DataFrame:
    """List each source file's missing required columns and the columns added or dropped since the previous file."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    files = file_register.withColumn("names", delivered_column_names())
    files = with_lag(
        files,
        [],
        F.struct(*SOURCE_MONTH),
        ["revision", "file_path"],
        "names",
        "earlier_names",
    )
    return files.select(
        "file_path",
        (F.size(missing_column_names()) == 0).alias("passed"),
        format_names(missing_column_names()).alias("missing"),
        format_names(F.array_except("names", "earlier_names")).alias("added"),
        format_names(F.array_except("earlier_names", "names")).alias("dropped"),
    )


def month_coverage(raw_trips: DataFrame) -> DataFrame:
    """Return the total row count, in-month row count and pickup time range for each source month."""
    return raw_trips.groupBy(*SOURCE_MONTH).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_in_source_month()).alias("n_in_month"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def column_profile(
    raw_trips: DataFrame, columns: tuple[str, ...] = NUMERIC_CORE_COLUMNS
) -> DataFrame:
    """Profile numeric columns by source month: missing, zero, negative and distinct counts, plus min and max.

    NaN counts as missing. All metrics are derived from value frequencies computed in a single pass.
    """

    def to_value_struct(name: str) -> Column:
        data_type = raw_trips.schema[name].dataType
        column = F.col(name)
        value = (
            F.nanvl(column, F.lit(None))
            if data_type == DOUBLE
            else column.cast("double")
        )
        # Casting bigint to double can lose precision, so keep the exact value for the distinct count.
        exact_value = column if data_type == LONG else F.lit(None).cast("long")
        return F.struct(value.alias("value"), exact_value.alias("exact"))

    unpivoted = raw_trips.select(
        *SOURCE_MONTH,
        F.posexplode(F.array(*map(to_value_struct, columns))).alias("position", "cell")
    )
    frequencies = unpivoted.groupBy(
        *SOURCE_MONTH, "position", "cell.value", "cell.exact"
    ).count()
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    column_name = F.lit(list(columns))[F.col("position")].alias("column_name")
    return frequencies.groupBy(*SOURCE_MONTH, column_name).agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_missing"),
        count_rows_where(value == 0).alias("n_zero"),
        count_rows_where(value < 0).alias("n_negative"),
        F.count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def vendor_silences(trips: DataFrame, top: int = 10) -> DataFrame:
    """Return each vendor's longest gaps between consecutive pickups, which suggest outages or truncated files."""
    pickup_times = trips.select(
        "VendorID", to_epoch_seconds(PICKUP).alias("until")
    ).distinct()
    gaps = (
        with_lag(
            pickup_times,
            ["VendorID"],
            F.floor(F.col("until") / DAY),
            ["until"],
            "until",
            "since",
        )
        .filter(all_not_null("since"))
        .withColumn("gap_seconds", F.col("until") - F.col("since"))
    )
    # Spark pushes the rank limit down to each task before shuffling by vendor.
    rank_window = Window.partitionBy("VendorID").orderBy(F.desc("gap_seconds"), "since")
    longest_gaps = gaps.withColumn("gap_rank", F.row_number().over(rank_window)).filter(
        F.col("gap_rank") <= top
    )
    return longest_gaps.select(
        "VendorID",
        "gap_rank",
        from_epoch_seconds("since").alias("silent_from"),
        from_epoch_seconds("until").alias("silent_until"),
        "gap_seconds",
    )


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip zone IDs missing from the zone lookup, with usage counts and first and last seen times."""
    zone_usage = (
        explode_trip_events(trips)
        .filter(all_not_null("location_id"))
        .groupBy("location_id")
        .agg(
            F.count_if("is_pickup").alias("departures"),
            F.count_if(~F.col("is_pickup")).alias("arrivals"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    return zone_usage.join(zones, "location_id", "left_anti")
