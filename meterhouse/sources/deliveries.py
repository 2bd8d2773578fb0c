"""Readers for the publisher's source data: individual deliveries and the tables in a data folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from meterhouse import schema
from meterhouse.errors import SchemaMappingError
from meterhouse.months import Month, with_source_month
from meterhouse.operators.revisions import with_initial_revision
from meterhouse.sources.archive import list_month_folders, read_archive
from meterhouse.sources.layouts import conform, union_all


def read_delivery(
    spark: SparkSession, path: str, months: Collection[Month]
) -> DataFrame:
    """Read raw trips for ``months`` from a path, detecting how the source month is specified.

    The path may be a tree of month folders, data with ``src_year`` and ``src_month`` columns, or,
    if exactly one month is requested, that month's file.
    """
    if list_month_folders(spark, path):
        return read_archive(spark, path, months)
    source_df = spark.read.parquet(path, mergeSchema=True)
    if set(schema.SOURCE_MONTH) <= {name.lower() for name in source_df.columns}:
        return conform(source_df)
    if len(months) != 1:
        raise SchemaMappingError(
            f"{path} has neither month folders nor month columns, so it can be only one month"
        )
    return with_source_month(conform(source_df), *months)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in a data folder, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial delivery of each month."""
    return _read_records(spark, table_path(data_dir, "trips"), schema.SOURCE_MONTH)


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reissued months. Each revision is a full snapshot of its month."""
    reissues_df = _read_records(
        spark, table_path(data_dir, "trip_reissues"), (*schema.SOURCE_MONTH, "revision")
    )
    return reissues_df.withColumn("revision", reissues_df["revision"].cast(schema.INT))


def read_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips in the legacy schema and conform them to the current one."""
    return _read_records(
        spark, table_path(data_dir, "legacy_trips"), schema.SOURCE_MONTH
    )


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all current, legacy and reissued records with their ``revision``. Initial deliveries are revision 0."""
    initial_df = union_all(
        [read_trips(spark, data_dir), read_legacy_trips(spark, data_dir)]
    )
    return union_all(
        [with_initial_revision(initial_df), read_reissues(spark, data_dir)]
    )


def read_file_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file register: one row per source file, including its original column names."""
    return spark.read.schema(schema.FILE_REGISTER).parquet(
        table_path(data_dir, "source_files")
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's lookup table of zones and their districts."""
    return spark.read.schema(schema.ZONES).parquet(table_path(data_dir, "zones"))


def _read_records(
    spark: SparkSession, path: str, lineage_columns: Collection[str]
) -> DataFrame:
    """Read trips using the files' own schema. Fail on missing required columns and pass extra columns through."""
    source_df = spark.read.parquet(path, mergeSchema=True)
    if missing := sorted(
        set(lineage_columns) - {name.lower() for name in source_df.columns}
    ):
        raise SchemaMappingError(
            f"{path} does not say which file a row came in; it lacks {', '.join(missing)}"
        )
    return conform(source_df)
