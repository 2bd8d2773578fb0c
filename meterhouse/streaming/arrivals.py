"""A streaming file source for trips, and helpers for running streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterhouse.schema import RAW, SOURCE_MONTH
from meterhouse.session import unsorted_writes
from meterhouse.sources import files

# High enough to saturate a large cluster, low enough that a long backlog is committed incrementally.
FILES_PER_BATCH = 10_000

_MONTH_IN_NAME = r"(?<!\d)(\d{4})[-_](0[1-9]|1[0-2])\.parquet$"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder. ``path`` may also be a single file.

    Missing ``src_year`` and ``src_month`` values are parsed from the file name suffix, as in
    ``trips_2024-01.parquet``. If the name has no month either, the batch fails, since cleaning would
    otherwise drop every row of the file.
    """
    if files.is_file(spark, path):
        # Spark's file source only accepts folders and globs, so build a glob that matches just this file.
        folder, separator, name = files.escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    file_name = F.col("_metadata.file_name")
    missing_month_error = F.raise_error(
        F.concat(
            F.lit("Neither its columns nor its name give the month of "), file_name
        )
    )
    parsed_year_month = (
        F.regexp_extract(file_name, _MONTH_IN_NAME, group).try_cast("int")
        for group in (1, 2)
    )
    return stream_df.withColumns(
        {
            name: F.coalesce(name, parsed, missing_month_error)
            for name, parsed in zip(SOURCE_MONTH, parsed_year_month)
        }
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process the files that arrived since the last run with this ``checkpoint``, then stop."""
    with unsorted_writes(writer._spark):
        writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a streaming query that polls for new files every ``interval`` until it is stopped."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
