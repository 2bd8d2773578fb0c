"""Compaction of the small files that appends and streaming writes leave in month partitions.

Data is preserved even if compaction is interrupted. Concurrent writes to the table are not supported.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.months import Month, in_months
from meterhouse.schema import INT, LONG, layout
from meterhouse.session import with_settings
from meterhouse.sources.layouts import empty_dataframe, union_all
from meterhouse.sources.month_table import BATCH_ID, MonthTable

TARGET_FILE_BYTES = 128 * 2**20

# Output files are built from whole input splits, so more splits per file gets closer to the target size.
_SPLITS_PER_FILE = 8
# Number of tiny files packed into one split, matching Spark's defaults.
_FILES_PER_SPLIT = 32


def list_data_files(
    table: MonthTable, months: Collection[Month] | None = None
) -> DataFrame:
    """List the month and ``length`` of each current data file in ``months`` (default: all), without opening it."""
    if not (
        folders := [
            table.folder(month)
            for month in (table.months() if months is None else months)
        ]
    ):
        return empty_dataframe(
            table.spark, layout(**dict.fromkeys(table.partition, INT), length=LONG)
        )
    files_df = table.spark.read.load(
        folders, format="binaryFile", pathGlobFilter="*.parquet", basePath=table.root
    )
    return files_df.select(*table.partition, "length")


def compact(table: MonthTable, target_bytes: int = TARGET_FILE_BYTES) -> list[Month]:
    """Compact and return the months whose two smallest files total less than half the target size."""
    table.refuse_if_streamed()
    table.complete_rewrite()
    compacted, months = set(), table.months()
    while months and (file_counts := _target_file_counts(table, months, target_bytes)):
        with with_settings(table.spark, _merge_settings(target_bytes)):
            table.rewrite(
                _coalesce_into_files(
                    table, file_counts, _read_with_merged_schema(table, file_counts)
                ),
                file_counts,
                arranged=True,
            )
        compacted.update(file_counts)
        # Tiny files shrink a lot when merged, so the estimated file count may be too high and need another pass.
        months = {month for month, n_files in file_counts.items() if n_files > 1}
    return sorted(compacted)


def compact_batches(
    table: MonthTable, aggregate_fn: Callable[[DataFrame], DataFrame] | None = None
) -> list[Month]:
    """Compact a stopped stream's micro-batch partitions within each month, and return the compacted months.

    The latest batch is kept separate because a restart may replay it. ``aggregate_fn`` can reduce the
    older batches to fewer, equivalent rows; its output must include the table's partition columns.
    """
    table.complete_rewrite()
    batches = table.batches()
    latest_id = max(map(max, batches.values()), default=0)
    months = sorted(
        month
        for month, batch_ids in batches.items()
        if len(set(batch_ids) - {latest_id}) > 1
    )
    if months:
        df = _read_with_merged_schema(table, months)
        older_df = df.filter(F.col(BATCH_ID) < latest_id)
        compacted_df = (
            aggregate_fn(older_df) if aggregate_fn else older_df
        ).withColumn(BATCH_ID, F.lit(latest_id - 1))
        table.rewrite(
            compacted_df.unionByName(df.filter(F.col(BATCH_ID) == latest_id)), months
        )
    return months


def _read_with_merged_schema(table: MonthTable, months: Collection[Month]) -> DataFrame:
    return table.spark.read.option("basePath", table.root).parquet(
        *map(table.folder, months), mergeSchema=True
    )


def _target_file_counts(
    table: MonthTable, months: Collection[Month], target_bytes: int
) -> dict[Month, int]:
    """Return the target file count for each month that needs compaction. It is always below the current count."""
    smallest = F.slice(F.sort_array(F.collect_list("length")), 1, 2).alias("smallest")
    target_count = F.least(
        F.ceil(F.sum("length") / target_bytes), F.count("*") - 1
    ).alias("n_wanted")
    file_stats = (
        list_data_files(table, months)
        .groupBy(*table.partition)
        .agg(smallest, target_count)
        .collect()
    )
    return {
        Month(year, month): n
        for year, month, smallest, n in file_stats
        if n and sum(smallest) < target_bytes / 2
    }


def _coalesce_into_files(
    table: MonthTable, file_counts: Mapping[Month, int], df: DataFrame
) -> DataFrame:
    """Coalesce each month's input splits into one partition per output file, avoiding a shuffle."""
    return union_all(
        df.filter(in_months([month], table.partition)).coalesce(n_files)
        for month, n_files in file_counts.items()
    )


def _merge_settings(target_bytes: int) -> dict[str, str]:
    split_bytes = target_bytes // _SPLITS_PER_FILE + 1
    return {
        "spark.sql.files.maxPartitionBytes": f"{split_bytes:.0f}",
        "spark.sql.files.openCostInBytes": f"{split_bytes // _FILES_PER_SPLIT + 1:.0f}",
        # Otherwise a union of single-file months would run as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }
