"""Parquet tables partitioned by year and month."""

import json
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.errors import MissingMonthsError, MissingTablesError, MixedWritersError
from meterhouse.months import Month, describe, in_months
from meterhouse.schema import PICKUP_MONTH
from meterhouse.session import run_concurrently, unsorted_writes, with_settings
from meterhouse.sources import files
from meterhouse.sources.layouts import empty_dataframe, quoted, union_all
from meterhouse.sources.staging import StagingArea

BATCH_ID = "batch_id"

# Marker files. Parquet readers skip names that begin with an underscore.
_FINISHED = "_FINISHED"
_REPLACING = "_REPLACING"
_SCHEMA = "_SCHEMA"
_STREAMED = "_STREAMED"

# Force one task per file by preventing Spark from splitting or combining input files.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class MonthTable:
    """A Hive-partitioned table that any Parquet reader can open.

    :meth:`replace` adds a marker file to each fully written month, so later runs can distinguish
    finished partitions from partially written ones.

    With ``further_columns``, reads also return columns outside ``schema``. These may be added,
    dropped or change type over time, so each month records the schema it was written with.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition: tuple[str, str] = PICKUP_MONTH
    further_columns: bool = False

    def folder(self, month: Month) -> str:
        """Return the partition path for a month."""
        return f"{self.root}/{self._subfolder(*month)}"

    def months(self) -> set[Month]:
        """Return all stored months, including unfinished ones."""
        return self._months_with("") | set(self._staging.months())

    def finished_months(self) -> set[Month]:
        """Return the months whose latest replacement completed."""
        staged = {
            month
            for month, is_finished in self._staging.months().items()
            if is_finished
        }
        return (
            self._months_with(f"/{_FINISHED}") - self._months_with(f"/{_REPLACING}")
            | staged
        )

    def half_written_months(self) -> set[Month]:
        """Return the months left partially written by a batch job. Always empty for streaming tables."""
        return set() if self.is_streamed() else self.months() - self.finished_months()

    def batches(self) -> dict[Month, list[int]]:
        """Return the IDs of the micro-batch partitions in each month."""
        batch_ids_by_month = defaultdict(list)
        for year, month, batch_id in self._numbers_in(f"/{BATCH_ID}=*"):
            batch_ids_by_month[Month(year, month)].append(batch_id)
        return dict(batch_ids_by_month)

    def require_finished(self, months: Collection[Month]) -> None:
        """Raise :class:`MissingMonthsError` unless all of ``months`` are finished."""
        if missing := set(months) - self.finished_months():
            raise MissingMonthsError(
                f"{self.root} has no finished data for {describe(missing)}"
            )

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``months``. Other partitions are pruned."""
        staged = set(self._staging.months())
        stored = self._months_with("") - staged
        if months is not None:
            staged = staged & set(months)
            stored = stored & set(months)
        if not staged:
            return self._read_in_place(stored)
        staged_df = self._staging.read().filter(in_months(staged, self.partition))
        return union_all(
            [
                self._read_in_place(stored),
                staged_df if self.further_columns else staged_df.to(self.schema),
            ]
        )

    def read_finished(self, months: Collection[Month]) -> DataFrame:
        """Read ``months``, raising :class:`MissingMonthsError` unless all are finished."""
        self.require_finished(months)
        return self.read(months)

    def read_stored(self, months: Collection[Month] | None = None) -> DataFrame:
        """Like :meth:`read`, but raise :class:`MissingTablesError` if the table has never been written."""
        if not self.months():
            raise MissingTablesError(f"Nothing is stored in {self.root}")
        return self.read(months)

    def replace(self, rows: DataFrame, months: Collection[Month]) -> None:
        """Overwrite ``months`` with ``rows`` and mark them as finished."""
        self.overwrite(rows, months)
        self.mark_finished(months)

    def overwrite(self, rows: DataFrame, months: Collection[Month]) -> None:
        """Overwrite only the partitions for ``months`` in one job, without marking them as finished.

        An interruption can leave them empty, so use :meth:`rewrite` unless ``rows`` can be recomputed.
        """
        self.refuse_if_streamed()
        self.complete_rewrite()
        self._swap_in(rows, set(months))

    def rewrite(
        self, rows: DataFrame, months: Collection[Month], arranged: bool = False
    ) -> None:
        """Replace stored months with rows derived from them, without losing data if interrupted.

        The new version is written to a staging area and committed with a single marker file. Readers use
        the staged data until it is copied into place, by this writer or, after a failure, by the next one.
        Set ``arranged`` if ``rows`` already has one partition per output file, to skip the shuffle.
        """
        self.complete_rewrite()
        finished = self.finished_months()
        self._staging.hold(rows, {month: month in finished for month in months})
        self.complete_rewrite(arranged)

    def complete_rewrite(self, arranged: bool = False) -> None:
        """Copy data staged by :meth:`rewrite` into place. Call this before any read-modify-write."""
        if staged := self._staging.months():
            if arranged:
                with with_settings(self.spark, _TASK_PER_FILE_SETTINGS):
                    self._swap_in(self._staging.read(), set(staged))
            else:
                self._swap_in(self.in_few_files(self._staging.read()), set(staged))
            self.mark_finished(
                [month for month, is_finished in staged.items() if is_finished]
            )
            self._staging.clear()

    def in_few_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance by month to avoid one small file per task in every partition. Large months are still split."""
        return rows.hint("rebalance", *self.partition)

    def mark_finished(self, months: Collection[Month]) -> None:
        """Mark ``months`` as fully written."""
        self._mark(set(months), _FINISHED)

    def mark_outdated(self, months: Collection[Month]) -> None:
        """Mark the existing partitions for ``months`` as unfinished until they are replaced."""
        self._mark(self._months_with("") & set(months), _REPLACING)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their month partitions, leaving existing files unchanged."""
        self.refuse_if_streamed()
        self.complete_rewrite()
        with unsorted_writes(rows.sparkSession):
            rows.write.partitionBy(*self.partition).parquet(self.root, "append")

    def is_streamed(self) -> bool:
        """Return whether this table is reserved as a streaming sink."""
        return files.exists(self.spark, f"{self.root}/{_STREAMED}")

    def reserve_for_stream(self) -> None:
        """Reserve this table as a streaming sink, which blocks batch writes."""
        if self.months() and not self.is_streamed():
            raise MixedWritersError(
                f"{self.root} is fed by batch jobs; give the stream a table of its own"
            )
        files.write_text(self.spark, f"{self.root}/{_STREAMED}")

    def refuse_if_streamed(self) -> None:
        """Reject batch writes to a streaming sink, where their files would be invisible or unreadable."""
        if self.is_streamed():
            raise MixedWritersError(
                f"{self.root} is fed by a stream; batch jobs may only read it"
            )

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partitions, so that a replay overwrites it idempotently."""
        self.complete_rewrite()
        self._overwrite_partitions(
            rows.withColumn(BATCH_ID, F.lit(batch_id)), *self.partition, BATCH_ID
        )

    @property
    def _staging(self) -> StagingArea:
        return StagingArea(self.spark, f"{self.root}/_staging")

    def _swap_in(self, rows: DataFrame, months: set[Month]) -> None:
        """Overwrite ``months``. Spark replaces only partitions that receive rows, and only after all tasks succeed."""
        if not months:
            return
        rows = rows.filter(in_months(months, self.partition))
        if BATCH_ID in rows.columns and self.is_streamed():
            for month in months:
                month_df = rows.filter(in_months([month], self.partition)).drop(
                    *self.partition
                )
                writer = month_df.write.option("partitionOverwriteMode", "static")
                with unsorted_writes(rows.sparkSession):
                    writer.partitionBy(BATCH_ID).parquet(
                        self.folder(month), "overwrite"
                    )
            return
        self.mark_outdated(months)
        self._overwrite_partitions(rows, *self.partition)
        # Overwriting a partition also deletes its _REPLACING marker.
        overwritten = self._months_with("") - self._months_with(f"/{_REPLACING}")
        for month in months - overwritten:
            empty_dataframe(
                self.spark, rows.drop(*self.partition).schema
            ).write.parquet(self.folder(month), "overwrite")
        if self.further_columns:
            self._mark(months, _SCHEMA, rows.schema.toNullable().json())

    def _read_in_place(self, months: set[Month]) -> DataFrame:
        if not months:
            return empty_dataframe(self.spark, self.schema)
        if self.is_streamed():
            # Spark only uses the sink's metadata log, which excludes uncommitted files, when reading from the root.
            return self._scan(self.schema, self.root).filter(
                in_months(months, self.partition)
            )
        return union_all(
            self._scan(StructType.fromJson(json.loads(schema)), *folders)
            for schema, folders in self._folders_by_schema(months).items()
        )

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        df = (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _folders_by_schema(self, months: Collection[Month]) -> dict[str, list[str]]:
        """Group the partition paths for ``months`` by their JSON-serialized schema."""
        months_with_schema = (
            self._months_with(f"/{_FINISHED}") if self.further_columns else set()
        )
        groups = defaultdict(list)
        for month in sorted(months):
            folder = self.folder(month)
            schema = (
                files.read_text(self.spark, f"{folder}/{_SCHEMA}")
                if month in months_with_schema
                else self.schema.json()
            )
            groups[schema].append(folder)
        return groups

    def _overwrite_partitions(self, rows: DataFrame, *partition_columns: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        with unsorted_writes(rows.sparkSession):
            writer.partitionBy(*partition_columns).parquet(self.root, "overwrite")

    def _subfolder(self, year: int | str, month: int | str) -> str:
        return f"{self.partition[0]}={year}/{self.partition[1]}={month}"

    def _numbers_in(self, suffix: str) -> list[list[int]]:
        paths = files.find(self.spark, self.root, self._subfolder("*", "*") + suffix)
        return [
            [int(value) for value in re.findall(r"=(-?\d+)", path)] for path in paths
        ]

    def _months_with(self, suffix: str) -> set[Month]:
        return {
            Month(*partition_values) for partition_values in self._numbers_in(suffix)
        }

    def _mark(self, months: Collection[Month], marker: str, text: str = "") -> None:
        paths = (f"{self.folder(month)}/{marker}" for month in months)
        run_concurrently(
            self.spark,
            (partial(files.write_text, self.spark, path, text) for path in paths),
        )
