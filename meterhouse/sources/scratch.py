"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import SettingError
from meterhouse.session import is_local
from meterhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROWS_PER_TASK = 100_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Falls back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise SettingError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the checkpoint folder. It is deleted when the application exits."""
    return _temporary_folder(spark, purpose).path


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with the row count and metrics observed while writing it."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any]
    folder: files.TemporaryFolder | None = None

    @property
    def tasks(self) -> int:
        """The target number of tasks, based on the row count."""
        return self.size // _ROWS_PER_TASK + 1

    def right_sized(self) -> DataFrame:
        """Coalesce the DataFrame to a partition count suited to its row count.

        Shuffle overhead dominates chained transformations on a small aggregate. Coalescing avoids
        those shuffles for small data, while large data stays distributed across the cluster.
        """
        return self.rows.coalesce(self.tasks)

    def derive(self, rows: DataFrame) -> "Stored":
        """Wrap a filter or one-to-one transformation of this data, reusing its row count as an upper bound."""
        return Stored(rows, self.size, {}, self.folder)

    def release(self) -> None:
        """Delete the backing files. Call this only after all downstream steps have been materialized."""
        if self.folder is not None:
            self.folder.remove()


def materialize(rows: DataFrame, **metrics: Column) -> Stored:
    """Write ``rows`` to the checkpoint folder and return the materialized copy.

    This truncates the lineage, so the rows are not recomputed downstream and survive executor loss.
    The row count and the aggregates in ``metrics`` are observed during the write, without an extra pass.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = _temporary_folder(spark, "step")
    path = f"{folder.path}/rows"
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    try:
        rows.observe(
            observation, F.count("*").alias("stored_rows"), *metric_exprs
        ).write.parquet(path)
    except Exception:
        folder.remove()
        raise
    observed = observation.get
    return Stored(
        spark.read.schema(rows.schema).parquet(path),
        observed.pop("stored_rows"),
        observed,
        folder,
    )


@contextmanager
def stored_briefly(rows: DataFrame, **metrics: Column) -> Iterator[Stored]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits, as long-running jobs require."""
    materialized = materialize(rows, **metrics)
    try:
        yield materialized
    finally:
        materialized.release()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _temporary_folder(spark: SparkSession, purpose: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(
        spark, get_checkpoint_folder(spark), f"meterhouse-{purpose}"
    )


@cache
def _local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='meterhouse-')}"
