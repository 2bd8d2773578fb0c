"""Small summary tables that a stream overwrites after every micro-batch."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.sources import files
from meterhouse.sources.layouts import empty_dataframe

_NUM_SNAPSHOTS = 3
_MARKER_PREFIX = "_AFTER_BATCH_"


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as full snapshots in a rotating set of folders.

    A marker file records the batch ID of each committed snapshot. Readers never see a partial write,
    and a batch replayed after a restart can still read the snapshot it started from.
    """

    spark: SparkSession
    root: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for a batch. Can be passed directly to ``foreachBatch``."""
        folder = f"{self.root}/copy-{batch_id % _NUM_SNAPSHOTS}"
        df.select(*self.schema.names).write.parquet(folder, "overwrite")
        files.write_text(self.spark, f"{folder}/{_MARKER_PREFIX}{batch_id}")

    def read(self, before_batch: float = math.inf) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to batch IDs below ``before_batch``."""
        markers = (
            path.split(f"/{_MARKER_PREFIX}")
            for path in files.find(self.spark, self.root, f"copy-*/{_MARKER_PREFIX}*")
        )
        snapshots = {
            int(batch_id): folder
            for folder, batch_id in markers
            if int(batch_id) < before_batch
        }
        if not snapshots:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.root}/{snapshots[max(snapshots)]}"
        )
