"""A small append-only table that records the outcomes of each run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.sources import files
from meterhouse.sources.layouts import empty_dataframe


@dataclass(frozen=True)
class Journal:
    """An append-only log. Each run writes its entries to a single file, so appends are atomic."""

    spark: SparkSession
    root: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the entries from all runs."""
        if not files.exists(self.spark, self.root):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root)

    def append(self, entries: Sequence[tuple]) -> None:
        """Append the entries from one run."""
        self.spark.createDataFrame(entries, self.schema).repartition(1).write.parquet(
            self.root, "append"
        )
