"""Staging for rewritten months, stored next to their table while the partitions are replaced."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.months import Month
from meterhouse.sources import files


@dataclass(frozen=True)
class StagingArea:
    """Staged rows, treated as committed from when the manifest lists their months until it is cleared."""

    spark: SparkSession
    root: str

    def months(self) -> dict[Month, bool]:
        """Return the staged months and whether each is finished. A truncated manifest is treated as empty."""
        manifest = (
            files.read_text(self.spark, self._manifest)
            if files.exists(self.spark, self._manifest)
            else ""
        )
        try:
            return {
                Month(year, month): is_finished
                for year, month, is_finished in json.loads(manifest)
            }
        except json.JSONDecodeError:
            return {}

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.spark.read.parquet(self._rows)

    def hold(self, df: DataFrame, months: Mapping[Month, bool]) -> None:
        """Stage the rows, then commit them by writing the manifest."""
        df.write.parquet(self._rows, "overwrite")
        files.write_text(
            self.spark,
            self._manifest,
            json.dumps(
                [[*month, is_finished] for month, is_finished in months.items()]
            ),
        )

    def clear(self) -> None:
        """Clear the manifest first, then the staged rows."""
        files.write_text(self.spark, self._manifest)
        self.spark.range(0).write.parquet(self._rows, "overwrite")

    @property
    def _manifest(self) -> str:
        return f"{self.root}/_MONTHS"

    @property
    def _rows(self) -> str:
        return f"{self.root}/rows"
