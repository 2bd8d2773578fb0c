"""Output table and checkpoint locations for the streaming jobs."""

from pyspark.sql import SparkSession

from meterhouse import schema
from meterhouse.months import Month
from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources.compaction import TARGET_FILE_BYTES, compact, compact_batches
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.snapshots import SnapshotTable
from meterhouse.streaming import summaries


class LiveTables:
    """The output tables of all streaming jobs, under one root folder.

    The curated layer and the warehouse use the same paths as a :class:`~meterhouse.plans.lake.Lake`
    with the same root, so reports, SQL and publishing also work on streamed trips.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.curated = MonthTable(spark, f"{root}/curated", schema.CURATED)
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.unique_trips = MonthTable(spark, f"{root}/unique_trips", schema.CORE)
        self.demand_updates = MonthTable(
            spark, f"{root}/demand_updates", schema.DEMAND_UPDATES
        )
        self.month_status = SnapshotTable(
            spark, f"{root}/month_status", schema.MONTH_STATUS
        )
        self.daily_totals = SnapshotTable(
            spark, f"{root}/daily_totals", schema.DAILY_TOTALS
        )
        self.busy_spells = MonthTable(spark, f"{root}/busy_spells", schema.BUSY_SPELLS)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. The checkpoint must be kept together with its output table."""
        return f"{self.root}/checkpoints/{stream_name}"

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> dict[str, list[Month]]:
        """Compact micro-batch output and return the compacted months by table. The streams must be stopped."""
        return {
            self.unique_trips.root: compact(self.unique_trips, target_bytes),
            self.warehouse.fact.root: compact_batches(self.warehouse.fact),
            self.demand_updates.root: compact_batches(
                self.demand_updates, summaries.fold_demand
            ),
            self.busy_spells.root: compact_batches(
                self.busy_spells, summaries.fold_pieces
            ),
        }
