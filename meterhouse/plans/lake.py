"""Table layout of the data lake used by the batch jobs."""

from functools import partial

from pyspark.sql import SparkSession

from meterhouse import schema
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schema import PICKUP_MONTH, SOURCE_MONTH
from meterhouse.sources.journal import Journal
from meterhouse.sources.month_table import MonthTable


class Lake:
    """All tables under one root directory. Each table's directory is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        create_layer = partial(MonthTable, spark, further_columns=True)
        self.raw = create_layer(f"{root}/raw", schema.RAW, SOURCE_MONTH)
        self.processed = create_layer(
            f"{root}/processed", schema.PROCESSED, SOURCE_MONTH
        )
        self.quarantine = create_layer(
            f"{root}/quarantine", schema.QUARANTINED, SOURCE_MONTH
        )
        self.curated = create_layer(f"{root}/curated", schema.CURATED, PICKUP_MONTH)
        self.warehouse = Warehouse(spark, f"{root}/warehouse")

        self.distinct_trips = MonthTable(
            spark, f"{root}/distinct_trips", schema.DISTINCT_TRIPS
        )
        self.current_rides = MonthTable(
            spark, f"{root}/current_rides", schema.CURRENT_RIDES
        )
        self.late_trips = MonthTable(spark, f"{root}/late_trips", schema.LATE_TRIPS)
        self.daily_summary = MonthTable(
            spark, f"{root}/daily_summary", schema.DAILY_SUMMARY
        )
        self.file_outcomes = Journal(
            spark, f"{root}/file_outcomes", schema.FILE_OUTCOMES
        )

    def appended_tables(self) -> list[MonthTable]:
        """Return the tables that gain files on every run and therefore need periodic compaction."""
        return [self.warehouse.dates, self.distinct_trips, self.late_trips]
