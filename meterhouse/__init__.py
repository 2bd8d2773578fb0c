"""A Spark warehouse for taxi trip records that arrive in monthly files."""

from meterhouse.months import Month
from meterhouse.plans.lake import Lake
from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources.database import Database
from meterhouse.streaming.tables import LiveTables

__all__ = ["Database", "Lake", "LiveTables", "Month", "Warehouse"]
