"""Queries that apply the source readers to a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.schema import RAW
from meterhouse.sources.deliveries import table_path
from meterhouse.sources.layouts import conform, union_all

_TABLE_BY_LAYOUT = {"current": "trips", "legacy": "legacy_trips"}


def read_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full trip history across the legacy and current file schemas.

    Returns every raw record conformed to the current schema, tagged with its source ``layout``.
    """
    return union_all(
        conform(spark.read.parquet(table_path(data_dir, table))).select(
            *RAW.names, F.lit(layout).alias("layout")
        )
        for layout, table in _TABLE_BY_LAYOUT.items()
    )
