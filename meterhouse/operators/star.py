"""The star schema: one fact table and four dimensions, all derived from curated trips."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse import schema
from meterhouse.operators.features import date_parts

FACT_TABLE = "fact_trip"

# Meter provider names by vendor code, and the fallback for unmapped codes.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}
UNKNOWN_VENDOR = "Unknown"


@dataclass(frozen=True)
class Dimension:
    """A dimension table built from the distinct values of trip columns. Null is a valid key value.

    ``keys`` maps each key column to its source trip column, and ``attributes`` derives
    the descriptive columns from the key.
    """

    name: str
    schema: StructType
    keys: Mapping[str, str]
    attributes: Callable[[], dict[str, Column]] = dict

    def keys_in(self, trips: DataFrame) -> DataFrame:
        """Select each trip's key columns, aliased to the dimension's column names."""
        return trips.select(
            *(F.col(source).alias(key) for key, source in self.keys.items())
        )

    def describe(self, keys: DataFrame) -> DataFrame:
        """Add the attribute columns to ``keys`` to produce dimension rows."""
        return keys.withColumns(self.attributes()).select(*self.schema.names)

    def build(self, trips: DataFrame) -> DataFrame:
        """Build one row per distinct key. Only keys are shuffled; the attributes are derived afterwards."""
        return self.describe(self.keys_in(trips).distinct())


def vendor_name(code_column: str) -> Column:
    """Map a vendor code column to the vendor name."""
    cases = (
        F.when(F.col(code_column) == code, name) for code, name in VENDOR_NAMES.items()
    )
    return F.coalesce(*cases, F.lit(UNKNOWN_VENDOR))


DATE = Dimension(
    "dim_date",
    schema.DIM_DATE,
    {"pickup_datetime": schema.PICKUP},
    lambda: date_parts("pickup_datetime"),
)
PAYMENT = Dimension("dim_payment", schema.DIM_PAYMENT, {"payment_type": "payment_type"})
VENDOR = Dimension(
    "dim_vendor",
    schema.DIM_VENDOR,
    {"vendor_id": "VendorID"},
    lambda: {"vendor_name": vendor_name("vendor_id")},
)
LOCATION = Dimension(
    "dim_location",
    schema.DIM_LOCATION,
    {"pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID"},
)

# Dimensions referenced by the fact table's foreign keys. They hold codes and stay small, unlike dim_date.
CODE_DIMENSIONS = (PAYMENT, VENDOR, LOCATION)
CODE_KEYS = {
    key: source
    for dimension in CODE_DIMENSIONS
    for key, source in dimension.keys.items()
}
DIMENSIONS = (DATE, *CODE_DIMENSIONS)


def fact_trip(curated: DataFrame) -> DataFrame:
    """Select each trip's codes and measures. Identical rows are separate trips and are not deduplicated."""
    return curated.select(*schema.FACT_TRIP.names)


def aggregate_by_dimension_keys(
    trips: DataFrame,
    *aggregates: Column,
    dimensions: tuple[Dimension, ...] = DIMENSIONS
) -> DataFrame:
    """Aggregate trips by the keys of several dimensions in one pass.

    The ``dimension`` column identifies each row's dimension; the other dimensions' key columns are null.
    """
    key_to_source = {
        key: source
        for dimension in dimensions
        for key, source in dimension.keys.items()
    }
    grouping_sets = [list(dimension.keys) for dimension in dimensions]
    name_cases = (
        F.when(F.grouping(keys[0]) == 0, dimension.name)
        for dimension, keys in zip(dimensions, grouping_sets)
    )
    renamed = trips.withColumnsRenamed(
        {source: key for key, source in key_to_source.items()}
    )
    result = renamed.groupingSets(grouping_sets, *key_to_source).agg(
        *aggregates, F.coalesce(*name_cases).alias("dimension")
    )
    return result.select("dimension", *result.columns[:-1])


def count_key_usage(fact: DataFrame) -> DataFrame:
    """Count the ``fact_rows`` for each payment, vendor and location key in the fact table."""
    return aggregate_by_dimension_keys(
        fact, F.count("*").alias("fact_rows"), dimensions=CODE_DIMENSIONS
    )
