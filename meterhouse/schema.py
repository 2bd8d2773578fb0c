"""Column names and types of every layer."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, WALL_CLOCK = DateType(), TimestampNTZType()

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("PULocationID", "DOLocationID")
SOURCE_MONTH = ("src_year", "src_month")
PICKUP_MONTH = ("pickup_year", "pickup_month")

# Natural key of a ride, stable across amount corrections and refunds.
RIDE_KEY = ("VendorID", PICKUP, DROPOFF, *ROUTE)

# Source files missing any of these columns are rejected.
REQUIRED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "payment_type",
)


def layout(*fields: StructField, **extra_columns: DataType) -> StructType:
    """Build a schema from existing fields, followed by extra columns given by name and type."""
    return StructType(
        [
            *fields,
            *(
                StructField(name, data_type)
                for name, data_type in extra_columns.items()
            ),
        ]
    )


# Records have no primary key. Rows that match on all core columns are duplicates.
CORE = layout(
    VendorID=INT,
    tpep_pickup_datetime=WALL_CLOCK,
    tpep_dropoff_datetime=WALL_CLOCK,
    passenger_count=INT,
    trip_distance=DOUBLE,
    PULocationID=LONG,
    DOLocationID=LONG,
    payment_type=INT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
)
CORE_COLUMNS = tuple(CORE.names)

# Layer schemas, from raw source data to curated trips with derived features.
RAW = layout(
    *CORE,
    surcharge_amount=DOUBLE,
    tolls_amount=DOUBLE,
    rate_code=INT,
    store_and_fwd_flag=TEXT,
    meter_note=TEXT,
    src_year=INT,
    src_month=INT,
)
REISSUED = layout(*RAW, revision=INT)
QUARANTINED = layout(*RAW, reasons=TEXT)
PROCESSED = layout(*RAW, trip_duration_minutes=DOUBLE)
CURATED = layout(
    *PROCESSED,
    pickup_year=INT,
    pickup_month=INT,
    pickup_hour=INT,
    pickup_weekday=INT,
    revenue_per_mile=DOUBLE,
    avg_speed_mph=DOUBLE,
)

# The star schema.
DIM_DATE = layout(
    pickup_datetime=WALL_CLOCK, pickup_month=INT, pickup_hour=INT, pickup_weekday=INT
)
DIM_PAYMENT = layout(payment_type=INT)
DIM_VENDOR = layout(vendor_id=INT, vendor_name=TEXT)
DIM_LOCATION = layout(pickup_location_id=LONG, dropoff_location_id=LONG)
FACT_TRIP = layout(
    VendorID=INT,
    payment_type=INT,
    PULocationID=LONG,
    DOLocationID=LONG,
    pickup_month=INT,
    pickup_hour=INT,
    pickup_weekday=INT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    trip_duration_minutes=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    pickup_year=INT,
)

# Merge targets for corrections.
DISTINCT_TRIPS = layout(*CORE, first_revision=INT)
LATE_TRIPS = layout(*CORE, months_late=INT)
CURRENT_RIDES = layout(
    *(CORE[name] for name in (*RIDE_KEY, "fare_amount", "tip_amount", "total_amount")),
    revision=INT,
)
DAILY_SUMMARY = layout(
    pickup_date=DATE, PULocationID=LONG, trip_count=LONG, revenue=DOUBLE
)

# Aggregates maintained by streaming queries.
MONTH_STATUS = layout(
    src_year=INT,
    src_month=INT,
    n_rows=LONG,
    n_null_pickup=LONG,
    n_negative_fare=LONG,
    first_pickup=WALL_CLOCK,
    status=TEXT,
)
DAILY_TOTALS = layout(pickup_date=DATE, revision=INT, trip_count=LONG, revenue=DOUBLE)
BUSY_SPELLS = layout(
    PULocationID=LONG, first_pickup=WALL_CLOCK, last_pickup=WALL_CLOCK, trip_count=LONG
)
DEMAND_UPDATES = layout(
    period_start=WALL_CLOCK,
    district=TEXT,
    trip_count=LONG,
    revenue=DOUBLE,
    batch_id=LONG,
)

# File metadata and reference data that accompany the trips.
FILE_REGISTER = layout(
    file_path=TEXT,
    src_year=INT,
    src_month=INT,
    revision=INT,
    received_at=WALL_CLOCK,
    column_names=ArrayType(TEXT),
)
FILE_OUTCOMES = layout(
    file_path=TEXT, src_year=INT, src_month=INT, revision=INT, outcome=TEXT
)
ZONES = layout(location_id=LONG, zone_name=TEXT, district=TEXT)
