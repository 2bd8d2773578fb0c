"""A small dataset of edge-case records. All values, including the malformed text, are synthetic.

Low-cardinality zones, distances and fares produce ties, duplicates and skewed routes. Pickup times
cluster around daylight saving transitions and calendar boundaries.
"""

import random
from datetime import timedelta
from pathlib import Path

from meterhouse import schema
from meterhouse.schema import DOUBLE, DROPOFF, LONG, PICKUP
from tests.support import INF, NAN, at, trip, write_file

LEGACY_SCHEMA = schema.layout(
    *(
        schema.RAW[name]
        for name in (
            DROPOFF,
            PICKUP,
            *schema.ROUTE,
            *schema.SOURCE_MONTH,
            "store_and_fwd_flag",
        )
    ),
    **dict.fromkeys(["VendorID", "payment_type"], LONG),
    **dict.fromkeys(["passenger_count", "rate_code", "trip_distance"], DOUBLE),
    **dict.fromkeys(
        ["fare_amount", "tip_amount", "Tolls_amount", "total_amount"], DOUBLE
    ),
)

_EDGE_CASE_TIMESTAMPS = (
    "2024-01-15 12:00:00",
    "2024-02-01 00:00:00",
    "2024-03-01 00:00:00",
    "2024-03-10 02:00:00",
    "2024-03-10 03:00:00",
    "2024-11-03 01:30:00",
    "2025-01-01 00:00:00",
    "2025-02-01 00:00:00",
    "2025-02-14 18:00:00",
)
_EDGE_CASE_VALUES = {
    "VendorID": (None, 0, -3, 7),
    PICKUP: (None,),
    DROPOFF: (None, at("2023-06-01 00:00:00"), at("2025-03-20 00:00:00")),
    "passenger_count": (None, 0, 2**31 - 1),
    "trip_distance": (None, NAN, INF, 0.0, -0.0, -1.0, 1e-9, 90_000.0),
    "PULocationID": (None, 0, -1, 2**40),
    "DOLocationID": (None, 0, 999),
    "payment_type": (None, 0),
    "fare_amount": (None, 0.0, -8.0, -INF, 2.01, 70_000.0),
    "tip_amount": (None, NAN, INF, -1.0),
    "total_amount": (None, -4.0, 0.0),
    "surcharge_amount": (None, NAN, 2.5),
    "tolls_amount": (None, 5.85),
    "rate_code": (None, 2, 99),
    "store_and_fwd_flag": (None, "", " y"),
    "meter_note": ("", "tab\tand\nbreak", "é é 🚕", "long " * 4_000),
}


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    records = []
    for _ in range(count):
        offset = rng.choice(
            [
                0,
                60,
                300,
                -300,
                1_800,
                rng.randint(-400, 400),
                rng.randint(-200_000, 200_000),
            ]
        )
        pickup = at(rng.choice(_EDGE_CASE_TIMESTAMPS)) + timedelta(
            seconds=offset, microseconds=rng.choice([0, 0, 0, 1, 900_000])
        )
        fare = rng.choice([8.0, 8.0, 12.5, round(rng.uniform(3, 60), 2)])
        tip = rng.choice([0.0, 2.0])
        record = trip(
            pickup,
            rng.choice(
                [
                    0,
                    0.05,
                    0.2,
                    300,
                    600,
                    600,
                    660,
                    rng.randint(500, 700),
                    rng.randint(1, 9_000),
                ]
            ),
            VendorID=rng.choice([1, 2, 2]),
            PULocationID=rng.choice([1, 1, 1, rng.randint(1, 9)]),
            DOLocationID=rng.choice([2, 2, 1, rng.randint(1, 9)]),
            payment_type=rng.choice([1, 1, 2]),
            trip_distance=rng.choice([2.0, 2.0, 3.5, round(rng.uniform(0.1, 20), 2)]),
            fare_amount=fare,
            tip_amount=tip,
            total_amount=fare + tip,
        )
        record.update(
            (name, rng.choice(values))
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.02
        )
        records.append(record)
        shifted_trip = trip(pickup + timedelta(days=rng.choice([0, 0, 31, 62, -31])))
        source_month = {name: shifted_trip[name] for name in schema.SOURCE_MONTH}
        if rng.random() < 0.1:
            records.append(record | source_month)
        elif rng.random() < 0.04:
            records.append(
                record | source_month | {"fare_amount": -fare, "payment_type": 4}
            )
        elif rng.random() < 0.05:
            record.update(source_month)
    return records


def make_first_deliveries() -> list[dict]:
    return [
        *_generate_records(random.Random(1), 2_000),
        *[trip("2024-05-05 08:00:00")] * 1_000,
        trip("2024-05-06 23:00:00", 3_600),
        trip("2024-06-03 09:00:00", fare_amount=NAN, total_amount=NAN),
        trip("2024-06-03 09:00:00", fare_amount=NAN, total_amount=NAN),
        trip("2024-07-02 09:00:00", fare_amount=INF, total_amount=INF),
        trip("2024-08-07 09:00:00", total_amount=None),
        trip(None, src_year=2024, src_month=9),
        trip("1969-12-31 23:59:30.5", 45),
    ]


def reissues() -> list[dict]:
    rng, rows = random.Random(2), []
    for revision in (1, 3):
        for record in make_first_deliveries() + _generate_records(rng, 100):
            if record["src_month"] in (2, 3) and rng.random() < 0.9:
                corrections = (
                    {"total_amount": rng.choice([None, 1.0, 99.0])}
                    if rng.random() < 0.1
                    else {}
                )
                rows.append(record | corrections | {"revision": revision})
    return [
        *rows,
        trip("2024-05-05 08:00:00", total_amount=NAN, revision=1),
        trip("2024-05-05 08:00:00", total_amount=50.0, revision=1),
        trip("2024-04-05 08:00:00", src_month=5, revision=2),
        trip(
            "2025-06-05 08:00:00",
            VendorID=11,
            payment_type=12,
            PULocationID=None,
            revision=2,
        ),
    ]


def legacy_deliveries() -> list[dict]:
    passenger_counts = (None, 2.0, 1.5, NAN, INF, 3e9, -0.0, 2.0**31 - 1)
    rows = [
        trip(f"2023-10-{day + 1:02d} 07:00:00", passenger_count=count)
        for day, count in enumerate(passenger_counts)
    ]
    rows += [
        trip("2023-09-09 07:00:00", VendorID=2**40, payment_type=-(2**31) - 1),
        trip("2024-09-09 07:00:00"),
    ]
    return [row | {"Tolls_amount": 5.85} for row in rows]


def file_register() -> list[dict]:
    standard_columns = schema.RAW.names[:-2]
    deliveries = [
        (2023, 10, 0, LEGACY_SCHEMA.names),
        (2024, 1, 0, standard_columns),
        (
            2024,
            1,
            0,
            standard_columns[::-1] + [None, "Zone", "é", "é", "🚕", "￮", "Zone"],
        ),
        (2024, 2, 0, [name.lower() for name in standard_columns]),
        (2024, 2, 1, None),
        (2024, 2, 2, standard_columns),
        (2024, 2, 3, []),
        *((2024, month, 0, standard_columns) for month in range(3, 13)),
        (2025, 1, 0, standard_columns),
    ]
    return [
        dict(
            zip(
                schema.FILE_REGISTER.names,
                (f"file-{index}", year, month, revision, at("2025-07-01"), columns),
            )
        )
        for index, (year, month, revision, columns) in enumerate(deliveries)
    ]


def zones() -> list[dict]:
    districts = ("North", "North", "north", "North ", "Dré", "Dré", None)
    return [
        {"location_id": location_id, "district": district}
        for location_id, district in enumerate(districts, start=1)
    ]


def write_data_folder(folder: Path, empty: bool = False) -> str:
    """Write all five source tables, with ``trips`` as a folder of several part files."""
    trips = [] if empty else make_first_deliveries()
    for part in range(3):
        write_file(folder / "trips.parquet" / f"part-{part}.parquet", trips[part::3])
    other_tables = {
        "trip_reissues": (reissues, schema.REISSUED),
        "legacy_trips": (legacy_deliveries, LEGACY_SCHEMA),
        "source_files": (file_register, schema.FILE_REGISTER),
        "zones": (zones, schema.ZONES),
    }
    for name, (make_rows, table_schema) in other_tables.items():
        write_file(
            folder / f"{name}.parquet", [] if empty else make_rows(), table_schema
        )
    return str(folder)
