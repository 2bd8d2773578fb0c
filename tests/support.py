"""Helpers for building test data and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.schema import RAW
from meterhouse.session import with_settings
from meterhouse.statements import prepend_shared_ctes

TABLES = ("trips", "trip_reissues", "legacy_trips", "source_files", "zones")
NAN, INF = math.nan, math.inf


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(
    pickup: str | datetime | None = "2024-01-07 10:00:00",
    seconds: float | None = 1_800,
    **changes,
) -> dict:
    """Build a synthetic trip record. The default values pass all cleaning rules."""
    pickup_time = at(pickup)
    reference_time = pickup_time or at("2024-01-07 10:00:00")
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": (
            None if seconds is None else reference_time + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 10.0,
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 25.0,
        "tip_amount": 5.0,
        "total_amount": 30.0,
        "surcharge_amount": 0.0,
        "tolls_amount": 0.0,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "meter_note": None,
        "src_year": reference_time.year,
        "src_month": reference_time.month,
        **changes,
    }


def create_arrow_table(rows: Iterable[dict], schema: StructType = RAW) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as ``a long, b double``."""
    schema = StructType.fromDDL(schema_ddl)
    return create_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def write_file(path: Path, rows: Iterable[dict], schema: StructType = RAW) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def get_parquet_mtimes(root: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``root`` to its modification time, to check which files a job left unchanged."""
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


@contextmanager
def stopped_at(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    before_interrupt: Callable = lambda: None,
) -> Iterator[None]:
    """Patch the named function to raise ``InterruptedError`` and assert that the ``with`` block raises it."""

    def interrupt(*_):
        before_interrupt()
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, name, interrupt)
        yield


def make_alternating_month_trips() -> list[dict]:
    """Build trips that alternate between January and February."""
    return [
        trip(f"2024-0{month}-1{day} 08:00:00") for day in range(5) for month in (1, 2)
    ]


@contextmanager
def written_as_they_come(spark: SparkSession, *table_roots: str) -> Iterator[None]:
    """Assert that :func:`make_alternating_month_trips` rows are written without a sort, under Spark's defaults.

    Each row is written to its own file, so a sort would write all of January's files before February's.
    """
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with with_settings(
        spark, {max_writers_key: "0", "spark.sql.files.maxRecordsPerFile": "1"}
    ):
        yield
        assert spark.conf.get(max_writers_key) == "0"
    for root in table_roots:
        mtimes = get_parquet_mtimes(root).items()
        january, february = (
            [mtime for path, mtime in mtimes if path.parent.name.endswith(f"={n}")]
            for n in (1, 2)
        )
        assert min(february) < max(january)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a task reads one."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        read_counter.add(1)
        return True

    return df.where(count_read.asNondeterministic()()), read_counter


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def kept_trips(data_dir: str) -> pd.DataFrame:
    """Return the cleaned trips from a data directory's initial deliveries, computed without Spark."""
    return run_sql(
        data_dir, prepend_shared_ctes("SELECT * FROM kept_trips")
    ).to_pandas()


def _sort_key(row: tuple) -> tuple:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return tuple(map(value_key, row))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first and NaN last."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. NaN equals NaN, and doubles use a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert (
            left == right
            or len(left) == len(right)
            and all(map(_values_equal, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, expected)
