"""Test that jobs load source files with their own schemas and in file register order."""

import pytest

from meterhouse.errors import SchemaMappingError
from meterhouse.operators import star
from meterhouse.plans import queries, register, stages
from meterhouse.schema import CORE, DOUBLE, FILE_REGISTER, RAW, REISSUED, layout
from meterhouse.sources.journal import Journal
from tests.support import (
    assert_rows_equal,
    at,
    with_read_counter,
    get_parquet_mtimes,
    create_dataframe,
    stopped_at,
    trip,
    write_file,
)


@pytest.mark.parametrize("missing", ["total_amount", "src_month"])
def test_file_missing_required_column_is_rejected(spark, tmp_path, missing):
    write_file(
        tmp_path / "trips.parquet",
        [trip()],
        layout(*(field for field in RAW if field.name != missing)),
    )
    with pytest.raises(SchemaMappingError, match=missing):
        queries.load_validated_months(spark, str(tmp_path))


@pytest.mark.parametrize("query", [queries.clean_months, queries.transform_months])
def test_extra_column_is_preserved(spark, tmp_path, query):
    write_file(
        tmp_path / "trips.parquet",
        [trip(airport_fee=1.75)],
        layout(*RAW, airport_fee=DOUBLE),
    )
    assert_rows_equal(query(spark, str(tmp_path)).select("airport_fee"), [(1.75,)])


@pytest.mark.parametrize(
    "stop",
    [(stages, "transform"), (Journal, "append")],
    ids=["midway", "at the very end"],
)
def test_register_loads_incrementally_and_resumes_after_interruption(
    spark, lake, tmp_path, monkeypatch, stop
):
    revisions = {
        "first": 0,
        "third": 2,
        "fourth": 3,
        "second": 1,
        "refunds": 4,
        "unreadable": 5,
        "hollow": 6,
    }
    files = [
        dict(
            zip(
                FILE_REGISTER.names,
                (name, 2024, 1, revision, at(f"2024-02-0{day}"), CORE.names),
            )
        )
        for day, (name, revision) in enumerate(revisions.items(), 1)
    ]
    files[5]["column_names"] = None
    records = [
        trip(VendorID=n, revision=n, fare_amount=-9.0 if n == 4 else 9.0)
        for n in range(6)
    ]
    trips_df = create_dataframe(spark, records, REISSUED)

    def run_load(registered_files):
        return register.load_new_files(
            create_dataframe(spark, registered_files, FILE_REGISTER), trips_df, lake
        )

    assert run_load(files[:1]) == {"first": "loaded"}
    with stopped_at(monkeypatch, *stop):
        run_load(files)
    assert list(run_load(files).values()) == [
        "loaded",
        "loaded",
        "outdated",
        "negative_fare",
        "schema",
        "empty",
    ]
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert run_load(files) == {} and get_parquet_mtimes(tmp_path) == mtimes_before

    for layer in (lake.raw, lake.processed, lake.curated, lake.warehouse.fact):
        assert_rows_equal(layer.read().select("VendorID"), [(3,)])
    assert_rows_equal(
        lake.warehouse.dimension(star.VENDOR).select("vendor_id"), [(0,), (2,), (3,)]
    )
    assert_rows_equal(
        register.build_file_report(lake).filter("in_force OR fact_rows > 0"),
        [("fourth", "loaded", True, 1, 30.0)],
    )


@pytest.mark.parametrize(
    "newest_fare", [9.0, 0.0], ids=["newest is kept", "newest is dropped"]
)
def test_superseded_and_latest_files_add_dimension_keys_in_one_merge(
    spark, lake, newest_fare
):
    files = [
        dict(
            zip(
                FILE_REGISTER.names, (f"v{n}", 2024, 1, n, at("2024-02-01"), CORE.names)
            )
        )
        for n in (0, 1)
    ]
    records = [
        *[trip("2024-01-05", VendorID=None, PULocationID=None, revision=0)] * 2,
        trip("2024-01-06", seconds=None, VendorID=7, revision=0),
        trip("2024-01-07", fare_amount=newest_fare, revision=1),
    ]
    trips_df, read_counter = with_read_counter(
        create_dataframe(spark, records, REISSUED)
    )
    register.load_new_files(
        create_dataframe(spark, files, FILE_REGISTER), trips_df, lake
    )

    # One scan each for validation, the raw layer, the code keys and the date keys.
    assert read_counter.value == 4 * len(records)
    warehouse = lake.warehouse
    n_keys = 2 if newest_fare else 1
    assert len(get_parquet_mtimes(f"{warehouse.root}/dim_vendor")) == 1
    assert_rows_equal(
        warehouse.dimension(star.VENDOR).select("vendor_id"), [(None,), (1,)][:n_keys]
    )
    assert_rows_equal(warehouse.dimension(star.LOCATION), [(None, 2), (1, 2)][:n_keys])
    assert_rows_equal(
        warehouse.dimension(star.DATE).selectExpr("day(pickup_datetime)"),
        [(5,), (7,)][:n_keys],
    )
    assert warehouse.fact.read().count() == n_keys - 1
