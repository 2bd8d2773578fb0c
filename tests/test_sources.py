"""Test schema drift handling, archive reads and month-partitioned storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterhouse import Month
from meterhouse.errors import SchemaMappingError, MissingMonthsError, SettingError
from meterhouse.months import in_months, parse_months
from meterhouse.schema import CORE, DOUBLE, LONG, RAW, SOURCE_MONTH, TEXT, layout
from meterhouse.sources import scratch
from meterhouse.sources.archive import read_archive
from meterhouse.sources.deliveries import read_delivery
from meterhouse.sources.layouts import conform
from meterhouse.sources.snapshots import SnapshotTable
from tests.awkward import LEGACY_SCHEMA
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_parquet_mtimes,
    create_dataframe,
    table,
    trip,
    write_file,
)

JANUARY = Month(2024, 1)
FEBRUARY = Month(2024, 2)
MARCH = Month(2024, 3)


def test_parse_months_accepts_padded_duplicate_and_unsorted_values():
    assert parse_months("2024", ["02", 1, "01"]) == [JANUARY, FEBRUARY]
    with pytest.raises(ValueError, match="13"):
        parse_months(2024, [13])


def test_in_months_matches_on_both_year_and_month(spark):
    df = table(
        spark,
        [(2024, 1), (2024, 2), (2025, 1), (2025, 2)],
        "src_year int, src_month int",
    )
    assert_rows_equal(
        df.filter(in_months([JANUARY, Month(2025, 2)])), [(2024, 1), (2025, 2)]
    )
    assert_rows_equal(df.filter(in_months([])), [])


def test_conform_returns_null_for_lossy_numeric_casts(spark):
    expected_casts = {
        2.0: 2,
        1.5: None,
        NAN: None,
        INF: None,
        2.0**31: None,
        -(2.0**31): -(2**31),
    }
    legacy_df = create_dataframe(
        spark,
        [
            trip(passenger_count=count, PULocationID=key)
            for key, count in enumerate(expected_casts)
        ],
        LEGACY_SCHEMA,
    )
    assert_rows_equal(
        conform(legacy_df).select("PULocationID", "passenger_count"),
        list(enumerate(expected_casts.values())),
    )


def test_conform_matches_case_insensitively_and_keeps_unknown_columns(spark):
    legacy_df = create_dataframe(
        spark, [trip(Tolls_amount=5.85)], LEGACY_SCHEMA
    ).withColumn("fee.airport", F.lit(1.75))
    conformed_df = conform(legacy_df)
    assert conformed_df.columns == [*RAW.names, "fee.airport"]
    assert_rows_equal(
        conformed_df.select("tolls_amount", "surcharge_amount"), [(5.85, None)]
    )


def test_conform_raises_on_missing_required_columns(spark):
    with pytest.raises(SchemaMappingError, match="fare_amount, payment_type"):
        conform(create_dataframe(spark, [trip()]).drop("payment_type", "fare_amount"))


def test_read_archive_infers_months_from_paths(spark, tmp_path):
    root = tmp_path / "1999" / "07"
    write_file(
        root / "2023" / "12" / "old.parquet", [trip(passenger_count=3.0)], LEGACY_SCHEMA
    )
    write_file(root / "2024" / "02" / "a.parquet", [trip()], CORE)
    write_file(
        root / "2024" / "02" / "late" / "b.parquet", [trip(passenger_count=2)], CORE
    )
    write_file(root / "notes" / "02" / "c.parquet", [trip()], CORE)
    (root / "2024" / "03").mkdir()
    (root / "2024" / "03" / "interrupted.parquet").touch()

    def read_months(months=None):
        return read_archive(spark, str(root), months).select(
            *SOURCE_MONTH, "passenger_count"
        )

    assert_rows_equal(read_months(), [(2023, 12, 3), (2024, 2, 1), (2024, 2, 2)])
    assert_rows_equal(read_months([Month(2023, 12), MARCH]), [(2023, 12, 3)])
    assert len(read_months().filter(in_months([FEBRUARY])).inputFiles()) == 2


def test_file_without_month_columns_requires_single_month(spark, tmp_path):
    path = write_file(tmp_path / "file.parquet", [trip()], CORE)
    assert_rows_equal(
        read_delivery(spark, path, [MARCH]).select(*SOURCE_MONTH), [MARCH]
    )
    with pytest.raises(SchemaMappingError):
        read_delivery(spark, path, [JANUARY, MARCH])


@pytest.fixture
def raw(spark, lake):
    lake.raw.replace(
        create_dataframe(spark, [trip(), trip(src_month=2)]), [JANUARY, FEBRUARY]
    )
    return lake.raw


def test_replace_overwrites_only_requested_partitions(spark, raw):
    january_mtimes = get_parquet_mtimes(raw.folder(JANUARY))
    raw.replace(
        create_dataframe(spark, [trip(VendorID=7), trip(VendorID=7, src_month=2)]),
        [FEBRUARY],
    )
    assert_rows_equal(raw.read().select("src_month", "VendorID"), [(1, 1), (2, 7)])
    assert get_parquet_mtimes(raw.folder(JANUARY)) == january_mtimes


def test_replace_with_empty_input_clears_partitions_and_marks_them_complete(spark, raw):
    raw.replace(create_dataframe(spark, []), [FEBRUARY, MARCH])
    assert_rows_equal(raw.read().select("src_month"), [(1,)])
    assert raw.finished_months() == {JANUARY, FEBRUARY, MARCH}


def test_failed_replace_keeps_existing_rows_but_leaves_partition_incomplete(spark, raw):
    failing_df = (
        create_dataframe(spark, [trip(VendorID=7)])
        .repartition(1)
        .withColumn("meter_note", F.raise_error("stop").cast(TEXT))
    )
    with pytest.raises(PySparkException):
        raw.replace(failing_df, [JANUARY])
    assert_rows_equal(raw.read().select("VendorID"), [(1,), (1,)])
    with pytest.raises(MissingMonthsError, match="2024-01"):
        raw.read_finished([JANUARY, FEBRUARY])


def test_read_merges_schemas_across_partitions(spark, raw):
    raw.replace(
        create_dataframe(
            spark, [trip(src_month=3, extra="x")], layout(*RAW, extra=TEXT)
        ),
        [MARCH],
    )
    assert_rows_equal(
        raw.read().select("src_month", "extra"), [(1, None), (2, None), (3, "x")]
    )


def test_undeclared_column_can_change_type_and_case_between_runs(spark, raw):
    raw.replace(
        create_dataframe(spark, [trip(Fee=2)], layout(*RAW, Fee=LONG)), [JANUARY]
    )
    raw.replace(
        create_dataframe(spark, [trip(src_month=3, fee=1.5)], layout(*RAW, fee=DOUBLE)),
        [MARCH],
    )
    assert_rows_equal(
        raw.read().select("src_month", "fee"), [(1, 2.0), (2, None), (3, 1.5)]
    )


def test_snapshots_skip_incomplete_and_replayed_batches(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), spark.range(0).schema)
    assert_rows_equal(snapshots.read(), [])
    for batch_id in (8, 9, 10):
        snapshots.write(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(PySparkException):
        snapshots.write(
            spark.range(1).withColumn("id", F.raise_error("stop").cast("long")), 11
        )
    assert_rows_equal(snapshots.read(), [(10,)])
    assert_rows_equal(snapshots.read(before_batch=10), [(9,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(5), largest=F.max("id"))
    assert (materialized.size, materialized.metrics) == (5, {"largest": 4})
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).as_uri()
    assert all(
        path.startswith(checkpoint_uri) for path in materialized.rows.inputFiles()
    )


def test_temporary_materialization_cleans_up_only_its_own_files(spark):
    persistent = scratch.materialize(spark.range(2))
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.stored_briefly(spark.range(3)) as temporary:
        assert temporary.rows.count() == temporary.size == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert persistent.rows.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
