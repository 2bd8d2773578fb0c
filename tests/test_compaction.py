"""Test that compaction merges files without a shuffle and preserves every row."""

import pytest
from pyspark.sql import functions as F

from meterhouse import Month
from meterhouse.plans import queries
from meterhouse.schema import REISSUED
from meterhouse.sources.compaction import compact
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.staging import StagingArea
from tests.support import (
    NAN,
    make_alternating_month_trips,
    assert_rows_equal,
    with_read_counter,
    get_parquet_mtimes,
    create_dataframe,
    get_query_plan,
    trip,
    write_file,
)


def test_compaction_uses_one_task_per_output_file_without_shuffle(
    spark, lake, monkeypatch
):
    for _ in range(2):
        lake.raw.append(create_dataframe(spark, make_alternating_month_trips()))
    writes = []
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def spy_on(write):
        def wrapper(self, df, *args):
            writes.append((df.rdd.getNumPartitions(), "Exchange" in get_query_plan(df)))
            write(self, df, *args)

        return wrapper

    monkeypatch.setattr(StagingArea, "hold", spy_on(StagingArea.hold))
    monkeypatch.setattr(
        MonthTable, "_overwrite_partitions", spy_on(MonthTable._overwrite_partitions)
    )
    assert compact(lake.raw) == [Month(2024, 1), Month(2024, 2)]
    assert writes == [(2, False), (2, False)]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_uneven_appends_are_merged_into_files_near_the_target_size(spark, lake):
    table, target_bytes = lake.raw, 200_000
    for start_id, n_files in ((0, 4), (20_000, 60)):
        ids_df = spark.range(start_id, start_id + 20_000, numPartitions=n_files)
        table.append(
            ids_df.selectExpr(
                "md5(string(id)) AS meter_note", "2024 AS src_year", "1 AS src_month"
            )
        )
    compact(table, target_bytes)
    sizes = sorted(
        path.stat().st_size for path in get_parquet_mtimes(table.folder(Month(2024, 1)))
    )
    assert sum(sizes[:2]) >= target_bytes / 2 and sizes[-1] < 2 * target_bytes
    assert_rows_equal(
        table.read().agg(F.count("*"), F.count_distinct("meter_note")),
        [(40_000, 40_000)],
    )


@pytest.mark.parametrize("n_first", [0, 3])
def test_reads_initial_delivery_once_and_preserves_invalid_rows(
    spark, tmp_path, monkeypatch, n_first
):
    invalid_trip = trip(None, VendorID=None, fare_amount=NAN, meter_note="")
    reissued = [invalid_trip | {"revision": revision} for revision in (2, 1, 1)]
    write_file(tmp_path / "trip_reissues.parquet", reissued, REISSUED)
    initial_df, read_counter = with_read_counter(
        create_dataframe(spark, [invalid_trip] * n_first)
    )
    monkeypatch.setattr(queries, "read_trips", lambda *_: initial_df)

    actual = queries.compact_appended_months(spark, str(tmp_path))
    assert_rows_equal(
        actual.select(*REISSUED.names),
        create_dataframe(
            spark, [invalid_trip | {"revision": 0}] * n_first + reissued, REISSUED
        ),
    )
    assert_rows_equal(actual.select("files_after").distinct(), [(1,)])
    assert read_counter.value == n_first
