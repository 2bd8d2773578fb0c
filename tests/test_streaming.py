"""Tests that streaming results match batch results across out-of-order files, restarts and micro-batch replays."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from meterhouse import LiveTables, Month
from meterhouse.errors import MixedWritersError
from meterhouse.operators.features import with_pickup_month
from meterhouse.plans import stages
from meterhouse.schema import CORE, RAW, REISSUED
from meterhouse.sources.deliveries import read_zones
from meterhouse.sources.scratch import materialize
from meterhouse.statements import statement
from meterhouse.streaming import layers, summaries
from meterhouse.streaming.arrivals import (
    run_available_now,
    start_stream,
    read_file_stream,
)
from tests import awkward, support
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_parquet_mtimes,
    create_dataframe,
    get_query_plan,
    run_sql,
    trip,
    write_file,
)


class StreamingFileSource:
    """An input directory and the checkpoint location of the streaming query that reads it."""

    def __init__(self, spark, base_dir: Path, schema=RAW):
        self.spark, self.schema = spark, schema
        self.folder = base_dir / "inbox"
        self.checkpoint = str(base_dir / "checkpoint")
        self.folder.mkdir()

    def deliver(self, rows):
        write_file(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )

    def arrivals(self):
        return read_file_stream(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )

    def run(self, job, *args):
        run_available_now(job(self.arrivals(), *args), self.checkpoint)


@pytest.fixture
def tables(spark, tmp_path):
    return LiveTables(spark, str(tmp_path / "lake"))


@pytest.fixture
def feed_roughly(spark, tmp_path, monkeypatch):
    """Stream shuffled rows in three files, failing between the second batch's write and commit, then restart."""

    def run_with_restart(rows, schema, job, *args):
        source = StreamingFileSource(spark, tmp_path, schema)
        original_foreach_batch = DataStreamWriter.foreachBatch

        def fail_after_second_batch(writer, write_batch):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("stopped by the test")

            return original_foreach_batch(writer, write_then_fail)

        random.Random(5).shuffle(rows)
        source.deliver(rows[0::3])
        source.deliver(rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
            source.run(job, *args)
        source.deliver(rows[2::3])
        source.run(job, *args)

    return run_with_restart


def test_star_schema(feed_roughly, lake, tables, awkward_dir):
    feed_roughly(
        awkward.make_first_deliveries(), RAW, layers.feed_warehouse, lake.warehouse
    )
    assert_matches_sql(
        lake.warehouse.fact.read(), awkward_dir, statement("build_star_schema")
    )
    assert tables.compact()[lake.warehouse.fact.root]
    assert max(map(len, lake.warehouse.fact.batches().values())) == 2
    for name, df in lake.warehouse.tables().items():
        assert_matches_sql(
            df,
            awkward_dir,
            statement("build_star_schema" if name == "fact_trip" else name),
        )


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (layers.deduplicate, "unique_trips", "stream_deduplicate_trips"),
        (summaries.monitor_quality, "month_status", "stream_quality_monitor"),
    ],
)
def test_single_table_jobs(feed_roughly, tables, awkward_dir, job, table, name):
    output_table = getattr(tables, table)
    feed_roughly(awkward.make_first_deliveries(), RAW, job, output_table)
    assert_matches_sql(output_table.read(), awkward_dir, statement(name))


def test_zone_sessionization(feed_roughly, tables, awkward_dir):
    partial_sessions = tables.busy_spells
    feed_roughly(
        awkward.make_first_deliveries(),
        RAW,
        summaries.track_busy_spells,
        partial_sessions,
    )
    assert_matches_sql(
        summaries.merge_sessions(partial_sessions.read()),
        awkward_dir,
        statement("stream_zone_busy_spells"),
    )
    assert (
        tables.compact()[partial_sessions.root]
        and not tables.compact()[partial_sessions.root]
    )
    assert_matches_sql(
        summaries.merge_sessions(partial_sessions.read()),
        awkward_dir,
        statement("stream_zone_busy_spells"),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (summaries.track_busy_spells, "busy_spells"),
        (layers.deduplicate, "unique_trips"),
    ],
)
def test_micro_batch_only_appends_to_affected_partitions(
    spark, tables, tmp_path, job, table
):
    source = StreamingFileSource(spark, tmp_path)
    output_table = getattr(tables, table)
    source.deliver([trip(), trip("2024-02-02 08:00:00")])
    source.run(job, output_table)
    initial_mtimes = get_parquet_mtimes(output_table.root)
    january_mtimes = get_parquet_mtimes(output_table.folder(Month(2024, 1)))
    source.deliver([trip("2024-02-02 08:10:00")])
    source.deliver([trip("2024-03-02 08:00:00")])
    source.run(job, output_table)
    assert initial_mtimes.items() < get_parquet_mtimes(output_table.root).items()
    assert get_parquet_mtimes(output_table.folder(Month(2024, 1))) == january_mtimes


def test_month_spanning_batch_reads_only_duplicate_candidates_without_shuffle(
    spark, tables
):
    january_trips = [
        trip(f"2024-01-{day:02} 08:00:00", VendorID=None) for day in range(1, 32)
    ]
    tables.unique_trips.append(
        with_pickup_month(create_dataframe(spark, january_trips, CORE))
    )
    candidates_df = layers.read_duplicate_candidates(
        tables.unique_trips,
        materialize(
            create_dataframe(spark, [january_trips[0], january_trips[-1]], CORE)
        ),
    )
    assert "hashpartitioning" not in get_query_plan(candidates_df)
    assert_rows_equal(
        candidates_df,
        create_dataframe(spark, [january_trips[0], january_trips[-1]], CORE),
    )


def test_missing_month_columns_are_inferred_from_filename_or_raise(
    spark, tables, tmp_path
):
    source = StreamingFileSource(spark, tmp_path)
    write_file(
        source.folder / "trips_2024-01.parquet",
        [trip(), trip("2024-02-02 08:00:00")],
        CORE,
    )
    source.run(layers.curate, tables.curated)
    assert_rows_equal(
        tables.curated.read().select("src_year", "src_month"), [(2024, 1)]
    )
    write_file(source.folder / "latest.parquet", [trip()], CORE)
    with pytest.raises(StreamingQueryException, match="month of latest.parquet"):
        source.run(layers.curate, tables.curated)


def test_reissues(feed_roughly, tables, awkward_dir):
    feed_roughly(
        awkward.reissues(), REISSUED, summaries.track_reissues, tables.daily_totals
    )
    assert_matches_sql(
        tables.daily_totals.read(), awkward_dir, statement("stream_corrected_months")
    )


def test_district_demand(spark, feed_roughly, tables, awkward_dir):
    updates_table = tables.demand_updates
    zones_df = read_zones(spark, awkward_dir)
    feed_roughly(
        awkward.make_first_deliveries(),
        RAW,
        summaries.track_district_demand,
        zones_df,
        updates_table,
    )
    assert_matches_sql(
        summaries.get_latest_demand(updates_table.read()),
        awkward_dir,
        statement("stream_district_demand"),
    )
    parent_dirs = [path.parent for path in get_parquet_mtimes(updates_table.root)]
    assert len(parent_dirs) == len(set(parent_dirs))


def test_curate_across_restarts(spark, lake, awkward_dir, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    rows = awkward.make_first_deliveries()
    for batch_rows in (rows[1::2], [], rows[::2]):
        source.deliver(batch_rows)
        source.run(layers.curate, lake.curated)
    expected = run_sql(awkward_dir, statement("stream_curate_trips"))
    assert_rows_equal(lake.curated.read().select(*expected.column_names), expected)


def test_read_ignores_uncommitted_stream_files(spark, tables, lake, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    january = Month(2024, 1)
    source.deliver([trip(), trip("2024-02-02 08:00:00")])
    source.run(layers.curate, tables.curated)
    (committed_file,) = get_parquet_mtimes(tables.curated.folder(january))
    shutil.copy(committed_file, committed_file.with_name("left-by-a-lost-task.parquet"))
    for curated_table in (tables.curated, lake.curated):
        assert (
            curated_table.read([january]).count(),
            curated_table.read().count(),
        ) == (1, 2)


def test_older_revision_does_not_overwrite_newer_revision(spark, tables, tmp_path):
    source = StreamingFileSource(spark, tmp_path, REISSUED)
    totals_table = tables.daily_totals
    for row, expected in [
        (trip(revision=2), [(2, 1)]),
        (trip(revision=1), [(2, 1)]),
        (trip(None, revision=3), []),
    ]:
        source.deliver([row])
        source.run(summaries.track_reissues, totals_table)
        assert_rows_equal(
            totals_table.read().select("revision", "trip_count"), expected
        )


def test_late_pickup_merges_two_sessions_in_running_stream(spark, tables, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    partial_sessions = tables.busy_spells
    first_pickup = at("2024-01-31 23:30:00")
    last_pickup = at("2024-02-01 00:30:00")
    query = start_stream(
        summaries.track_busy_spells(source.arrivals(), partial_sessions),
        source.checkpoint,
        "0 seconds",
    )
    try:
        create_dataframe(spark, [trip(first_pickup), trip(last_pickup)]).coalesce(
            1
        ).write.parquet(str(source.folder), "append")
        query.processAllAvailable()
        assert_rows_equal(
            summaries.merge_sessions(partial_sessions.read()),
            [(1, first_pickup, first_pickup, 1), (1, last_pickup, last_pickup, 1)],
        )
        create_dataframe(spark, [trip("2024-02-01 00:00:00")]).coalesce(
            1
        ).write.parquet(str(source.folder), "append")
        query.processAllAvailable()
        assert_rows_equal(
            summaries.merge_sessions(partial_sessions.read()),
            [(1, first_pickup, last_pickup, 3)],
        )
    finally:
        query.stop()


def test_rejects_mixed_streaming_and_batch_writers(spark, lake, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    trips_df = create_dataframe(spark, [trip()])
    months = [Month(2024, 1)]
    stages.clean(trips_df, lake, months)
    stages.transform(lake, months)
    with pytest.raises(MixedWritersError, match="fed by batch jobs"):
        layers.curate(source.arrivals(), lake.curated)
    layers.feed_warehouse(source.arrivals(), lake.warehouse)
    with pytest.raises(MixedWritersError, match="fed by a stream"):
        stages.build_star(lake, months)
    assert get_parquet_mtimes(lake.warehouse.root) == {}


def test_curate_writes_trips_without_buffering(spark, tables, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    source.deliver(support.make_alternating_month_trips())
    with support.written_as_they_come(spark, tables.curated.root):
        source.run(layers.curate, tables.curated)
    assert tables.curated.read().count() == 10
