"""Test the CLI end to end, from an archive of monthly files to a database."""

import pytest

from meterhouse import Month
from meterhouse.cli import main
from meterhouse.plans import stages
from meterhouse.schema import CORE
from tests import awkward
from tests.support import (
    assert_rows_equal,
    get_parquet_mtimes,
    stopped_at,
    trip,
    write_file,
)


@pytest.fixture
def archive(tmp_path):
    root = tmp_path / "archive"
    write_file(
        root / "2024" / "01" / "trips.parquet", [trip(), trip(trip_distance=0.0)], CORE
    )
    write_file(
        root / "2024" / "02" / "trips.parquet",
        [trip("2024-02-02 08:00:00"), trip(None)],
        CORE,
    )
    return str(root)


@pytest.fixture
def cli(lake, tmp_path):
    return lambda command, *args: main(
        [command, "--lake", str(tmp_path / "lake"), *args]
    )


def test_stages_run_individually(cli, lake, archive, capsys):
    assert cli("ingest", "--source", archive, "2024", "01") == 0
    assert cli("transform", "2024", "1") == 1
    assert (
        cli("clean", "--quarantine", "2024", "1")
        == cli("transform", "2024", "01")
        == cli("star", "2024", "1")
        == 0
    )
    assert cli("sql", "SELECT sum(total_amount) FROM fact_trip") == 0
    assert "30.0" in capsys.readouterr().out
    assert lake.quarantine.read().count() == 1


def test_reading_missing_lake_fails_without_creating_it(cli, tmp_path):
    assert cli("sql", "SELECT count(*) FROM fact_trip") == 1
    assert {
        cli("report", name)
        for name in ("peak_hours", "trips_by_vendor", "demand_spikes", "stage_counts")
    } == {1}
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize("stage", ["quarantine", "transform", "build_star"])
def test_interrupted_reissue_is_detected_and_completes_on_resume(
    cli, lake, archive, tmp_path, monkeypatch, stage
):
    assert (
        cli("run", "--source", archive, "2024", "1")
        == cli("summarise", "2024", "1")
        == 0
    )
    corrected_path = write_file(
        tmp_path / "corrected.parquet", [trip(total_amount=31.0)], CORE
    )
    with stopped_at(monkeypatch, stages, stage):
        cli("reissue", "--source", corrected_path, "2024", "1")
    assert lake.warehouse.fact.half_written_months() == {Month(2024, 1)}
    assert cli("run", "--resume", "2024", "1") == 0
    for layer in (lake.processed, lake.curated, lake.warehouse.fact):
        assert_rows_equal(layer.read().select("total_amount"), [(31.0,)])
    assert_rows_equal(lake.daily_summary.read().select("revenue"), [(31.0,)])


def test_run_with_validate_and_resume(cli, lake, archive, caplog):
    assert cli("run", "--source", archive, "--validate", "2024", "1", "2") == 1
    assert "Held back 2024-02 for quality; loaded 2024-01" in caplog.text
    assert lake.warehouse.fact.months() == {Month(2024, 1)}
    mtimes_before = get_parquet_mtimes(lake.warehouse.fact.root)
    assert cli("run", "--resume", "2024", "1", "2") == 0
    assert mtimes_before.items() < get_parquet_mtimes(lake.warehouse.fact.root).items()


def test_reissue_updates_every_layer(cli, lake, archive, tmp_path):
    assert (
        cli("ingest", "--source", archive, "2024", "1")
        == cli("clean", "--quarantine", "2024", "1")
        == 0
    )
    assert cli("summarise", "2024", "1") == 0
    corrected_path = write_file(
        tmp_path / "corrected.parquet", [trip(total_amount=31.0)], CORE
    )
    assert cli("reissue", "--source", archive, "2024", "3") == 1
    assert cli("reissue", "--source", corrected_path, "2024", "1") == 0
    for layer in (lake.raw, lake.processed, lake.curated, lake.warehouse.fact):
        assert_rows_equal(layer.read().select("total_amount"), [(31.0,)])
    assert lake.quarantine.read().count() == 0
    assert_rows_equal(lake.daily_summary.read().select("revenue"), [(31.0,)])


def test_merge_recover_and_compact(cli, lake, tmp_path):
    for revision, total in enumerate([30.0, 31.0]):
        source_path = write_file(
            tmp_path / f"{revision}.parquet", [trip(total_amount=total)], CORE
        )
        for table in ("distinct_trips", "current_rides"):
            assert (
                cli(
                    "merge",
                    "--source",
                    source_path,
                    "--into",
                    table,
                    "--revision",
                    str(revision),
                    "2024",
                    "1",
                )
                == 0
            )
        assert cli("ingest", "--source", source_path, "2024", str(revision + 1)) == 0
    assert cli("recover") == cli("compact") == 0
    assert_rows_equal(
        lake.distinct_trips.read().select("total_amount", "first_revision"),
        [(30.0, 0), (31.0, 1)],
    )
    assert_rows_equal(
        lake.current_rides.read().select("total_amount", "revision"), [(31.0, 1)]
    )
    assert_rows_equal(
        lake.late_trips.read().select("total_amount", "months_late"), [(31.0, 1)]
    )
    assert len(get_parquet_mtimes(lake.distinct_trips.folder(Month(2024, 1)))) == 1


def test_lake_passes_verification_after_update_from_register(cli, lake, awkward_dir):
    assert (
        cli("update", awkward_dir) == cli("update", awkward_dir) == cli("verify") == 0
    )
    assert lake.file_outcomes.read().count() == len(awkward.file_register())


def test_verify_and_report(spark, cli, archive, tmp_path):
    assert cli("verify") == 1
    assert (
        cli("ingest", "--source", archive, "2024", "1", "2")
        == cli("run", "2024", "2")
        == 0
    )
    assert (cli("verify", "2024", "2"), cli("verify", "2024")) == (0, 1)
    assert (
        cli("report", "stage_counts", "2024", "1", "--output", str(tmp_path / "result"))
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("src_month", "kept_rows"),
        [(1, 1)],
    )


def test_stream_resumes_from_checkpoint(cli, lake, tmp_path):
    source_dir = tmp_path / "inbox"
    for vendor_id in (1, 2):
        write_file(source_dir / f"{vendor_id}.parquet", [trip(VendorID=vendor_id)])
        assert cli("stream", "curated", "--source", str(source_dir)) == 0
    assert_rows_equal(lake.curated.read().select("VendorID"), [(1,), (2,)])
    assert cli("stream", "demand_updates", "--source", str(source_dir)) == 1


def test_failures_set_the_exit_code(cli, archive, caplog):
    assert main(["validate", f"{archive}/2024/01/trips.parquet", "2024"]) == 0
    assert main(["validate", f"{archive}/2024/02/trips.parquet", "2024"]) == 1
    assert "50.00%" in caplog.text
    assert cli("ingest", "--source", archive, "2024", "3") == 1
    assert cli("publish") == 1
    with pytest.raises(SystemExit):
        cli("run", "2024", "13")


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "peak_hours", awkward_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
