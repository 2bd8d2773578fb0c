"""Shared fixtures for the Spark session and the test data folders."""

import os

import pytest

from meterhouse import Lake
from meterhouse.operators import joins
from meterhouse.session import start_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
