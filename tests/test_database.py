"""Test publishing to an in-memory database over JDBC."""

from dataclasses import replace

import pytest

from meterhouse import Database
from meterhouse.sources.database import SETTING_PREFIX, get_configured_database


def inject_duplicate_loads(monkeypatch, n_loads, after=0):
    """Make loads insert their rows twice, simulating a task that is retried after it has committed."""
    original_write = Database._write
    duplicate_flags = iter([False] * after + [True] * n_loads)
    modes = []

    def write_with_duplicates(self, table, df, mode):
        modes.append(mode)
        original_write(
            self, table, df.union(df) if next(duplicate_flags, False) else df, mode
        )

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    return modes


def test_database_is_configured_from_session_settings(spark):
    session = spark.newSession()
    assert get_configured_database(session) is None
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/trips",
        "user": "ann",
        "password": "made-up",
        "connections": "3",
    }
    for key, value in settings.items():
        session.conf.set(SETTING_PREFIX + key, value)
    database = get_configured_database(session)
    assert database == Database(
        settings["url"], {"user": "ann", "password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(database)
