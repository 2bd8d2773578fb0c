"""Test that tasks write month partitions without buffering rows, however the Spark session was created."""

from tests.support import (
    make_alternating_month_trips,
    create_dataframe,
    written_as_they_come,
)


def test_append_does_not_buffer_rows(spark, lake):
    with written_as_they_come(spark, lake.raw.root):
        lake.raw.append(
            create_dataframe(spark, make_alternating_month_trips()).coalesce(1)
        )
    assert lake.raw.read().count() == 10
