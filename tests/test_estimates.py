"""Test that approximate aggregates stay within their error bounds."""

import math

from meterhouse.operators.features import curate
from meterhouse.reports import estimates, queries
from meterhouse.schema import PICKUP, PICKUP_MONTH, ROUTE
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    kept_trips,
    collect_sorted_rows,
    trip,
)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        (*month, measure): values
        for month, trips in kept_trips(data_dir).groupby(list(PICKUP_MONTH))
        for measure in estimates.MEASURES
        if (values := sorted(filter(math.isfinite, trips[measure])))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_trip_quantiles(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for key, (size, *quantiles) in actual.items():
        assert size == len(exact[key])
        for probability, estimate in zip(
            estimates.PERCENTILES.values(), quantiles, strict=True
        ):
            low = max(math.floor((probability - 0.005) * size), 1)
            high = min(math.ceil((probability + 0.005) * size), size)
            assert exact[key][low - 1] <= estimate <= exact[key][high - 1]


def test_distinct_counts_are_within_two_percent(spark, data_dir):
    months = kept_trips(data_dir).groupby(list(PICKUP_MONTH))
    seen_routes = set()
    for row, (month, trips) in zip(
        collect_sorted_rows(queries.approx_dimension_sizes(spark, data_dir)),
        months,
        strict=True,
    ):
        routes = set(trips[list(ROUTE)].astype(str).itertuples(index=False))
        seen_routes |= routes
        assert row[:3] == (*month, len(trips))
        for estimate, exact in zip(
            row[3:],
            (trips[PICKUP].nunique(), len(routes), len(seen_routes)),
            strict=True,
        ):
            assert abs(estimate - exact) <= 0.02 * exact


def test_routes_with_null_locations_are_distinct_by_direction(spark):
    rows = [trip(PULocationID=a, DOLocationID=b) for a in (None, 7) for b in (None, 7)]
    assert_rows_equal(
        estimates.dimension_sizes(curate(create_dataframe(spark, rows))),
        [(2024, 1, 4, 1, 4, 4)],
    )
